-- Where critical errors happen, and what the evaluations that had one look like.
SELECT
    team,
    process,
    count(*) AS critical_errors,
    rounded_mean(sum(micros(evaluation_score)), count(evaluation_score), 2) AS avg_qa_score,
    rounded_mean(sum(micros(customer_satisfaction)), count(customer_satisfaction), 2) AS avg_csat,
    rounded_mean(sum(micros(resolution_time_min)), count(resolution_time_min), 2) AS avg_resolution_time,
    rounded_mean(sum(micros(errors)), count(errors), 2) AS avg_errors
FROM evaluations
WHERE data_valid AND critical_error = 'Yes'
GROUP BY team, process
