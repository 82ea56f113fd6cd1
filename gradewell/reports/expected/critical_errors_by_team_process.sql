SELECT
    team,
    process,
    count(*) AS critical_errors,
    round(avg(evaluation_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_qa_score,
    round(avg(customer_satisfaction)::DECIMAL(38, 9), 2)::DOUBLE AS avg_csat,
    round(avg(resolution_time_min)::DECIMAL(38, 9), 2)::DOUBLE AS avg_resolution_time,
    round(avg(errors)::DECIMAL(38, 9), 2)::DOUBLE AS avg_errors
FROM evaluations
WHERE data_valid AND critical_error = 'Yes'
GROUP BY team, process
