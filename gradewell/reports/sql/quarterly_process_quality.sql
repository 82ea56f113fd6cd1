-- An example of an analyst's own query: each process's score and failed evaluations by quarter.
SELECT
    process,
    year(eval_date) AS eval_year,
    quarter(eval_date) AS eval_quarter,
    count(*) AS n_evaluations,
    rounded_mean(sum(micros(evaluation_score)), count(evaluation_score), 2) AS avg_qa_score,
    rounded_percent(count_if(status = 'Fail'), count(*), 2) AS fail_rate
FROM evaluations
WHERE data_valid AND eval_date IS NOT NULL
GROUP BY process, year(eval_date), quarter(eval_date)
