-- The result of the example statement, quarterly_process_quality.
SELECT
    process,
    year(eval_date)::INT AS eval_year,
    quarter(eval_date)::INT AS eval_quarter,
    count(*) AS n_evaluations,
    round(avg(evaluation_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_qa_score,
    round(avg(if(status = 'Fail', 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS fail_rate
FROM evaluations
WHERE data_valid AND eval_date IS NOT NULL
GROUP BY 1, 2, 3
