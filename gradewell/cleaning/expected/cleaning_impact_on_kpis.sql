WITH staged AS (
    SELECT 'raw' AS stage, 1 AS present, * EXCLUDE (eval_date) FROM evaluations_raw
    UNION ALL BY NAME
    SELECT 'deduplicated' AS stage, 1 AS present, * EXCLUDE (eval_date) FROM ${dedup_keep_first}
    UNION ALL BY NAME
    SELECT 'valid' AS stage, 1 AS present, * EXCLUDE (eval_date) FROM ${clean_evaluations} WHERE data_valid
)
SELECT
    stage,
    count(present) AS n_evaluations,
    avg(evaluation_score) AS avg_qa_score,
    avg(present * if(status = 'Pass', 100, 0)) AS pass_rate,
    avg(present * if(critical_error = 'Yes', 100, 0)) AS critical_error_rate,
    avg(customer_satisfaction) AS avg_csat,
    avg(resolution_time_min) AS avg_resolution_time,
    avg(errors) AS avg_errors
FROM (VALUES ('raw'), ('deduplicated'), ('valid')) AS stages (stage)
LEFT JOIN staged USING (stage)
GROUP BY stage
