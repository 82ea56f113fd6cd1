WITH states AS (
    SELECT false AS updated, * FROM evaluations
    UNION ALL BY NAME
    SELECT true AS updated, * FROM ${merged_evaluations}
)
SELECT
    strftime(eval_date, '%Y-%m') AS period,
    team,
    count(*) FILTER (NOT updated) AS n_before,
    count(*) FILTER (updated) AS n_after,
    round((avg(evaluation_score) FILTER (NOT updated))::DECIMAL(38, 9), 2)::DOUBLE AS score_before,
    round((avg(evaluation_score) FILTER (updated))::DECIMAL(38, 9), 2)::DOUBLE AS score_after,
    round((avg(if(status = 'Pass', 100, 0)) FILTER (updated))::DECIMAL(38, 9), 2)::DOUBLE AS pass_rate_after,
    round((avg(if(critical_error = 'Yes', 100, 0)) FILTER (updated))::DECIMAL(38, 9), 2)::DOUBLE
        AS critical_error_rate_after
FROM states
WHERE data_valid AND eval_date IS NOT NULL
GROUP BY 1, 2
