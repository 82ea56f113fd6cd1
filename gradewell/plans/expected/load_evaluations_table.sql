SELECT
    strftime(eval_date, '%Y-%m') AS period,
    count(*) AS loaded_rows,
    count(*) FILTER (data_valid) AS valid_rows,
    count(DISTINCT agent) AS n_agents,
    min(evaluation_id) AS min_id,
    max(evaluation_id) AS max_id
FROM evaluations
GROUP BY 1
