SELECT
    evaluation_id,
    agent,
    eval_date,
    row_number() OVER history AS evaluation_no,
    avg(evaluation_score) OVER history AS score_to_date,
    if(evaluation_no >= 30, avg(evaluation_score) OVER (history ROWS 29 PRECEDING), NULL) AS rolling_score
FROM ${scored_evaluations}
WHERE evaluation_id IS NOT NULL AND eval_date IS NOT NULL
WINDOW history AS (PARTITION BY agent ORDER BY eval_date, evaluation_id)
