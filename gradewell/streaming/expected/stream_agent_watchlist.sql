SELECT
    agent,
    first(team ORDER BY eval_date DESC, team) AS current_team,
    count(*) AS n_evaluations,
    round(avg(evaluation_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_qa_score,
    count(*) FILTER (critical_error = 'Yes') AS critical_errors,
    max(eval_date) FILTER (critical_error = 'Yes') AS last_critical_date,
    max(eval_date) AS last_eval_date,
    n_evaluations >= 30 AND avg_qa_score < 85 AS on_watchlist
FROM ${scored_evaluations}
WHERE eval_date IS NOT NULL
GROUP BY agent
