WITH months AS (
    SELECT team, period, round(avg(evaluation_score)::DECIMAL(38, 9), 2)::DOUBLE AS score
    FROM ${scored_evaluations}
    WHERE eval_date IS NOT NULL
    GROUP BY team, period
)
SELECT
    team,
    count(*) AS n_months,
    min(period) AS first_period,
    max(period) AS last_period,
    arg_min(score, period) AS first_score,
    arg_max(score, period) AS last_score,
    if(n_months > 1, round(last_score - first_score, 2), NULL) AS score_change,
    CASE sign(score_change) WHEN 1 THEN 'improving' WHEN -1 THEN 'declining' WHEN 0 THEN 'stable' END AS trend
FROM months
GROUP BY team
