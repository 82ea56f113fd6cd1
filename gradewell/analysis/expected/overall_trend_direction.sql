WITH months AS (SELECT period, avg_qa_score AS score FROM ${monthly_trend} WHERE avg_qa_score IS NOT NULL)
SELECT
    count(*) AS n_months,
    min(period) AS first_period,
    max(period) AS last_period,
    arg_min(score, period) AS first_score,
    arg_max(score, period) AS last_score,
    if(n_months > 1, round(last_score - first_score, 2), NULL) AS score_change,
    CASE sign(score_change) WHEN 1 THEN 'improving' WHEN -1 THEN 'declining' WHEN 0 THEN 'stable' END AS trend
FROM months
