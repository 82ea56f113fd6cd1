WITH months AS (
    SELECT agent, team, count(*) AS n, avg(evaluation_score)::DECIMAL(38, 9) AS mean
    FROM ${scored_evaluations}
    WHERE eval_date IS NOT NULL
    GROUP BY agent, team, period
)
SELECT
    agent,
    team,
    count(*) AS months_active,
    count(*) FILTER (mean < 85) AS months_below_target,
    round(avg(if(mean < 85, 100, 0))::DECIMAL(38, 9), 1)::DOUBLE AS pct_months_below,
    round(avg(round(mean, 2))::DECIMAL(38, 9), 2)::DOUBLE AS overall_avg_qa,
    sum(n)::BIGINT AS n_evaluations
FROM months
GROUP BY agent, team
HAVING n_evaluations >= 30 AND months_below_target >= 2
