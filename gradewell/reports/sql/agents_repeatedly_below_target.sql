-- Agents with enough evaluations whose unrounded mean score missed the target in two or more months.
WITH months AS (
    SELECT agent, team, sum(n_evaluations) AS n_rows, sum(score_micros) AS score_micros
    FROM agent_totals
    WHERE is_scored AND eval_date IS NOT NULL
    GROUP BY agent, team, eval_date
),
judged AS (
    SELECT
        agent,
        team,
        n_rows,
        score_micros < n_rows * micros(:score_target) AS is_below,
        rounded_mean(score_micros, n_rows, 2) AS month_score
    FROM months
)
SELECT
    agent,
    team,
    count(*) AS months_active,
    count_if(is_below) AS months_below_target,
    rounded_percent(count_if(is_below), count(*), 1) AS pct_months_below,
    rounded_mean(sum(micros(month_score)), count(*), 2) AS overall_avg_qa,
    sum(n_rows) AS n_evaluations
FROM judged
GROUP BY agent, team
HAVING sum(n_rows) >= :min_evaluations AND count_if(is_below) >= 2
