WITH weeks AS (
    SELECT team, date_trunc('week', eval_date)::DATE AS monday, count(*) AS n, sum(evaluation_score) AS points
    FROM ${scored_evaluations}
    WHERE eval_date IS NOT NULL
    GROUP BY ALL
),
low AS (
    SELECT *, if(lag(monday) OVER (PARTITION BY team ORDER BY monday) = monday - 7, 0, 1) AS starts_streak
    FROM weeks
    WHERE round((points / n)::DECIMAL(38, 9), 2)::DOUBLE < 85
)
SELECT
    team,
    min(monday) AS first_week,
    max(monday) AS last_week,
    count(*) AS n_weeks,
    sum(n)::BIGINT AS n_evaluations,
    round((sum(points) / sum(n))::DECIMAL(38, 9), 2)::DOUBLE AS avg_qa_score,
    last_week = (SELECT max(monday) FROM weeks) AS ongoing
FROM (SELECT *, sum(starts_streak) OVER (PARTITION BY team ORDER BY monday) AS streak FROM low)
GROUP BY team, streak
HAVING count(*) >= 3
