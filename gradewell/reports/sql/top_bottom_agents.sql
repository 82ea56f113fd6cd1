-- The best and the worst agents, across supervisors, for recognition and for coaching.
-- Each list is cut to length before it is numbered, so the windows see no more than that.
WITH candidates AS (
    SELECT
        agent,
        team,
        sum(n_evaluations) AS n_evaluations,
        rounded_mean(sum(score_micros), sum(n_evaluations), 2) AS avg_qa_score,
        rounded_mean(sum(csat_micros), sum(csat_count), 2) AS avg_csat
    FROM agent_totals
    WHERE is_scored
    GROUP BY agent, team
    HAVING sum(n_evaluations) >= :min_evaluations
),
best AS (
    SELECT * FROM candidates ORDER BY avg_qa_score DESC, agent, team LIMIT :list_length
),
worst AS (
    SELECT * FROM candidates ORDER BY avg_qa_score, agent, team LIMIT :list_length
)
SELECT 'TOP ' || :list_length AS category, row_number() OVER (ORDER BY avg_qa_score DESC, agent, team) AS list_rank, *
FROM best
UNION ALL
SELECT 'BOTTOM ' || :list_length, row_number() OVER (ORDER BY avg_qa_score, agent, team), *
FROM worst
