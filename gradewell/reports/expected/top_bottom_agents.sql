WITH candidates AS (
    SELECT
        agent,
        team,
        count(*) AS n_evaluations,
        round(avg(evaluation_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_qa_score,
        round(avg(customer_satisfaction)::DECIMAL(38, 9), 2)::DOUBLE AS avg_csat
    FROM ${scored_evaluations}
    GROUP BY agent, team
    HAVING count(*) >= 30
)
SELECT
    category,
    (row_number() OVER (PARTITION BY category ORDER BY sense * avg_qa_score, agent, team))::INT AS list_rank,
    candidates.*
FROM candidates, (VALUES ('TOP 10', -1), ('BOTTOM 10', 1)) AS lists (category, sense)
QUALIFY list_rank <= 10
