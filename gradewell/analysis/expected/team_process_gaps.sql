WITH cells AS (
    SELECT
        team,
        process,
        count(*) AS n_evaluations,
        round(avg(evaluation_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_qa_score
    FROM ${scored_evaluations}
    GROUP BY team, process
    HAVING count(*) >= 30
)
SELECT
    *,
    first(team) OVER from_the_best AS best_team,
    first(avg_qa_score) OVER from_the_best AS best_score,
    round(best_score - avg_qa_score, 2) AS gap
FROM cells
WINDOW from_the_best AS (PARTITION BY process ORDER BY avg_qa_score DESC, team)
