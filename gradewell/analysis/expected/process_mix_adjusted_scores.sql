WITH scored AS (
    SELECT *, avg(evaluation_score) OVER (PARTITION BY process) AS process_mean, avg(evaluation_score) OVER () AS mean
    FROM ${scored_evaluations}
)
SELECT
    agent,
    count(*) AS n_evaluations,
    count(DISTINCT process) AS n_processes,
    avg(evaluation_score) AS avg_qa_score,
    avg(process_mean) AS expected_score,
    avg(evaluation_score - process_mean + mean) AS adjusted_score
FROM scored
GROUP BY agent
HAVING count(*) >= 30
