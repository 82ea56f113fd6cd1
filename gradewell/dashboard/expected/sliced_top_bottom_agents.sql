WITH agents AS (
    SELECT slicer_id, agent, count(*) AS n_evaluations, avg(evaluation_score) AS avg_qa_score
    FROM ${slicer_matches}
    WHERE evaluation_score IS NOT NULL
    GROUP BY slicer_id, agent
)
SELECT
    slicer_id,
    list_name,
    (row_number() OVER (PARTITION BY slicer_id, list_name ORDER BY sense * avg_qa_score, agent))::INT AS list_rank,
    agents.* EXCLUDE (slicer_id)
FROM agents, (VALUES ('top', -1), ('bottom', 1)) AS lists (list_name, sense)
QUALIFY list_rank <= 10
