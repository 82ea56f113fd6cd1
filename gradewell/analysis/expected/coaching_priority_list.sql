WITH board AS ${agent_leaderboard},
gaps AS (
    SELECT agent, team, supervisor, process, sum(85 - evaluation_score::DECIMAL(38, 9)) AS gap
    FROM ${scored_evaluations}
    GROUP BY ALL
),
below AS (
    SELECT *, round((85 - avg_qa_score) * n_evaluations, 2) AS shortfall_points FROM board WHERE avg_qa_score < 85
)
SELECT
    agent,
    team,
    supervisor,
    n_evaluations,
    avg_qa_score,
    shortfall_points,
    row_number() OVER (ORDER BY shortfall_points DESC, agent, team, supervisor) AS priority,
    (SELECT first(process ORDER BY gap DESC, process) FROM gaps AS g
     WHERE g.agent = below.agent AND g.team = below.team AND g.supervisor = below.supervisor) AS focus_process,
    (SELECT first(m.agent ORDER BY m.avg_qa_score DESC, m.agent) FROM board AS m
     WHERE m.team = below.team AND m.agent <> below.agent AND m.avg_qa_score >= 85) AS mentor
FROM below
