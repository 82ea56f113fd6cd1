SELECT
    count(*) AS n_agent_groups,
    count(*) FILTER (n_evaluations >= 30) AS eligible_agents,
    count(*) FILTER (n_evaluations >= 30 AND avg_qa_score < 85) AS agents_below_target
FROM ${agent_performance}
