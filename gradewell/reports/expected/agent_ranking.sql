SELECT
    agent,
    team,
    supervisor,
    n_evaluations,
    avg_qa_score,
    pass_rate,
    avg_csat,
    critical_error_rate,
    rank() OVER (ORDER BY avg_qa_score DESC) AS qa_rank,
    rank() OVER (PARTITION BY team ORDER BY avg_qa_score DESC) AS team_rank,
    round((avg(avg_qa_score) OVER ())::DECIMAL(38, 9), 2)::DOUBLE AS global_avg_qa,
    round((avg_qa_score - avg(avg_qa_score) OVER ())::DECIMAL(38, 9), 2)::DOUBLE AS deviation,
    CASE WHEN avg_qa_score >= 95 THEN 'Excellent' WHEN avg_qa_score >= 90 THEN 'Good'
         WHEN avg_qa_score >= 85 THEN 'Meets Target' ELSE 'Below Target' END AS qa_category,
    global_rank <= 20 AS in_top_20
FROM ${agent_leaderboard}
