-- How each agent's score moved from one active month to the next. Up to two points either way is stable.
SELECT
    agent,
    team,
    period,
    avg_qa_score,
    prev_qa_score,
    round(avg_qa_score - prev_qa_score, 2) AS qa_change,
    CASE WHEN qa_change > 2 THEN 'Improving' WHEN qa_change < -2 THEN 'Declining' ELSE 'Stable' END AS trend
FROM agent_months
WHERE prev_qa_score IS NOT NULL
