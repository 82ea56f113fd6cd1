WITH entries AS (
    SELECT agent, team, period, round(avg(evaluation_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_qa_score
    FROM ${scored_evaluations}
    WHERE eval_date IS NOT NULL
    GROUP BY agent, team, period
    HAVING count(*) >= 5
)
SELECT
    *,
    lag(avg_qa_score) OVER (PARTITION BY agent ORDER BY period, team) AS prev_qa_score,
    round(avg_qa_score - prev_qa_score, 2) AS qa_change,
    if(abs(qa_change) <= 2, 'Stable', if(qa_change > 0, 'Improving', 'Declining')) AS trend
FROM entries
QUALIFY prev_qa_score IS NOT NULL
