SELECT
    agent,
    team,
    supervisor,
    count(*) AS n_evaluations,
    avg(evaluation_score) AS avg_qa_score,
    1.96 * sqrt(var_samp(evaluation_score) / count(*)) AS margin,
    if(avg_qa_score + margin < 85, 'below', if(avg_qa_score - margin >= 85, 'meets', 'unclear')) AS standing
FROM ${scored_evaluations}
GROUP BY agent, team, supervisor
HAVING count(*) >= 30
