WITH means AS (SELECT team, avg(evaluation_score) AS mean FROM evaluations WHERE data_valid GROUP BY team)
SELECT
    team,
    row_number() OVER (ORDER BY avg_qa_score DESC NULLS LAST, team) AS team_rank,
    teams.* EXCLUDE (team, qa_on_target, pass_on_target, critical_on_target, csat_on_target),
    CASE WHEN mean >= 90 THEN 'Excellent' WHEN mean >= 85 THEN 'On Target' WHEN mean >= 80 THEN 'Needs Improvement'
         ELSE 'Critical' END AS performance_level,
    CASE WHEN mean >= 90 THEN 'Excellent' WHEN mean >= 85 THEN 'On Target' ELSE 'Below Target' END AS summary_level,
    if(qa_on_target, 'On Target', 'Below Target') AS qa_status,
    if(avg_qa_score >= 90, 'green', if(avg_qa_score >= 85, 'yellow', 'red')) AS score_band
FROM ${team_performance} AS teams
JOIN means USING (team)
