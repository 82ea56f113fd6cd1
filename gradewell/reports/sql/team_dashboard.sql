-- Teams ranked by quality score. The two levels judge the unrounded mean; status and band judge the rounded one.
SELECT
    team,
    team_rank,
    n_evaluations,
    avg_qa_score,
    pass_rate,
    critical_error_rate,
    avg_csat,
    avg_resolution_time,
    CASE
        WHEN mean_score >= 90 THEN 'Excellent'
        WHEN mean_score >= :score_target THEN 'On Target'
        WHEN mean_score >= 80 THEN 'Needs Improvement'
        ELSE 'Critical'
    END AS performance_level,
    if(mean_score >= :score_target, performance_level, 'Below Target') AS summary_level,
    if(avg_qa_score >= :score_target, 'On Target', 'Below Target') AS qa_status,
    score_band
FROM team_standings
