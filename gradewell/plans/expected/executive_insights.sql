WITH evaluations AS ${clean_evaluations},
teams AS (
    SELECT
        first(team ORDER BY avg_qa_score DESC, team) AS best_team,
        max(avg_qa_score) AS best_team_score,
        first(team ORDER BY avg_qa_score, team) AS worst_team,
        min(avg_qa_score) AS worst_team_score
    FROM ${team_performance}
),
riskiest AS (
    SELECT
        first(process ORDER BY critical_error_rate DESC, process) AS riskiest_process,
        max(critical_error_rate) AS riskiest_process_rate
    FROM ${process_risk}
)
SELECT
    n_evaluations,
    avg_qa_score,
    coalesce(pass_rate, 0) AS pass_rate,
    coalesce(critical_error_rate, 0) AS critical_error_rate,
    avg_csat,
    teams.*,
    riskiest.*,
    eligible_agents,
    agents_below_target,
    score_change,
    trend,
    (SELECT round(pearson_r, 4) FROM ${csat_trend_line}) AS score_csat_r,
    CASE WHEN critical_error_rate >= 2 THEN 'critical_error_rate' WHEN coalesce(avg_qa_score, 0) < 85 THEN 'qa_score'
         WHEN pass_rate < 85 THEN 'pass_rate' WHEN avg_csat < 4.2 THEN 'csat' ELSE 'none' END AS main_risk
FROM ${kpi_overview}, teams, riskiest, ${agent_eligibility_summary}, ${overall_trend_direction}
