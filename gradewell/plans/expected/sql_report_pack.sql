SELECT 1 AS report_no, 'kpi_overview' AS report_name, count(*) AS row_count FROM ${kpi_overview}
UNION ALL SELECT 2, 'team_dashboard', count(*) FROM ${team_dashboard}
UNION ALL SELECT 3, 'process_risk', count(*) FROM ${process_risk}
UNION ALL SELECT 4, 'agent_ranking', count(*) FROM ${agent_ranking}
UNION ALL SELECT 5, 'top_bottom_agents', count(*) FROM ${top_bottom_agents}
UNION ALL SELECT 6, 'monthly_trend', count(*) FROM ${monthly_trend}
UNION ALL SELECT 7, 'agents_repeatedly_below_target', count(*) FROM ${agents_repeatedly_below_target}
UNION ALL SELECT 8, 'supervisor_accountability', count(*) FROM ${supervisor_accountability}
UNION ALL SELECT 9, 'score_histogram', count(*) FROM ${score_histogram}
UNION ALL SELECT 10, 'critical_errors_by_team_process', count(*) FROM ${critical_errors_by_team_process}
UNION ALL SELECT 11, 'weekday_pattern', count(*) FROM ${weekday_pattern}
UNION ALL SELECT 12, 'resolution_time_tiles', count(*) FROM ${resolution_time_tiles}
UNION ALL SELECT 13, 'csat_by_score_band', count(*) FROM ${csat_by_score_band}
UNION ALL SELECT 14, 'cumulative_pass_rate', count(*) FROM ${cumulative_pass_rate}
UNION ALL SELECT 15, 'agent_monthly_change', count(*) FROM ${agent_monthly_change}
