WITH evaluations AS ${clean_evaluations}
SELECT 'Data Quality' AS table_name, 28 AS row_count, NULL::BIGINT AS evaluation_total, NULL::DOUBLE AS score_total
UNION ALL SELECT 'KPIs', 8, NULL, NULL
UNION ALL SELECT 'Correlations', 4, NULL, NULL
UNION ALL SELECT 'QA Categories', 4, count(*), NULL FROM evaluations WHERE data_valid
UNION ALL SELECT 'Team Analysis', count(*), sum(n_evaluations)::BIGINT, round(sum(avg_qa_score), 2)
          FROM ${team_performance}
UNION ALL SELECT 'Process Analysis', count(*), sum(n_evaluations)::BIGINT, round(sum(avg_qa_score), 2)
          FROM ${process_risk}
UNION ALL SELECT 'Agent Analysis', count(*), sum(n_evaluations)::BIGINT, round(sum(avg_qa_score), 2)
          FROM ${agent_performance}
UNION ALL SELECT 'Monthly Trend', count(*), sum(n_evaluations)::BIGINT, round(sum(avg_qa_score), 2)
          FROM ${monthly_trend}
