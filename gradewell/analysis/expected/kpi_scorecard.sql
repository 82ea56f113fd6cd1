WITH k AS (
    SELECT *, coalesce(pass_rate, 0) AS passed, coalesce(critical_error_rate, 0) AS critical FROM ${kpi_overview}
)
SELECT card.*
FROM k, LATERAL (VALUES
    ('Total Evaluations', n_evaluations::DOUBLE, 'N/A', 'N/A', 'count'),
    ('Average QA Score', avg_qa_score, '>= 85%', if(avg_qa_score >= 85, 'On Target', 'Below Target'), '%'),
    ('Pass Rate', passed, '>= 85%', if(passed >= 85, 'On Target', 'Below Target'), '%'),
    ('Fail Rate', round(100 - passed, 2), '< 15%', if(passed >= 85, 'On Target', 'Above Target'), '%'),
    ('Critical Error Rate', critical, '< 2%', if(critical < 2, 'On Target', 'Above Target'), '%'),
    ('Average Errors per Evaluation', avg_errors, 'N/A', 'N/A', 'count'),
    ('Average CSAT', avg_csat, '>= 4.2', if(avg_csat >= 4.2, 'On Target', 'Below Target'), '1–5 scale'),
    ('Average Resolution Time', avg_resolution_time, 'Trend Analysis', 'Monitor', 'minutes')
) AS card (kpi, kpi_value, target, kpi_status, unit)
