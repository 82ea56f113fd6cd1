WITH unrounded AS (
    SELECT
        avg(evaluation_score) AS score,
        avg(if(status = 'Pass', 100, 0)) AS passed,
        avg(if(critical_error = 'Yes', 100, 0)) AS critical,
        avg(customer_satisfaction) AS csat
    FROM evaluations
    WHERE data_valid
)
SELECT sheet.*, period_start, period_end
FROM ${kpi_overview}, unrounded, LATERAL (VALUES
    ('Total Evaluations', n_evaluations::DOUBLE, 'N/A'),
    ('Average QA Score', avg_qa_score, if(score >= 85, 'On Target', 'Below')),
    ('Pass Rate', pass_rate, if(passed >= 85, 'On Target', 'Below')),
    ('Fail Rate', round((100 - passed)::DECIMAL(38, 9), 2)::DOUBLE, 'N/A'),
    ('Critical Error Rate', critical_error_rate, if(critical < 2, 'On Target', 'Above')),
    ('Average Errors / Eval', avg_errors, 'Monitor'),
    ('Average CSAT', avg_csat, if(csat >= 4.2, 'On Target', 'Below')),
    ('Average Resolution Time', avg_resolution_time, 'Monitor')
) AS sheet (kpi, kpi_value, kpi_status)
