WITH raw AS ${checked_raw_rows}, verdict AS ${data_quality_verdict}
SELECT 'Total Records' AS metric, count(*)::VARCHAR AS metric_value, 'Dimensions' AS category FROM raw
UNION ALL SELECT 'Total Columns', '12', 'Dimensions'
UNION ALL SELECT 'Full Duplicate Rows', full_duplicates::VARCHAR, 'Duplicates' FROM verdict
UNION ALL SELECT 'Duplicate Evaluation IDs', (count(*) - count(DISTINCT [evaluation_id]))::VARCHAR, 'Duplicates'
          FROM raw
UNION ALL SELECT 'Total Missing Values', missing_cells::VARCHAR, 'Missing Values' FROM verdict
UNION ALL SELECT 'Missing — ' || column_name, missing_count::VARCHAR, 'Missing by Column' FROM ${missing_by_column}
UNION ALL SELECT 'Invalid QA Scores', coalesce(sum(bad_score), 0)::VARCHAR, 'Validation' FROM raw
UNION ALL SELECT 'Invalid CSAT', coalesce(sum(bad_csat), 0)::VARCHAR, 'Validation' FROM raw
UNION ALL SELECT 'Invalid Resolution Time', coalesce(sum(bad_time), 0)::VARCHAR, 'Validation' FROM raw
UNION ALL SELECT 'Invalid Errors Column', coalesce(sum(bad_errors), 0)::VARCHAR, 'Validation' FROM raw
UNION ALL SELECT 'Invalid Critical Error', coalesce(sum(bad_critical), 0)::VARCHAR, 'Validation' FROM raw
UNION ALL SELECT 'Invalid Status', coalesce(sum(bad_status), 0)::VARCHAR, 'Validation' FROM raw
UNION ALL SELECT 'Invalid Dates', coalesce(sum(bad_date), 0)::VARCHAR, 'Validation' FROM raw
UNION ALL SELECT 'Date Range Start', min(day)::VARCHAR, 'Date Range' FROM raw
UNION ALL SELECT 'Date Range End', max(day)::VARCHAR, 'Date Range' FROM raw
UNION ALL SELECT 'DATA QUALITY SCORE (%)', printf('%.2f', quality_score), 'Overall' FROM verdict
