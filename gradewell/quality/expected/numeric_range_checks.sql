WITH raw AS ${checked_raw_rows}
SELECT
    'evaluation_score' AS column_name,
    count(*) FILTER (bad_score = 1) AS invalid_count,
    min(evaluation_score) AS min_found,
    max(evaluation_score) AS max_found
FROM raw
UNION ALL
SELECT 'customer_satisfaction', count(*) FILTER (bad_csat = 1), min(customer_satisfaction), max(customer_satisfaction)
FROM raw
UNION ALL
SELECT 'resolution_time_min', count(*) FILTER (bad_time = 1), min(resolution_time_min), max(resolution_time_min)
FROM raw
UNION ALL
SELECT 'errors', count(*) FILTER (bad_errors = 1), min(errors), max(errors)
FROM raw
