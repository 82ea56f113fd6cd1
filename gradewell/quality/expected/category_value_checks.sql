SELECT
    'critical_error' AS column_name,
    critical_error AS raw_value,
    count(*) AS n_rows,
    coalesce(critical_error IN ('Yes', 'No'), false) AS allowed
FROM evaluations_raw
GROUP BY critical_error
UNION ALL
SELECT 'status', status, count(*), coalesce(status IN ('Pass', 'Fail'), false)
FROM evaluations_raw
GROUP BY status
