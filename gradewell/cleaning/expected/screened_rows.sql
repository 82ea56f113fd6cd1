-- The first row of each id, with its satisfaction filled as `csat` and the list of checks that it fails.
WITH kept AS (
    SELECT * FROM ${checked_raw_rows} QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY evaluation_id)
),
medians AS (
    SELECT agent, process, median(customer_satisfaction) AS group_median
    FROM kept
    GROUP BY agent, process
    HAVING count(customer_satisfaction) >= 3
),
filled AS (
    SELECT
        kept.*,
        group_median,
        coalesce(customer_satisfaction, group_median, (SELECT median(customer_satisfaction) FROM kept)) AS csat
    FROM kept
    LEFT JOIN medians USING (agent, process)
)
SELECT
    *,
    [c FOR c IN [
        if(bad_date = 1, 'eval_date', NULL),
        if(bad_score = 1, 'evaluation_score', NULL),
        if(errors >= 0, NULL, 'errors'),
        if(bad_critical = 1, 'critical_error', NULL),
        if(csat BETWEEN 1 AND 5, NULL, 'customer_satisfaction'),
        if(resolution_time_min > 0, NULL, 'resolution_time_min'),
        if(bad_status = 1, 'status', NULL)
    ] IF c IS NOT NULL] AS failed
FROM filled
