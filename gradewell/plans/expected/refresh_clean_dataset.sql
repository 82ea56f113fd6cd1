WITH earlier AS (
    SELECT * FROM evaluations_raw WHERE epoch(received_at) < epoch(TIMESTAMP '2026-12-01')
),
before_refresh AS (
    WITH evaluations_raw AS (FROM earlier) FROM ${screened_rows}
)
SELECT
    a.evaluation_id,
    a.ingest_seq,
    CASE WHEN b.ingest_seq IS NULL THEN 'added' WHEN b.ingest_seq <> a.ingest_seq THEN 'replaced'
         WHEN b.csat IS DISTINCT FROM a.csat THEN 'refilled' ELSE 'kept' END AS refresh_action,
    b.csat AS csat_before,
    a.csat AS csat_after,
    len(b.failed) = 0 AS valid_before,
    len(a.failed) = 0 AS valid_after
FROM ${screened_rows} AS a
LEFT JOIN before_refresh AS b ON a.evaluation_id IS NOT DISTINCT FROM b.evaluation_id
