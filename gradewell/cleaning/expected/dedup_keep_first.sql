SELECT * EXCLUDE (batch_id, received_at), count(*) OVER (PARTITION BY evaluation_id) - 1 AS rows_dropped
FROM evaluations_raw
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY evaluation_id)
