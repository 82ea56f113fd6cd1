WITH filled AS (
    SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (ingest_seq, batch_id, received_at))) FROM evaluations_raw
)
SELECT
    column_name,
    n_rows - n_filled AS missing_count,
    round((100 * missing_count / nullif(n_rows, 0))::DECIMAL(38, 9), 2)::DOUBLE AS missing_pct
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_filled)
