SELECT ingest_seq, evaluation_id, batch_id, len(failed)::INT AS n_failed, array_to_string(failed, ',') AS failed_checks
FROM ${screened_rows}
WHERE len(failed) > 0
