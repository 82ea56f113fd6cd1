SELECT
    kept.* EXCLUDE (rows_dropped),
    CASE
        WHEN bad_date + bad_score + bad_critical + bad_status = 0 AND kept.errors >= 0 AND kept.resolution_time_min > 0
        THEN if(kept.customer_satisfaction IS NULL, 'needs_csat', if(bad_csat = 0, 'valid', 'invalid'))
        ELSE 'invalid'
    END AS row_state
FROM ${dedup_keep_first} AS kept
JOIN ${checked_raw_rows} USING (ingest_seq)
