WITH evaluations AS (
    SELECT * REPLACE (try_cast(eval_date AS DATE) AS eval_date), row_state <> 'invalid' AS data_valid
    FROM ${stream_validated_ingest}
)
SELECT * FROM ${daily_trend}
