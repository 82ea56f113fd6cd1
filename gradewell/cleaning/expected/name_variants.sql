WITH names AS (
    SELECT column_name, clean_value, sum(n_rows)::BIGINT AS n_rows
    FROM ${normalize_labels}
    WHERE column_name IN ('agent', 'team', 'supervisor', 'process')
    GROUP BY ALL
)
SELECT *, first(clean_value) OVER family AS likely_name, first(n_rows) OVER family AS likely_rows
FROM names
WINDOW family AS (
    PARTITION BY column_name, lower(regexp_replace(clean_value, '[\t-\r\x{85}\pZ\pP]', '', 'g'))
    ORDER BY n_rows DESC, length(clean_value), clean_value
)
QUALIFY clean_value <> likely_name
