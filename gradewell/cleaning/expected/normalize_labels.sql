-- Character by character: a letter is lowered after a letter and raised anywhere else.
WITH spellings AS (
    SELECT column_name, raw_value, count(*) AS n_rows
    FROM evaluations_raw
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (agent, team, supervisor, process, critical_error, status))
    GROUP BY ALL
),
stripped AS (
    SELECT *, string_split(regexp_replace(raw_value, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '') AS chars
    FROM spellings
),
normal AS (
    SELECT
        * EXCLUDE (chars),
        coalesce(
            array_to_string([
                CASE WHEN NOT regexp_matches(chars[i], '\pL') THEN chars[i]
                     WHEN regexp_matches(chars[i - 1], '\pL') THEN lower(chars[i]) ELSE upper(chars[i]) END
                FOR i IN generate_series(1, len(chars))
            ], ''),
            if(column_name = 'supervisor', 'Unknown', 'Nan')
        ) AS clean_value
    FROM stripped
)
SELECT column_name, raw_value, clean_value, n_rows, count(*) OVER (PARTITION BY column_name, clean_value) AS n_spellings
FROM normal
