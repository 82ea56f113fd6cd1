WITH records AS (
    SELECT
        line_id,
        [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM ${classified_lines}
    WHERE outcome = 'accepted'
),
readings AS (
    SELECT
        line_id,
        [if(f IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#NA', '#N/A',
                  '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, f) FOR f IN fields] AS texts,
        [if(regexp_full_match(f, ' *[+-]?[0-9]+ *'), try_cast(trim(f) AS BIGINT), NULL) FOR f IN fields] AS wholes,
        [if(regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(trim(f) AS DOUBLE)), try_cast(trim(f) AS DOUBLE), NULL) FOR f IN fields] AS decimals
    FROM records
)
SELECT
    line_id,
    wholes[1] AS evaluation_id,
    texts[2] AS eval_date,
    texts[3] AS agent,
    texts[4] AS team,
    texts[5] AS supervisor,
    texts[6] AS process,
    decimals[7] AS evaluation_score,
    wholes[8] AS errors,
    texts[9] AS critical_error,
    decimals[10] AS customer_satisfaction,
    decimals[11] AS resolution_time_min,
    texts[12] AS status
FROM readings
