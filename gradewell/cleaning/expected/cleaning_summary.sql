WITH raw AS (SELECT count(*) AS raw_rows, count(DISTINCT version) AS n_versions FROM ${checked_raw_rows}),
kept AS (
    SELECT
        count(*) AS clean_rows,
        count(*) - count(day) AS invalid_dates,
        count(*) - count(supervisor) AS missing_supervisors,
        count(*) - count(customer_satisfaction) AS missing_csat,
        count(*) FILTER (len(failed) = 0) AS valid_rows,
        count(*) FILTER (len(failed) > 0) AS invalid_rows
    FROM ${screened_rows}
)
SELECT raw_rows, raw_rows - n_versions AS full_duplicates, n_versions - clean_rows AS id_duplicates, kept.*
FROM raw, kept
