-- A value is wrapped in a list so that null counts as a value of its own.
SELECT
    evaluation_id,
    count(*) AS n_rows,
    count(DISTINCT version) AS n_versions,
    min(ingest_seq) AS kept_seq,
    concat_ws(
        ',',
        if(count(DISTINCT [eval_date]) > 1, 'eval_date', NULL),
        if(count(DISTINCT [agent]) > 1, 'agent', NULL),
        if(count(DISTINCT [team]) > 1, 'team', NULL),
        if(count(DISTINCT [supervisor]) > 1, 'supervisor', NULL),
        if(count(DISTINCT [process]) > 1, 'process', NULL),
        if(count(DISTINCT [evaluation_score]) > 1, 'evaluation_score', NULL),
        if(count(DISTINCT [errors]) > 1, 'errors', NULL),
        if(count(DISTINCT [critical_error]) > 1, 'critical_error', NULL),
        if(count(DISTINCT [customer_satisfaction]) > 1, 'customer_satisfaction', NULL),
        if(count(DISTINCT [resolution_time_min]) > 1, 'resolution_time_min', NULL),
        if(count(DISTINCT [status]) > 1, 'status', NULL)
    ) AS differing_columns
FROM ${checked_raw_rows}
GROUP BY evaluation_id
HAVING count(*) > 1
