WITH evaluations_raw AS (
    SELECT line_id AS ingest_seq, 0 AS batch_id, NULL AS received_at, * EXCLUDE (line_id) FROM ${ingest_csv_exports}
),
evaluations AS ${clean_evaluations}
SELECT
    n_rows AS raw_rows,
    quality_score,
    (SELECT count(*) FROM evaluations) AS clean_rows,
    n_evaluations AS valid_rows,
    avg_qa_score,
    coalesce(pass_rate, 0) AS pass_rate,
    coalesce(critical_error_rate, 0) AS critical_error_rate,
    avg_errors,
    avg_csat,
    avg_resolution_time,
    n_teams,
    n_processes,
    (SELECT count(*) FROM ${agent_performance}) AS n_agent_groups,
    (SELECT count(*) FROM ${monthly_trend}) AS n_months
FROM ${data_quality_verdict}, ${kpi_overview}
