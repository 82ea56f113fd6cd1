WITH labels AS ${normalize_labels}
SELECT
    evaluation_id,
    derived.eval_date,
    agent_label.clean_value AS agent,
    team_label.clean_value AS team,
    supervisor_label.clean_value AS supervisor,
    process_label.clean_value AS process,
    evaluation_score,
    errors,
    critical_error_label.clean_value AS critical_error,
    csat AS customer_satisfaction,
    resolution_time_min,
    status_label.clean_value AS status,
    len(failed) = 0 AS data_valid,
    derived.* EXCLUDE (ingest_seq, eval_date)
FROM ${screened_rows} AS kept
JOIN ${derive_calendar_and_category} AS derived USING (ingest_seq)
JOIN (FROM labels WHERE column_name = 'agent') AS agent_label
    ON agent_label.raw_value IS NOT DISTINCT FROM kept.agent
JOIN (FROM labels WHERE column_name = 'team') AS team_label
    ON team_label.raw_value IS NOT DISTINCT FROM kept.team
JOIN (FROM labels WHERE column_name = 'supervisor') AS supervisor_label
    ON supervisor_label.raw_value IS NOT DISTINCT FROM kept.supervisor
JOIN (FROM labels WHERE column_name = 'process') AS process_label
    ON process_label.raw_value IS NOT DISTINCT FROM kept.process
JOIN (FROM labels WHERE column_name = 'critical_error') AS critical_error_label
    ON critical_error_label.raw_value IS NOT DISTINCT FROM kept.critical_error
JOIN (FROM labels WHERE column_name = 'status') AS status_label
    ON status_label.raw_value IS NOT DISTINCT FROM kept.status
