SELECT
    date_trunc('hour', arrival) AS hour_start,
    count(*) AS n_rows,
    sum(null_cells)::BIGINT AS missing_cells,
    sum(bad_score)::BIGINT AS invalid_scores,
    sum(bad_csat)::BIGINT AS invalid_csat,
    sum(bad_time)::BIGINT AS invalid_times,
    sum(bad_errors)::BIGINT AS invalid_errors,
    sum(bad_critical)::BIGINT AS invalid_critical,
    sum(bad_status)::BIGINT AS invalid_status,
    sum(bad_date)::BIGINT AS invalid_dates,
    max(arrival::DATE - day)::INT AS max_delay_days
FROM (SELECT *, make_timestamp(epoch_us(received_at)) AS arrival FROM ${checked_raw_rows})
GROUP BY 1
