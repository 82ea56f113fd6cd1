-- Errors and critical errors by process. The risk level judges the unrounded rate, the target flag the rounded one.
WITH processes AS (
    SELECT
        process,
        sum(n_evaluations) AS n_evaluations,
        rounded_mean(sum(score_micros), sum(score_count), 2) AS avg_qa_score,
        if(abs(sum(errors_micros)) <= pow(2, 63) * 1e6, try_sum(errors_sum), NULL) AS total_errors,
        rounded_mean(sum(errors_micros), sum(errors_count), 2) AS avg_errors,
        sum(critical_errors) AS critical_errors,
        rounded_percent(sum(critical_errors), sum(n_evaluations), 2) AS critical_error_rate,
        rounded_mean(sum(csat_micros), sum(csat_count), 2) AS avg_csat,
        rounded_mean(sum(time_micros), sum(time_count), 2) AS avg_resolution_time
    FROM process_totals
    GROUP BY process
)
SELECT
    *,
    CASE
        WHEN 100 * critical_errors / n_evaluations >= 3 THEN 'HIGH RISK'
        WHEN 100 * critical_errors / n_evaluations >= :critical_rate_limit THEN 'MEDIUM RISK'
        ELSE 'LOW RISK'
    END AS risk_level,
    critical_error_rate < :critical_rate_limit AS critical_on_target
FROM processes
ORDER BY critical_error_rate DESC, process
