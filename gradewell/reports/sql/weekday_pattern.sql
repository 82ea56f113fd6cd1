-- Quality by day of the week, numbered from Sunday. Evaluations without a date form a row of their own.
SELECT
    dayofweek(min(eval_date)) || '-' || date_format(min(eval_date), 'EEEE') AS day_of_week,
    sum(n_evaluations) AS n_evaluations,
    rounded_mean(sum(score_micros), sum(score_count), 2) AS avg_qa_score,
    rounded_percent(sum(critical_errors), sum(n_evaluations), 2) AS critical_error_rate,
    rounded_mean(sum(csat_micros), sum(csat_count), 2) AS avg_csat
FROM process_totals
GROUP BY dayofweek(eval_date)
ORDER BY day_of_week
