-- The indicators by month, with the change since the nearest earlier month that has evaluations.
-- The window runs over one row per month.
WITH months AS (
    SELECT
        trunc(eval_date, 'month') AS month_start,
        sum(n_evaluations) AS n_evaluations,
        rounded_mean(sum(score_micros), sum(score_count), 2) AS avg_qa_score,
        rounded_percent(sum(n_passed), sum(n_evaluations), 2) AS pass_rate,
        rounded_percent(sum(critical_errors), sum(n_evaluations), 2) AS critical_error_rate,
        rounded_mean(sum(csat_micros), sum(csat_count), 2) AS avg_csat,
        rounded_mean(sum(time_micros), sum(time_count), 2) AS avg_resolution_time
    FROM process_totals
    WHERE eval_date IS NOT NULL
    GROUP BY trunc(eval_date, 'month')
),
compared AS (
    SELECT *, lag(avg_qa_score) OVER by_month AS prev_qa_score, lag(avg_csat) OVER by_month AS prev_csat
    FROM months
    WINDOW by_month AS (ORDER BY month_start)
)
SELECT
    date_format(month_start, 'yyyy-MM') AS period,
    year(month_start) AS eval_year,
    month(month_start) AS eval_month,
    date_format(month_start, 'MMMM') AS month_name,
    n_evaluations,
    avg_qa_score,
    pass_rate,
    critical_error_rate,
    avg_csat,
    avg_resolution_time,
    prev_qa_score,
    round(avg_qa_score - prev_qa_score, 2) AS qa_change,
    prev_csat,
    round(avg_csat - prev_csat, 2) AS csat_change,
    CASE
        WHEN qa_change IS NULL THEN '—'
        WHEN qa_change > 0.5 THEN 'Improving'
        WHEN qa_change < -0.5 THEN 'Declining'
        ELSE 'Stable'
    END AS trend
FROM compared
ORDER BY month_start
