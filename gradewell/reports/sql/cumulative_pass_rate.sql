-- Running totals of evaluations and passes since the first month. The window runs over one row per month.
WITH months AS (
    SELECT trunc(eval_date, 'month') AS month_start, sum(n_evaluations) AS n_evaluations, sum(n_passed) AS n_passed
    FROM process_totals
    WHERE eval_date IS NOT NULL
    GROUP BY 1
),
running AS (
    SELECT
        date_format(month_start, 'yyyy-MM') AS period,
        n_evaluations,
        n_passed,
        sum(n_evaluations) OVER so_far AS cumulative_evaluations,
        sum(n_passed) OVER so_far AS cumulative_passed
    FROM months
    WINDOW so_far AS (ORDER BY month_start)
)
SELECT *, rounded_percent(cumulative_passed, cumulative_evaluations, 2) AS cumulative_pass_rate
FROM running
ORDER BY period
