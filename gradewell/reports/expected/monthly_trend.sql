WITH months AS (
    SELECT
        strftime(eval_date, '%Y-%m') AS period,
        year(eval_date)::INT AS eval_year,
        month(eval_date)::INT AS eval_month,
        monthname(eval_date) AS month_name,
        count(*) AS n_evaluations,
        round(avg(evaluation_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_qa_score,
        round(avg(if(status = 'Pass', 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS pass_rate,
        round(avg(if(critical_error = 'Yes', 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS critical_error_rate,
        round(avg(customer_satisfaction)::DECIMAL(38, 9), 2)::DOUBLE AS avg_csat,
        round(avg(resolution_time_min)::DECIMAL(38, 9), 2)::DOUBLE AS avg_resolution_time
    FROM evaluations
    WHERE data_valid AND eval_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT
    *,
    lag(avg_qa_score) OVER (ORDER BY period) AS prev_qa_score,
    round(avg_qa_score - prev_qa_score, 2) AS qa_change,
    lag(avg_csat) OVER (ORDER BY period) AS prev_csat,
    round(avg_csat - prev_csat, 2) AS csat_change,
    CASE WHEN qa_change > 0.5 THEN 'Improving' WHEN qa_change < -0.5 THEN 'Declining'
         WHEN qa_change IS NOT NULL THEN 'Stable' ELSE '—' END AS trend
FROM months
