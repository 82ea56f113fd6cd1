WITH history AS (
    FROM ${export_clean_csv}
    UNION ALL BY NAME
    FROM ${clean_evaluations} ANTI JOIN evaluations USING (evaluation_id)
)
SELECT
    eval_year,
    eval_month,
    month_name,
    eval_week,
    day_of_week,
    qa_category,
    count(*) AS n_evaluations,
    count(*) FILTER (data_valid) AS valid_rows,
    sum(pass_flag)::BIGINT AS passes,
    sum(critical_error_flag)::BIGINT AS critical_errors,
    avg(customer_satisfaction) AS avg_csat
FROM history
GROUP BY ALL
