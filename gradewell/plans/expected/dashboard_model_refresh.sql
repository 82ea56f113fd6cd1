SELECT
    calendar_date,
    is_weekday,
    count(eval_date) AS n_evaluations,
    count(DISTINCT agent) AS agents_evaluated,
    avg(evaluation_score) AS avg_qa_score,
    avg(if(status = 'Pass', 100, 0)) AS pass_rate,
    avg(if(critical_error = 'Yes', 100, 0)) AS critical_error_rate,
    avg(customer_satisfaction) AS avg_csat,
    avg(resolution_time_min) AS avg_resolution_time
FROM ${calendar_dimension}
LEFT JOIN evaluations ON eval_date = calendar_date
GROUP BY calendar_date, is_weekday
