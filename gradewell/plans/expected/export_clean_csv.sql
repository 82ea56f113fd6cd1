SELECT
    *,
    week(eval_date)::INT AS eval_week,
    month(eval_date)::INT AS eval_month,
    monthname(eval_date) AS month_name,
    year(eval_date)::INT AS eval_year,
    dayname(eval_date) AS day_of_week,
    CASE WHEN evaluation_score >= 95 THEN 'Excellent' WHEN evaluation_score >= 90 THEN 'Good'
         WHEN evaluation_score >= 85 THEN 'Meets Target' WHEN evaluation_score < 85 THEN 'Below Target'
         ELSE 'Unknown' END AS qa_category,
    if(critical_error = 'Yes', 1, 0) AS critical_error_flag,
    if(status = 'Pass', 1, 0) AS pass_flag
FROM evaluations
