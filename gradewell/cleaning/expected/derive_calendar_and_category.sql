SELECT
    ingest_seq,
    day AS eval_date,
    week(day)::INT AS eval_week,
    month(day)::INT AS eval_month,
    monthname(day) AS month_name,
    year(day)::INT AS eval_year,
    dayname(day) AS day_of_week,
    CASE WHEN evaluation_score >= 95 THEN 'Excellent' WHEN evaluation_score >= 90 THEN 'Good'
         WHEN evaluation_score >= 85 THEN 'Meets Target' WHEN evaluation_score < 85 THEN 'Below Target'
         ELSE 'Unknown' END AS qa_category,
    if(regexp_full_match(lower(critical_error), '[\t-\r\x{85}\pZ]*yes[\t-\r\x{85}\pZ]*'), 1, 0) AS critical_error_flag,
    if(regexp_full_match(lower(status), '[\t-\r\x{85}\pZ]*pass[\t-\r\x{85}\pZ]*'), 1, 0) AS pass_flag
FROM ${checked_raw_rows}
