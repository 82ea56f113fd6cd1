WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(eval_date)), 1, 1), make_date(year(max(eval_date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS d
    FROM evaluations
)
SELECT
    d AS calendar_date,
    year(d)::INT AS calendar_year,
    month(d)::INT AS month_number,
    monthname(d) AS month_name,
    'Q' || quarter(d) AS quarter_label,
    (count(*) FILTER (dayofyear(d) = 1 OR isodow(d) = 1) OVER (PARTITION BY year(d) ORDER BY d))::INT AS week_number,
    dayname(d) AS day_of_week,
    isodow(d) <= 5 AS is_weekday
FROM days
