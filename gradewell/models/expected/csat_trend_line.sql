SELECT
    count(*) AS n_evaluations,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS pearson_r,
    min(x) AS min_score,
    max(x) AS max_score,
    intercept + slope * min_score AS csat_at_min,
    intercept + slope * max_score AS csat_at_max
FROM (SELECT evaluation_score AS x, customer_satisfaction AS y FROM evaluations WHERE data_valid)
WHERE x IS NOT NULL AND y IS NOT NULL
