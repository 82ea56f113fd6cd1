WITH variables (position, name) AS (
    VALUES (1, 'evaluation_score'), (2, 'customer_satisfaction'), (3, 'resolution_time_min'), (4, 'errors'),
           (5, 'critical_error_flag')
),
valid AS (
    SELECT [evaluation_score, customer_satisfaction, resolution_time_min, errors, if(critical_error = 'Yes', 1, 0)] AS v
    FROM evaluations
    WHERE data_valid
),
pairs AS (
    SELECT a.name AS variable_a, b.name AS variable_b, v[a.position] AS x, v[b.position] AS y
    FROM variables AS a
    CROSS JOIN variables AS b
    LEFT JOIN valid ON v[a.position] + v[b.position] IS NOT NULL
)
SELECT
    variable_a,
    variable_b,
    count(x) AS n_pairs,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS pearson_r
FROM pairs
GROUP BY variable_a, variable_b
