WITH relationships (relationship, variable_a, variable_b) AS (
    VALUES ('QA Score vs CSAT', 'evaluation_score', 'customer_satisfaction'),
           ('QA Score vs Resolution Time', 'evaluation_score', 'resolution_time_min'),
           ('Errors vs CSAT', 'errors', 'customer_satisfaction'),
           ('Critical Errors vs QA Score', 'critical_error_flag', 'evaluation_score')
),
matrix AS (SELECT variable_a, variable_b, pearson_r::DECIMAL(38, 12) AS r FROM ${correlation_matrix})
SELECT
    relationship,
    round(r, 4)::DOUBLE AS pearson_r,
    CASE WHEN abs(r) >= 0.7 THEN 'Strong' WHEN abs(r) >= 0.4 THEN 'Moderate' WHEN abs(r) >= 0.2 THEN 'Weak'
         ELSE 'Negligible' END AS strength,
    CASE sign(r) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' ELSE 'None' END AS direction,
    printf('%s %s correlation (r = %.4f)', strength, lower(direction), coalesce(pearson_r, 'nan')) AS interpretation
FROM relationships
JOIN matrix USING (variable_a, variable_b)
