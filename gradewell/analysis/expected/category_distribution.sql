WITH valid AS (SELECT evaluation_score AS score FROM evaluations WHERE data_valid),
categories (qa_category, sort_order, low, high) AS (
    VALUES ('Excellent', 1, 95, 'inf'::DOUBLE), ('Good', 2, 90, 95), ('Meets Target', 3, 85, 90),
           ('Below Target', 4, '-inf'::DOUBLE, 85)
)
SELECT
    qa_category,
    sort_order,
    count(score) AS n_evaluations,
    round((100 * count(score) / (SELECT nullif(count(*), 0) FROM valid))::DECIMAL(38, 9), 2)::DOUBLE AS percentage
FROM categories
LEFT JOIN valid ON score >= low AND score < high
GROUP BY qa_category, sort_order
