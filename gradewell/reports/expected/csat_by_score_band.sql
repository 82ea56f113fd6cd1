WITH bands (from_score, qa_band) AS (
    VALUES (95, 'A: 95-100'), (90, 'B: 90-94'), (85, 'C: 85-89'), (80, 'D: 80-84'), ('-inf'::DOUBLE, 'E: <80')
)
SELECT
    qa_band,
    count(*) AS n_evaluations,
    round(avg(customer_satisfaction)::DECIMAL(38, 9), 3)::DOUBLE AS avg_csat,
    round(min(customer_satisfaction)::DECIMAL(38, 9), 1)::DOUBLE AS min_csat,
    round(max(customer_satisfaction)::DECIMAL(38, 9), 1)::DOUBLE AS max_csat,
    round(avg(resolution_time_min)::DECIMAL(38, 9), 2)::DOUBLE AS avg_resolution_time
FROM evaluations
ASOF JOIN bands ON coalesce(evaluation_score, 0) >= from_score
WHERE data_valid
GROUP BY qa_band
