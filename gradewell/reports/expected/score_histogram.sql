WITH buckets (from_score, score_bucket) AS (
    VALUES (95, '95-100 (Excellent)'), (90, '90-94  (Good)'), (85, '85-89  (Meets Target)'),
           (80, '80-84  (Near Target)'), (75, '75-79  (Needs Improvement)'), ('-inf'::DOUBLE, '< 75   (Critical)')
),
valid AS (SELECT coalesce(evaluation_score, 0) AS score FROM evaluations WHERE data_valid)
SELECT
    score_bucket,
    count(*) AS n_evaluations,
    round((100 * count(*) / (SELECT count(*) FROM valid))::DECIMAL(38, 9), 2)::DOUBLE AS percentage
FROM valid
ASOF JOIN buckets ON score >= from_score
GROUP BY score_bucket
