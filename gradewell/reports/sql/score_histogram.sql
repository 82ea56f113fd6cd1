-- Evaluations in six buckets of the score; one without a score falls into the lowest.
WITH scores AS (
    SELECT coalesce(score_floor, 70) AS from_score, sum(n_evaluations) AS n_evaluations
    FROM process_totals
    GROUP BY 1
),
buckets AS (
    SELECT *, sum(n_evaluations) OVER () AS n_all FROM scores
)
SELECT
    -- The bucket labels, padded so that their brackets line up.
    CASE from_score
        WHEN 95 THEN '95-100 (Excellent)'
        WHEN 90 THEN '90-94  (Good)'
        WHEN 85 THEN '85-89  (Meets Target)'
        WHEN 80 THEN '80-84  (Near Target)'
        WHEN 75 THEN '75-79  (Needs Improvement)'
        ELSE '< 75   (Critical)'
    END AS score_bucket,
    n_evaluations,
    rounded_percent(n_evaluations, n_all, 2) AS percentage
FROM buckets
ORDER BY from_score DESC
