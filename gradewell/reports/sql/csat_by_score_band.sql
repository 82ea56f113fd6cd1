-- Whether higher scores go with happier customers. An evaluation without a score falls into the lowest band.
SELECT
    CASE
        WHEN score_floor >= 95 THEN 'A: 95-100'
        WHEN score_floor >= 90 THEN 'B: 90-94'
        WHEN score_floor >= 85 THEN 'C: 85-89'
        WHEN score_floor >= 80 THEN 'D: 80-84'
        ELSE 'E: <80'
    END AS qa_band,
    sum(n_evaluations) AS n_evaluations,
    rounded_mean(sum(csat_micros), sum(csat_count), 3) AS avg_csat,
    round(min(min_csat), 1) AS min_csat,
    round(max(max_csat), 1) AS max_csat,
    rounded_mean(sum(time_micros), sum(time_count), 2) AS avg_resolution_time
FROM process_totals
GROUP BY 1
ORDER BY qa_band
