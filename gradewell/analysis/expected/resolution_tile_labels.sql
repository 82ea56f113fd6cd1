SELECT
    evaluation_id,
    resolution_time_min,
    row_number() OVER by_time AS time_rank,
    (ntile(4) OVER by_time)::INT AS quartile,
    (ntile(10) OVER by_time)::INT AS decile
FROM evaluations
WHERE data_valid AND evaluation_id IS NOT NULL AND resolution_time_min IS NOT NULL
WINDOW by_time AS (ORDER BY resolution_time_min, evaluation_id)
