WITH tiled AS (
    SELECT
        tile_count,
        (ntile(tile_count) OVER (PARTITION BY tile_count ORDER BY resolution_time_min))::INT AS tile_no,
        resolution_time_min AS minutes
    FROM evaluations, (VALUES (4), (10)) AS cuts (tile_count)
    WHERE data_valid AND resolution_time_min IS NOT NULL
)
SELECT
    tile_count,
    tile_no,
    count(*) AS n_evaluations,
    round(min(minutes)::DECIMAL(38, 9), 1)::DOUBLE AS min_minutes,
    round(avg(minutes)::DECIMAL(38, 9), 1)::DOUBLE AS avg_minutes,
    round(max(minutes)::DECIMAL(38, 9), 1)::DOUBLE AS max_minutes
FROM tiled
GROUP BY tile_count, tile_no
