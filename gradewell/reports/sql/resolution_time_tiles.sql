-- Exact quartiles and deciles of resolution time, as NTILE would cut them.
-- A distinct time takes a run of ranks and so does a tile; where they overlap is what the time gives the tile.
WITH shares AS (
    SELECT
        tile_count,
        tile_no,
        resolution_time_min AS minutes,
        (tile_no - 1) * (n_total DIV tile_count) + least(tile_no - 1, n_total % tile_count) AS ranks_before_tile,
        tile_no * (n_total DIV tile_count) + least(tile_no, n_total % tile_count) AS last_rank_of_tile,
        least(last_rank, last_rank_of_tile) - greatest(last_rank - n_evaluations, ranks_before_tile) AS n_rows
    FROM time_ranks
    LATERAL VIEW explode(array(4, 10)) AS tile_count
    LATERAL VIEW explode(sequence(1, tile_count)) AS tile_no
)
SELECT
    tile_count,
    tile_no,
    sum(n_rows) AS n_evaluations,
    round(min(minutes), 1) AS min_minutes,
    rounded_mean(sum(n_rows * micros(minutes)), sum(n_rows), 1) AS avg_minutes,
    round(max(minutes), 1) AS max_minutes
FROM shares
WHERE n_rows > 0
GROUP BY tile_count, tile_no
ORDER BY tile_count, tile_no
