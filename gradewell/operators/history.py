"""Skew-tolerant running and rolling sums over the history of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    struct,
    when,
)

from gradewell.operators.ordering import with_row_numbers
from gradewell.operators.skew import SALT_COUNT, find_hot_keys, with_salt_count
from gradewell.session import task_count


def with_running_and_rolling_sums(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    window_size: int,
) -> DataFrame:
    """Add the row number (`place`), `running_sum` and `rolling_sum` over `window_size` rows within each key.

    `order_by` must be unique within a key, and `value_column` must be non-null. A regular key is processed
    as a single block with a standard window. A hot key is split into blocks that are processed in parallel.
    """
    hot_keys = find_hot_keys(df, [key])
    if hot_keys.isEmpty():
        blocks = _as_single_blocks(df)
    else:
        annotated = with_salt_count(df, [key], hot_keys)
        regular_blocks = _as_single_blocks(
            annotated.filter(col(SALT_COUNT) == 1).drop(SALT_COUNT)
        )
        hot_blocks = _split_into_blocks(
            annotated.filter(col(SALT_COUNT) > 1).drop(SALT_COUNT),
            key,
            order_by,
            value_column,
            window_size,
        )
        blocks = regular_blocks.unionByName(hot_blocks)

    block_window = Window.partitionBy(key, "_block").orderBy(*order_by)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    is_original = col("_is_own")
    window_columns = {
        "place": col("_rows_before") + count_if(is_original).over(running_window),
        "running_sum": col("_sum_before")
        + F.sum(when(is_original, col(value_column))).over(running_window),
        "rolling_sum": F.sum(value_column).over(
            block_window.rowsBetween(1 - window_size, 0)
        ),
    }
    return (
        blocks.withColumns(window_columns)
        .filter(is_original)
        .select(*df.columns, *window_columns)
    )


def _as_single_blocks(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_block": lit(0),
            "_is_own": lit(True),
            "_rows_before": lit(0),
            "_sum_before": lit(0),
        }
    )


def _split_into_blocks(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    window_size: int,
) -> DataFrame:
    """Split the ordered rows into contiguous blocks, one per task.

    Each block gets the row count and sum of its key's preceding blocks as offsets. The trailing rows of the
    previous block are copied in to complete its first rolling windows. These overlap rows have `_is_own` set to false.
    """
    index = col("_position") - 1
    block_size = greatest(
        ceil(col("_total") / task_count(df.sparkSession)), lit(window_size)
    )
    numbered = with_row_numbers(df, [key, *order_by], "_position", total_as="_total")
    blocks = numbered.withColumn("_block", floor(index / block_size))

    # One row per (hot key, block) pair, so at most three times the task count.
    block_totals = blocks.groupBy(key, "_block").agg(
        count("*").alias("_rows"), F.sum(value_column).alias("_sum")
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = block_totals.select(
        struct(key, "_block").alias("_piece"),
        coalesce(F.sum("_rows").over(preceding_window), lit(0)).alias("_rows_before"),
        coalesce(F.sum("_sum").over(preceding_window), lit(0)).alias("_sum_before"),
    )

    overlaps_next_block = block_size - index % block_size < window_size
    is_original_flags = when(overlaps_next_block, lit([True, False])).otherwise(
        lit([True])
    )
    return (
        blocks.join(broadcast(offsets), struct(key, "_block") == col("_piece"))
        .withColumn("_is_own", explode(is_original_flags))
        .withColumn(
            "_block", when(col("_is_own"), col("_block")).otherwise(col("_block") + 1)
        )
        .drop("_position", "_total", "_piece")
    )
