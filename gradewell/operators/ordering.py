"""Row numbers, running totals and lagged values over a global ordering.

A window without `partitionBy` sorts all rows in one task. These functions instead range-partition the
table by its sort key, process each partition in its own task, and take any state needed from preceding
partitions from a summary with one row per partition. Only that summary is processed in a single task
or broadcast, and it has at most `spark.sql.shuffle.partitions` rows.

The sort key must be unique. Many ties in the first column then cause no skew, because the tiebreaker
columns spread those rows across several partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from gradewell.storage.scratch import checkpoint

Order = Sequence[Column | str]

_RANGE = "_range"
_ROW_ID = "_serial"


def _partition_by_range(df: DataFrame, order_by: Order) -> DataFrame:
    # Spark samples the data to choose range boundaries, so checkpoint to keep them stable when the result is reused.
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        ordered.withColumns(
            {_RANGE: spark_partition_id(), _ROW_ID: monotonically_increasing_id()}
        )
    )


def _preceding_ranges_window() -> WindowSpec:
    return Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)


def _all_ranges_window() -> WindowSpec:
    return Window.orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_row_numbers(
    df: DataFrame, order_by: Order, output_column: str, total_as: str | None = None
) -> DataFrame:
    """Add a global 1-based row number in the given order and, optionally, the total row count."""
    partitioned = _partition_by_range(df, order_by)
    partition_stats = partitioned.groupBy(_RANGE).agg(
        count("*").alias("_size"), F.min(_ROW_ID).alias("_first")
    )
    preceding_count = coalesce(F.sum("_size").over(_preceding_ranges_window()), lit(0))
    total_count = (
        [F.sum("_size").over(_all_ranges_window()).alias(total_as)] if total_as else []
    )
    offsets = partition_stats.select(
        _RANGE, (preceding_count + 1 - col("_first")).alias("_shift"), *total_count
    )
    numbered = partitioned.join(broadcast(offsets), _RANGE).withColumn(
        output_column, col(_ROW_ID) + col("_shift")
    )
    return numbered.drop(_RANGE, _ROW_ID, "_shift")


def with_running_totals(
    df: DataFrame,
    order_by: Order,
    running: Mapping[str, str],
    overall: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals that include the current row and, optionally, grand totals.

    `running` and `overall` map each output column name to the non-null input column to sum.
    """
    overall = overall or {}
    partitioned = _partition_by_range(df, order_by)
    value_columns = dict.fromkeys([*running.values(), *overall.values()])
    partition_totals = partitioned.groupBy(_RANGE).agg(
        *(F.sum(column).alias(column) for column in value_columns)
    )
    offsets = partition_totals.select(
        _RANGE,
        *(
            coalesce(F.sum(column).over(_preceding_ranges_window()), lit(0)).alias(name)
            for name, column in running.items()
        ),
        *(
            F.sum(column).over(_all_ranges_window()).alias(name)
            for name, column in overall.items()
        ),
    )
    running_window = (
        Window.partitionBy(_RANGE)
        .orderBy(_ROW_ID)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(name) + F.sum(column).over(running_window)
        for name, column in running.items()
    }
    return (
        partitioned.join(broadcast(offsets), _RANGE)
        .withColumns(running_totals)
        .drop(_RANGE, _ROW_ID)
    )


def with_previous_row(
    df: DataFrame, order_by: Order, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add a struct with the previous row's values for `columns`. It is null for the first row."""
    partitioned = _partition_by_range(df, order_by)
    values = struct(*columns)
    last_rows = partitioned.groupBy(_RANGE).agg(
        max_by(values, _ROW_ID).alias(output_column)
    )
    boundary_rows = last_rows.select(
        _RANGE, lag(output_column).over(Window.orderBy(_RANGE)).alias(output_column)
    )
    previous = coalesce(
        lag(values).over(Window.partitionBy(_RANGE).orderBy(_ROW_ID)), output_column
    )
    return (
        partitioned.join(broadcast(boundary_rows), _RANGE)
        .withColumn(output_column, previous)
        .drop(_RANGE, _ROW_ID)
    )


def top_n(df: DataFrame, order_by: Order, n: int, rank_as: str) -> DataFrame:
    """Return the top `n` rows, ranked from 1. Each task keeps only `n` rows, which avoids a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_as, row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_as: str
) -> DataFrame:
    """Return the top `n` rows of each group, ranked from 1.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark applies the limit
    in every task before the shuffle, so the final task for a group receives only the candidate rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_as, rank).filter(col(rank_as) <= n)
