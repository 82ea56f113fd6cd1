"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    count,
    floor,
    grouping_id,
    isnull,
    percentile,
    when,
)

from gradewell.operators.ordering import with_running_totals
from gradewell.operators.skew import lookup_join
from gradewell.storage.scratch import checkpoint

# Spark's exact percentile holds every distinct value of a group in one task's memory.
MAX_DISTINCT_VALUES = 100_000


def compute_medians(
    rows: DataFrame, keys: Sequence[str], value: str, n_distinct: int | None = None
) -> DataFrame:
    """Compute `median`, `n_values` and `n_missing` (null count) per group, plus an overall row flagged `is_overall`.

    Groups are first aggregated to a count per distinct value. For a rating scale, this reduces even the
    largest group to a few rows. For high-cardinality columns, the middle values are located by their
    position in a distributed sort. If there are two middle values, they are averaged.

    `n_distinct` is the approximate cardinality of `value`. If omitted, it is estimated in an extra pass.
    """
    counts = rows.groupingSets([[*keys, value], [value]], *keys, value).agg(
        (grouping_id() > 0).alias("is_overall"), count("*").alias("n_rows")
    )
    counts = counts.withColumn(
        "n_values", when(isnull(value), 0).otherwise(col("n_rows"))
    )
    group_keys = ["is_overall", *keys]
    if n_distinct is None:
        n_distinct = rows.agg(approx_count_distinct(value)).first()[0]
    if n_distinct <= MAX_DISTINCT_VALUES:
        return _aggregate_medians(
            counts, group_keys, percentile(value, 0.5, col("n_values"))
        )

    cumulative_counts = checkpoint(
        with_running_totals(counts, [*group_keys, value], {"last_place": "n_values"})
    )
    midpoint = F.max("last_place") - (F.sum("n_values") - 1) / 2
    midpoints = checkpoint(
        cumulative_counts.groupBy(*group_keys).agg(midpoint.alias("middle"))
    )
    lower = F.min(when(col("last_place") >= floor("middle"), col(value)))
    upper = F.min(when(col("last_place") >= ceil("middle"), col(value)))
    return _aggregate_medians(
        lookup_join(cumulative_counts, midpoints, group_keys),
        group_keys,
        lower / 2 + upper / 2,
    )


def _aggregate_medians(
    counts: DataFrame, group_keys: Sequence[str], median: Column
) -> DataFrame:
    n_missing = F.sum("n_rows") - F.sum("n_values")
    return counts.groupBy(*group_keys).agg(
        F.sum("n_values").alias("n_values"),
        n_missing.alias("n_missing"),
        median.alias("median"),
    )
