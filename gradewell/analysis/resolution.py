"""Distribution of resolution time, which is long-tailed and has many ties at round numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
    when,
)

from gradewell.operators.filters import filter_non_null
from gradewell.operators.ordering import with_row_numbers
from gradewell.operators.reshape import grouping_label

PERCENTILES = (25, 50, 75, 90, 95, 99)

# KLL sketches of this size keep the rank error within 0.02% per group, with 99% confidence.
_SKETCH_SIZE = 16_384
_SPLITS_PER_MERGE = 512


def ntile_from_rank(rank: Column, n_rows: Column, n_buckets: int) -> Column:
    """Compute the `ntile` bucket for a rank. The first `n_rows % n_buckets` buckets each hold one extra row."""
    bucket_size = call_function("div", n_rows, lit(n_buckets))
    n_large_buckets = n_rows % n_buckets
    large_bucket_idx = call_function("div", rank - 1, bucket_size + 1)
    small_bucket_idx = call_function("div", rank - 1 - n_large_buckets, bucket_size)
    return (
        when(large_bucket_idx < n_large_buckets, large_bucket_idx).otherwise(
            small_bucket_idx
        )
        + 1
    ).cast("int")


def assign_quantile_buckets(evaluations: DataFrame) -> DataFrame:
    """Assign each evaluation its exact rank, quartile and decile by resolution time. Ties are broken by id."""
    sort_cols = ["resolution_time_min", "evaluation_id"]
    ranked = with_row_numbers(
        filter_non_null(evaluations, *sort_cols).select(*sort_cols),
        sort_cols,
        "time_rank",
        total_as="n_rows",
    )
    rank, n_rows = col("time_rank"), col("n_rows")
    return ranked.select(
        "evaluation_id",
        "resolution_time_min",
        rank,
        ntile_from_rank(rank, n_rows, 4).alias("quartile"),
        ntile_from_rank(rank, n_rows, 10).alias("decile"),
    )


def estimate_percentiles(evaluations: DataFrame) -> DataFrame:
    """Estimate resolution time `PERCENTILES` overall, by process and by team, using mergeable KLL sketches."""
    # Build the sketches once, by team and process. Pre-merge them within each batch of input partitions, so that
    # no single task has to merge a large group's sketches from all file splits.
    partition_batch = (spark_partition_id() / _SPLITS_PER_MERGE).cast("int")
    batched = filter_non_null(evaluations, "resolution_time_min").withColumn(
        "stretch", partition_batch
    )
    sketch_agg = kll_sketch_agg_double("resolution_time_min", _SKETCH_SIZE).alias(
        "sketch"
    )
    partial_sketches = batched.groupBy("team", "process", "stretch").agg(
        count("*").alias("n_evaluations"), sketch_agg
    )
    merged_sketches = partial_sketches.groupingSets(
        [["process"], ["team"], []], "process", "team"
    ).agg(
        grouping_label(["process", "team"]).alias("context_type"),
        F.sum("n_evaluations").alias("n_evaluations"),
        kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
    )

    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([p / 100 for p in PERCENTILES])
    )
    exploded_estimates = explode(
        map_from_arrays(lit(list(PERCENTILES)), estimates)
    ).alias("percentile", "minutes")
    percentiles = merged_sketches.select(
        "*",
        coalesce("process", "team", "context_type").alias("context_value"),
        exploded_estimates,
    )
    return percentiles.select(
        "context_type", "context_value", "percentile", "n_evaluations", "minutes"
    )
