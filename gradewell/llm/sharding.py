"""Deterministic shuffling of a DataFrame into shards of equal row counts.

Rows are numbered from 0 in an order that depends only on their content. A Feistel network keyed by the
seed permutes the row numbers, and the shard and slot are derived from the result by division. A data loader
that knows the seed and the row count can therefore locate any row without an index.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from gradewell.llm import batches, corpus
from gradewell.llm.words import mix64
from gradewell.operators import ordering, skew
from gradewell.session import task_count
from gradewell.storage.scratch import checkpoint

_FEISTEL_STEPS = 6
_RANGES_PER_TASK = 16


def assign_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add each row's pre-shuffle `row_number`, its `shard` and its `slot` within the shard, all contiguous from 0.

    Shard sizes differ by at most one row. The result depends on `key_columns` and the seed, not on the order or
    partitioning of the input. Null keys are treated as ordinary values. Rows with duplicate keys get separate slots,
    with ties broken by the remaining columns. Existing columns with any of the three output names are overwritten,
    and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, n_rows = _with_row_numbers(df, key_columns)

    @arrow_udf("long")
    def permute_udf(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permute(row_numbers.to_numpy(), n_rows, seed))

    permuted_df = numbered_df.withColumn("place", permute_udf("row_number"))
    shard = (col("place") % n_shards).cast("int")
    slot = call_function("div", "place", lit(n_shards))
    return corpus.unnest_columns(
        permuted_df, {"row_number": col("row_number"), "shard": shard, "slot": slot}
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_block: int = 50_000
) -> None:
    """Write `assign_shards` output as Parquet partitioned by `shard` and `block`, one slot-sorted file per partition."""
    blocks_df = sharded_df.withColumn(
        "block", call_function("div", "slot", lit(rows_per_block))
    )
    sorted_df = blocks_df.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    sorted_df.write.partitionBy("shard", "block").parquet(path)


def permute(row_numbers: np.ndarray, n_rows: int, seed: int) -> np.ndarray:
    """Map each row number to its position in a seeded permutation of `range(n_rows)`.

    The Feistel network permutes all integers of an even bit width, a domain smaller than `4 * n_rows`. Out-of-range
    results are permuted again (cycle walking), which terminates because every cycle returns to its starting value.
    """
    if len(row_numbers) and not 0 <= row_numbers.min() <= row_numbers.max() < n_rows:
        raise ValueError(f"row numbers must lie in range({n_rows})")
    half_bits = ((n_rows - 1).bit_length() + 1) // 2
    low_mask = np.uint64(2**half_bits - 1)
    round_keys = mix64(
        mix64(np.array([seed % 2**64], np.uint64))
        + np.arange(1, _FEISTEL_STEPS + 1, dtype=np.uint64)
    )
    positions = row_numbers.astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        left = positions[pending] >> half_bits
        right = positions[pending] & low_mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & low_mask)
        positions[pending] = (left << half_bits) | right
        pending = pending[positions[pending] >= n_rows]
    return positions.astype(np.int64)


def _with_row_numbers(
    df: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the rows, nested in a struct and numbered in key hash order, along with the total row count.

    Equal-width hash ranges hold equal shares of the rows regardless of skew in any one column, so their bounds need
    no sampling or checkpoint. Only the row count of each range is collected. Rows with identical keys can still
    skew a range, and such ranges are numbered with a distributed sort.
    """
    spark = df.sparkSession
    range_bits = (task_count(spark) * _RANGES_PER_TASK).bit_length()
    hashed_df = corpus.nest_columns(df, xxhash64(*key_columns).alias("hash"))
    bucketed_df = hashed_df.withColumn("range", shiftright("hash", 64 - range_bits))

    range_sizes = bucketed_df.groupBy("range").count().toArrow().sort_by("range")
    range_ids = range_sizes["range"].to_numpy()
    counts = range_sizes["count"].to_numpy()
    n_rows = int(counts.sum())
    is_skewed = counts > max(n_rows / task_count(spark), skew.MIN_PIECE_ROWS)
    # Skewed ranges are numbered together, so their positions already include the rows of earlier skewed ranges.
    offsets = (
        np.where(
            is_skewed,
            batches.lengths_to_offsets(counts * ~is_skewed)[:-1],
            batches.lengths_to_offsets(counts)[:-1],
        )
        - 1
    )
    offsets_df = broadcast(
        spark.createDataFrame(pa.table({"range": range_ids, "shift": offsets}))
    )

    row = col(corpus.ROW_STRUCT)
    tiebreakers = [
        row[name].cast("string") for name in df.columns if name not in key_columns
    ]
    sort_keys = ["hash", F.hash(*(row[key] for key in key_columns)), *tiebreakers]
    in_skewed_range = col("range").isin(range_ids[is_skewed].tolist())
    row_number_in_range = row_number().over(
        Window.partitionBy("range").orderBy(*sort_keys)
    )
    numbered_df = bucketed_df.filter(~in_skewed_range).withColumn(
        "place", row_number_in_range
    )
    if is_skewed.any():
        skewed_df = checkpoint(
            bucketed_df.filter(in_skewed_range).withColumn(
                "copy", monotonically_increasing_id()
            )
        )
        numbered_df = numbered_df.unionByName(
            ordering.with_row_numbers(skewed_df, [*sort_keys, "copy"], "place").drop(
                "copy"
            )
        )
    return (
        numbered_df.join(offsets_df, "range").withColumn(
            "row_number", col("place") + col("shift")
        ),
        n_rows,
    )
