"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    ceil,
    col,
    conv,
    explode,
    getbit,
    greatest,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from gradewell.functions import sizing
from gradewell.session import task_count
from gradewell.storage.scratch import checkpoint

# A single task processes this many rows quickly, so keys with fewer rows are not worth splitting.
MIN_PIECE_ROWS = 100_000

SALT_COUNT = "_pieces"

# 64 MB, enough to filter out most non-matching rows for up to 300 million keys.
BITMAP_BITS = 2**29

_KEY_HASH = "_key_hash"
_SALT = "_salt"


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys with more than half the average row count per task, and the number of salt buckets for each.

    There are at most twice as many hot keys as tasks, and only their hashes are kept, so the result
    is always small. A key whose hash collides with a hot key's is also salted, which is harmless.
    """
    key_counts = rows.groupBy(xxhash64(*keys).alias(_KEY_HASH)).count()
    half_task_rows = F.sum("count") / (2 * task_count(rows.sparkSession))
    bucket_size = key_counts.agg(greatest(half_task_rows, lit(MIN_PIECE_ROWS))).scalar()
    salt_counts = key_counts.select(
        _KEY_HASH, ceil(col("count") / bucket_size).alias(SALT_COUNT)
    )
    return checkpoint(salt_counts.filter(col(SALT_COUNT) > 1))


def with_salt_count(rows: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """Add the `SALT_COUNT` column from the result of `find_hot_keys`, defaulting to 1 for all other keys."""
    joined = rows.join(broadcast(hot), xxhash64(*keys) == col(_KEY_HASH), "left")
    return joined.drop(_KEY_HASH).fillna({SALT_COUNT: 1})


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a lookup `table` with few rows per key, using null-safe equality.

    The table's size is checked first, so it should be stored or checkpointed. A small table is
    broadcast. Otherwise both sides are shuffled: each hot key in `rows` is salted in proportion to its
    row count, and its lookup rows are replicated for each salt. The salt is a hash of the whole row, which
    keeps task retries deterministic; include an id column so that rows with the same key differ.
    """
    if sizing.is_broadcastable(table):
        return _null_safe_join(rows, broadcast(table), on, how)

    hot_keys = find_hot_keys(rows, on)
    salted = with_salt_count(rows, on, hot_keys).withColumn(
        _SALT, pmod(xxhash64(*rows.columns), SALT_COUNT)
    )
    replicated = with_salt_count(table, on, hot_keys).withColumn(
        _SALT, explode(sequence(lit(0), col(SALT_COUNT) - 1))
    )
    return _null_safe_join(
        salted.drop(SALT_COUNT),
        replicated.drop(SALT_COUNT).hint("merge"),
        [*on, _SALT],
        how,
    ).drop(_SALT)


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys`, a stored or checkpointed table of key columns. Suited to wide rows with few matches.

    If `keys` is too large to broadcast, a bitmap of its hashes is broadcast first to drop most non-matching rows
    before the shuffle. The bitmap has a fixed size; if it saturates, the prefilter simply drops nothing.
    """
    if sizing.is_broadcastable(keys):
        return _null_safe_join(rows, broadcast(keys), keys.columns, "left_semi")
    return lookup_join(
        rows.join(*_build_key_bitmap(keys), "left_semi"),
        keys,
        keys.columns,
        "left_semi",
    )


class KeyPrefilter:
    """Splits wide rows into possible matches and definite non-matches for a set of keys, without a shuffle.

    `keys` is a stored or checkpointed table of key columns with the same types as in the rows. If it is too large
    to broadcast, a hash bitmap is used instead, which allows false positives. Rows with the same key, including
    null, always end up on the same side of the split.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys
        self._bitmap = (
            None if sizing.is_broadcastable(keys) else _build_key_bitmap(keys)
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a key, possibly with false positives."""
        return self._sift(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows excluded from `candidates`."""
        return self._sift(rows, "left_anti")

    def _sift(self, rows: DataFrame, how: str) -> DataFrame:
        if self._bitmap is None:
            return _null_safe_join(rows, broadcast(self._keys), self._keys.columns, how)
        return rows.join(*self._bitmap, how)


def split_duplicate_candidates(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into possible duplicates and rows with a unique key. Null keys form one group.

    Only the keys are shuffled. If the table is small for the cluster, all rows are returned as possible duplicates.
    """
    if (
        rows.count()
        <= MIN_PIECE_ROWS * rows.sparkSession.sparkContext.defaultParallelism
    ):
        return rows, rows.limit(0)
    duplicate_filter = KeyPrefilter(
        checkpoint(rows.groupBy(key).count().filter(col("count") > 1).select(key))
    )
    return duplicate_filter.candidates(rows), duplicate_filter.others(rows)


def _build_key_bitmap(keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return a broadcast bitmap of the key hashes and a join condition that tests whether a row's bit is set."""
    position = pmod(xxhash64(*keys.columns), lit(BITMAP_BITS)) + 1
    bucket = bitmap_bucket_number(position)
    bit = bitmap_bit_position(position)
    bitmap = keys.groupBy(bucket.alias("_block")).agg(
        bitmap_construct_agg(bit).alias("_bits")
    )
    byte = conv(F.hex(substring("_bits", (bit / 8).cast("int") + 1, 1)), 16, 10).cast(
        "int"
    )
    is_set = (bucket == col("_block")) & (getbit(byte, (bit % 8).cast("int")) == 1)
    return broadcast(checkpoint(bitmap)), is_set


def _null_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in on}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
