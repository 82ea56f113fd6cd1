"""Published tables with one row per key, where the cost of an update scales with the data it changes."""

from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_distinct,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from gradewell.functions import sizing
from gradewell.operators.dedup import keep_latest
from gradewell.operators.reshape import union_all
from gradewell.operators.skew import KeyPrefilter
from gradewell.session import overridden
from gradewell.storage.releases import BUCKET_COLUMN, DELTA_BUCKET, LAYER_COLUMN, Draft
from gradewell.storage.scratch import stage

PREVIOUS_COLUMN = "previous"

# Bucket count for new tables, unless the job specifies one. The count is fixed when the table is created.
BUCKETS_SETTING = "spark.gradewell.table.buckets"
DEFAULT_BUCKETS = 256

# Consecutive ids that share a bucket (a few GB of rows). Ids increase over time, so recent changes touch few buckets.
IDS_PER_RANGE = 2**28

# Each append adds a folder to a bucket. At this limit, the next upsert compacts them into one.
MAX_FOLDERS_PER_BUCKET = 32

_PIECES_PER_BUCKET = 16
_NULL_KEY_BUCKET = -1

# Concurrent writers keep one file open per bucket, so tasks avoid a sort by bucket that would spill.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class KeyedTable:
    """A release table bucketed by key: by range for numeric keys, or by hash for string keys.

    Rows with new keys are appended as new files. Updates are written to deltas, which are merged on read
    until `compact` rewrites them into the base buckets.
    """

    name: str
    key: str
    buckets: int | None = None

    def append(self, draft: Draft, rows: DataFrame, in_place: bool = False) -> None:
        """Append rows whose keys are not stored yet, creating the table if it does not exist.

        `in_place` trades an extra scan of the keys for avoiding a large shuffle: each task writes its own
        partition, unless that would fragment the buckets into too many files.
        """
        bucketed = self._bucketed(draft, rows)
        if in_place and not self._is_scattered(bucketed):
            with overridden(draft.spark, _UNSORTED_WRITE_SETTINGS):
                draft.write_buckets(
                    self.name, bucketed, self.key, self._bucket_count(draft)
                )
        else:
            self._write(draft, bucketed)

    def upsert(self, draft: Draft, rows: DataFrame) -> None:
        """Insert or replace rows by key. For rows returned by `changes`, only updates are written as deltas."""
        if self.name not in draft.tables:
            self.append(draft, rows)
            return

        is_new = (
            isnull(PREVIOUS_COLUMN) if PREVIOUS_COLUMN in rows.columns else lit(False)
        )
        bucket = when(is_new, col(BUCKET_COLUMN)).otherwise(DELTA_BUCKET)
        to_write = [
            self._bucketed(draft, rows)
            .withColumn(BUCKET_COLUMN, bucket)
            .drop(PREVIOUS_COLUMN)
        ]
        folder_counts = Counter(draft.tables[self.name].folders.values())
        to_compact = {
            bucket
            for bucket, count in folder_counts.items()
            if count >= MAX_FOLDERS_PER_BUCKET
        }
        if to_compact - {DELTA_BUCKET}:
            to_write.append(
                self._bucketed(
                    draft, draft.read_versions(self.name, to_compact - {DELTA_BUCKET})
                )
            )
        if DELTA_BUCKET in to_compact:
            deltas = keep_latest(
                draft.read_versions(self.name, {DELTA_BUCKET}), self.key, [LAYER_COLUMN]
            )
            to_write.append(
                self._join_keys(deltas, rows, False, "left_anti").withColumn(
                    BUCKET_COLUMN, lit(DELTA_BUCKET)
                )
            )
        self._write(draft, union_all(to_write).drop(LAYER_COLUMN), replacing=to_compact)

    def compact(self, draft: Draft) -> None:
        """Merge the deltas into the affected buckets. Other buckets are not rewritten."""
        deltas = keep_latest(
            draft.read_versions(self.name, {DELTA_BUCKET}), self.key, [LAYER_COLUMN]
        )
        buckets, can_broadcast = self._locate(draft, deltas)
        unchanged = self._join_keys(
            draft.read_versions(self.name, buckets), deltas, can_broadcast, "left_anti"
        )
        self._write(
            draft,
            self._bucketed(draft, unchanged.unionByName(deltas).drop(LAYER_COLUMN)),
            replacing={DELTA_BUCKET, *buckets},
        )

    def stored_matches(self, draft: Draft, rows: DataFrame) -> DataFrame:
        """Return the stored rows matching the keys in `rows`, reading only their buckets and the deltas.

        If the keys are too large to broadcast, a prefilter drops most unmatched stored rows before the shuffle.
        """
        buckets, can_broadcast = self._locate(draft, rows)
        stored = draft.read_versions(self.name, {DELTA_BUCKET, *buckets})
        if not can_broadcast:
            keys = rows.select(
                col(self.key).try_cast(stored.schema[self.key].dataType).alias(self.key)
            )
            stored = KeyPrefilter(keys).candidates(stored)
        matched = self._join_keys(stored, rows, can_broadcast, "left_semi")
        return (
            keep_latest(matched, self.key, [LAYER_COLUMN])
            if draft.paths(self.name, {DELTA_BUCKET})
            else matched
        ).drop(LAYER_COLUMN)

    def changes(
        self, draft: Draft, incoming: DataFrame, wins_over: Callable[[Column], Column]
    ) -> DataFrame:
        """Return the inserts and updates in `incoming`, which must have one row per key.

        `wins_over` takes the stored row as a struct and returns the update condition. The result includes
        that struct in `PREVIOUS_COLUMN`, which is null for inserts.
        """
        incoming = stage(incoming)
        previous = col(PREVIOUS_COLUMN)
        stored = self.stored_matches(draft, incoming).select(
            struct("*").alias(PREVIOUS_COLUMN)
        )
        joined = incoming.join(
            stored, col(self.key).eqNullSafe(previous[self.key]), "left"
        )
        return stage(joined.filter(previous.isNull() | wins_over(previous)))

    def merge(
        self, draft: Draft, incoming: DataFrame, wins_over: Callable[[Column], Column]
    ) -> DataFrame:
        """Upsert and return the result of `changes`, creating the table if it does not exist."""
        if self.name not in draft.tables:
            self.append(draft, incoming)
            inserted = draft.read(self.name)
            return inserted.withColumn(PREVIOUS_COLUMN, lit(None).cast(inserted.schema))
        changes = self.changes(draft, incoming, wins_over)
        self.upsert(draft, changes)
        return changes

    def _bucket_count(self, draft: Draft) -> int:
        if self.name in draft.tables:
            return draft.tables[self.name].bucket_count
        return self.buckets or int(
            draft.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )

    def _bucketed(self, draft: Draft, rows: DataFrame) -> DataFrame:
        is_string_key = dict(rows.dtypes)[self.key] == "string"
        bucket_key = (
            xxhash64(self.key)
            if is_string_key
            else call_function("div", self.key, lit(IDS_PER_RANGE))
        )
        bucket = pmod(bucket_key, lit(self._bucket_count(draft)))
        return rows.withColumn(BUCKET_COLUMN, coalesce(bucket, lit(_NULL_KEY_BUCKET)))

    def _locate(self, draft: Draft, rows: DataFrame) -> tuple[set[int], bool]:
        """Return the buckets for the keys in `rows`, and whether the keys fit within the broadcast limit."""
        keys = rows.select(self.key)
        sizes = dict(
            self._bucketed(draft, keys)
            .groupBy(BUCKET_COLUMN)
            .agg(F.sum(sizing.estimate_row_bytes(keys)))
            .collect()
        )
        return set(sizes), sizing.fits_broadcast_limit(sum(sizes.values()))

    def _is_scattered(self, bucketed: DataFrame) -> bool:
        """Return whether writing without a shuffle would create too many files for the number of tasks and buckets."""
        task_buckets = bucketed.select(
            spark_partition_id().alias("_task"), BUCKET_COLUMN
        ).distinct()
        n_files, n_tasks, n_buckets = task_buckets.agg(
            F.count("*"), *map(count_distinct, task_buckets.columns)
        ).first()
        return n_files > _PIECES_PER_BUCKET * (n_tasks + n_buckets)

    def _join_keys(
        self, stored: DataFrame, rows: DataFrame, can_broadcast: bool, how: str
    ) -> DataFrame:
        keys = rows.select(col(self.key).alias("_key")).hint(
            "broadcast" if can_broadcast else "merge"
        )
        return stored.join(keys, col(self.key).eqNullSafe(col("_key")), how)

    def _write(
        self, draft: Draft, bucketed: DataFrame, replacing: Collection[int] = ()
    ) -> None:
        """Write each bucket as a few files. Rebalancing coalesces small partitions and splits oversized ones."""
        salt = pmod(F.hash(self.key), lit(_PIECES_PER_BUCKET))
        rebalanced = (
            bucketed.withColumn("_piece", salt)
            .hint("rebalance", BUCKET_COLUMN, "_piece")
            .drop("_piece")
        )
        draft.write_buckets(
            self.name, rebalanced, self.key, self._bucket_count(draft), replacing
        )
