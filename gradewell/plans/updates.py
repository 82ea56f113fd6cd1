"""Incremental updates to the reporting table for late-arriving and changed evaluations.

`initialise_table` creates the initial snapshot once. `append_new` and `merge_changes` can then run on each batch of
updates. Both are idempotent, read only the affected id buckets and write only changed rows. In addition to the
reporting columns, the table records which update each row came from.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from gradewell.operators.dedup import keep_first, keep_latest
from gradewell.operators.reshape import combine_single_rows
from gradewell.schema import STORED_COLUMNS
from gradewell.storage.keyed import PREVIOUS_COLUMN, KeyedTable
from gradewell.storage.releases import DELTA_BUCKET, Release, current_release, publish
from gradewell.storage.scratch import stage

logger = logging.getLogger(__name__)

VERSION_COLUMNS = ("changed_at", "update_id")

_TABLE = KeyedTable("evaluations", "evaluation_id")


def initialise_table(evaluations: DataFrame, output: str) -> Release:
    """Store a copy of the reporting table as `evaluations`, unless it already exists in `output`."""
    release = current_release(evaluations.sparkSession, output)
    if _TABLE.name in release.tables:
        return release
    lineage_columns = {
        "changed_at": lit(None).cast("timestamp"),
        "update_id": lit(None).cast("long"),
        "merge_action": lit("kept"),
    }
    with publish(evaluations.sparkSession, output) as draft:
        _TABLE.append(
            draft, evaluations.select(*STORED_COLUMNS).withColumns(lineage_columns)
        )
    return draft


def append_new(updates: DataFrame, output: str) -> Release:
    """Insert the first update, by `update_id`, for each new evaluation id. Existing rows are never overwritten.

    `update_counts` records how many updates were added and ignored; duplicate messages are counted once.
    """
    first_updates = stage(keep_first(updates, "evaluation_id", "update_id"))
    with publish(updates.sparkSession, output, amend=True) as draft:
        stored_ids = _TABLE.stored_matches(draft, first_updates).select("evaluation_id")
        new_rows = stage(
            first_updates.join(stored_ids, "evaluation_id", "left_anti").select(
                *STORED_COLUMNS, *VERSION_COLUMNS
            )
        )
        _TABLE.append(draft, new_rows.withColumn("merge_action", lit("inserted")))

        totals = combine_single_rows(
            new_rows.agg(count("*").alias("added")),
            updates.agg(count_distinct("update_id").alias("received")),
        )
        n_ignored = (col("received") - col("added")).alias("ignored")
        counts = draft.write("update_counts", totals.select("added", n_ignored)).first()
    logger.info("added %d updates and ignored %d", *counts)
    return draft


def merge_changes(updates: DataFrame, output: str) -> Release:
    """Upsert the latest change for each evaluation, unless a newer version is already stored.

    `merge_action` ('kept', 'updated' or 'inserted') is relative to the initial snapshot, so the result does not
    depend on how updates are ordered or batched.
    """
    is_new = coalesce(col(PREVIOUS_COLUMN)["merge_action"] == "inserted", lit(True))
    merge_action = when(is_new, "inserted").otherwise("updated").alias("merge_action")
    with publish(updates.sparkSession, output, amend=True) as draft:
        changes = _TABLE.changes(draft, get_latest_updates(updates), is_later_than)
        _TABLE.upsert(
            draft,
            changes.select(
                *STORED_COLUMNS, *VERSION_COLUMNS, merge_action, PREVIOUS_COLUMN
            ),
        )
    return draft


def compact_tables(spark: SparkSession, output: str) -> Release:
    """Compact the deltas of a batch job's or stopped stream's tables into their buckets, so reads need no join."""
    with publish(spark, output, amend=True) as draft:
        for name, table in list(draft.tables.items()):
            if draft.paths(name, {DELTA_BUCKET}):
                KeyedTable(name, table.key).compact(draft)
    return draft


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each evaluation by `changed_at`, breaking ties by highest `update_id`."""
    return keep_latest(updates, "evaluation_id", VERSION_COLUMNS)


def is_later_than(stored: Column) -> Column:
    """Check whether an update is newer than the stored row. Always true for rows from the initial snapshot."""
    stored_version = struct(
        *(stored[column].alias(column) for column in VERSION_COLUMNS)
    )
    return stored["update_id"].isNull() | (struct(*VERSION_COLUMNS) > stored_version)
