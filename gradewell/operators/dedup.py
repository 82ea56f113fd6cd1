"""Deduplication by key with an explicit ordering.

`dropDuplicates` keeps an arbitrary row. These functions aggregate with `min_by` and `max_by` instead, so the
result is deterministic and hot keys are reduced by partial aggregation before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, max_by, min_by, struct


def keep_first(
    df: DataFrame, key: str, order_by: str, dropped_as: str | None = None
) -> DataFrame:
    """Keep the row with the lowest `order_by` per key, optionally counting dropped rows. Null keys form one group."""
    value_columns = [column for column in df.columns if column != key]
    dropped_count = [(count("*") - 1).alias(dropped_as)] if dropped_as else []
    deduplicated = df.groupBy(key).agg(
        min_by(struct(*value_columns), order_by).alias("_row"), *dropped_count
    )
    return deduplicated.select("*", "_row.*").select(
        *df.columns, *([dropped_as] if dropped_as else [])
    )


def keep_latest(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per key, ordered by the `order_by` columns. Null keys form one group."""
    value_columns = [column for column in df.columns if column != key]
    deduplicated = df.groupBy(key).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_row")
    )
    return deduplicated.select(key, "_row.*").select(*df.columns)
