"""Helpers for reshaping aggregates into report tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, first, grouping, lit, stack, when


def stack_rows(columns: Sequence[str], rows: Iterable[Sequence[object]]) -> Column:
    """Build a generator for `select` that expands each input row into `rows`. Values may be columns or literals."""
    rows = list(rows)
    return stack(lit(len(rows)), *(lit(value) for row in rows for value in row)).alias(
        *columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames into one wide row. The inputs must have at most one row each and no columns in common."""
    unioned = union_all(dfs)
    return unioned.agg(
        *(first(column, ignorenulls=True).alias(column) for column in unioned.columns)
    )


def update_totals(
    stored: DataFrame, keys: Sequence[str], *, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Return the totals `stored + added - removed` per key. All three inputs must have the same columns."""
    value_columns = stored.drop(*keys).columns
    retractions = removed.withColumns(
        {column: -col(column) for column in value_columns}
    )
    unioned = union_all([stored, added, retractions])
    return unioned.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in value_columns)
    )


def grouping_label(columns: Sequence[str]) -> Column:
    """Label each grouping set with its comma-separated column names, or 'all' for the grand total."""
    names = concat_ws(",", *(when(grouping(column) == 0, column) for column in columns))
    return when(names == "", "all").otherwise(names)
