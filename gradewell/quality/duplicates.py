"""Duplicate detection for raw evaluations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, when

from gradewell.operators.reshape import combine_single_rows
from gradewell.operators.skew import filter_by_keys
from gradewell.schema import EVALUATION_COLUMNS
from gradewell.storage.scratch import checkpoint


def _has_conflicting_values(column: str) -> Column:
    is_partially_null = count(column).between(1, count("*") - 1)
    return is_partially_null | (F.min(column) != F.max(column))


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return each duplicate id with its `count`, reading only the id column. Nulls are treated as a single id."""
    return checkpoint(raw.groupBy("evaluation_id").count().filter(col("count") > 1))


def find_duplicate_versions(
    raw: DataFrame, duplicate_ids: DataFrame, *group_keys: str
) -> DataFrame:
    """Return distinct rows for `duplicate_ids` with a `copies` count. Other rows are unique, so are not shuffled."""
    candidates = filter_by_keys(raw, duplicate_ids.select("evaluation_id"))
    versions = candidates.groupBy(*group_keys, *EVALUATION_COLUMNS)
    return versions.agg(
        count("*").alias("copies"), F.min("ingest_seq").alias("first_seq")
    )


def count_duplicates(raw: DataFrame) -> DataFrame:
    """Return one row counting `duplicate_ids` and exact `full_duplicates`, excluding first occurrences."""

    def count_excess_rows(
        groups: DataFrame, count_column: str, alias: str
    ) -> DataFrame:
        return groups.agg(coalesce(F.sum(col(count_column) - 1), lit(0)).alias(alias))

    duplicate_ids = find_duplicate_ids(raw)
    full_duplicate_count = count_excess_rows(
        find_duplicate_versions(raw, duplicate_ids), "copies", "full_duplicates"
    )
    return combine_single_rows(
        full_duplicate_count, count_excess_rows(duplicate_ids, "count", "duplicate_ids")
    )


def duplicate_id_conflicts(raw: DataFrame) -> DataFrame:
    """Report the version count, the row kept by deduplication and the conflicting columns for each duplicate id.

    Exact duplicates have one version and no conflicting columns. Conflicts are detected by comparing each column's
    min and max, so even an id with millions of rows needs no pairwise comparison or collection of its rows.
    """
    key = "evaluation_id"
    versions = find_duplicate_versions(raw, find_duplicate_ids(raw))
    conflicts = [
        when(_has_conflicting_values(column), column)
        for column in EVALUATION_COLUMNS
        if column != key
    ]
    return versions.groupBy(key).agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_versions"),
        F.min("first_seq").alias("kept_seq"),
        concat_ws(",", *conflicts).alias("differing_columns"),
    )
