"""Incremental refresh of the stored clean table from new batches of raw evaluations.

A new batch can add an id, contain an earlier record for an existing id, or shift the medians used to impute
missing CSAT. `first_records` therefore stores the earliest raw row per id. A refresh cleans only the
records that changed or have a null CSAT, and writes only the rows whose cleaned result differs.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from gradewell.cleaning.steps import (
    CSAT,
    deduplicate_stored,
    derived_columns,
    apply_imputation,
    compute_imputation_medians,
    normalise,
)
from gradewell.functions import rules
from gradewell.operators.filters import filter_non_null
from gradewell.operators.skew import KeyPrefilter
from gradewell.schema import EVALUATION_COLUMNS, STORED_COLUMNS
from gradewell.storage.keyed import PREVIOUS_COLUMN, KeyedTable
from gradewell.storage.releases import Release, current_release, publish

# Cutoff that a one-off run uses to split rows between the initial load and the incremental batch.
DEFAULT_CUTOFF = datetime(2026, 12, 1, tzinfo=UTC)

_RECORDS_TABLE = KeyedTable("first_records", "evaluation_id")
_CLEAN_TABLE = KeyedTable("evaluations", "evaluation_id")
_STARTING_TABLE = "starting_evaluations"


def start_clean_table(raw: DataFrame, output: str) -> Release:
    """Run the initial load of the clean `evaluations` table, including `ingest_seq`, unless it already exists."""
    release = current_release(raw.sparkSession, output)
    if _RECORDS_TABLE.name in release.tables:
        return release
    with publish(raw.sparkSession, output) as draft:
        _RECORDS_TABLE.append(draft, _deduplicate_raw(raw), in_place=True)
        records = draft.read(_RECORDS_TABLE.name)
        _CLEAN_TABLE.append(
            draft,
            _clean_records(records, compute_imputation_medians(records)),
            in_place=True,
        )
        draft.keep_as(_CLEAN_TABLE.name, _STARTING_TABLE)
    return draft


def refresh_clean_table(later: DataFrame, output: str) -> Release:
    """Merge new raw rows into the clean table. The refresh is idempotent and independent of order and batching.

    The `changes` table compares every id with the initial snapshot: 'added', 'replaced', 'refilled' or 'kept'.
    """
    with publish(later.sparkSession, output, amend=True) as draft:
        upserts = _RECORDS_TABLE.changes(
            draft,
            _deduplicate_raw(later),
            lambda stored: col("ingest_seq") < stored["ingest_seq"],
        )
        _RECORDS_TABLE.upsert(draft, upserts)
        records = draft.read(_RECORDS_TABLE.name)
        affected = (
            filter_non_null(upserts, CSAT)
            .drop(PREVIOUS_COLUMN)
            .unionByName(records.filter(isnull(CSAT)))
        )
        _CLEAN_TABLE.merge(
            draft,
            _clean_records(affected, compute_imputation_medians(records)),
            _differs_from,
        )
        change_filter = KeyPrefilter(
            draft.read_written_since(_CLEAN_TABLE.name, _STARTING_TABLE).select(
                "evaluation_id"
            )
        )
        draft.write(
            "changes",
            _compare_snapshots(
                draft.read(_STARTING_TABLE),
                draft.read(_CLEAN_TABLE.name),
                change_filter,
            ),
        )
    return draft


def _deduplicate_raw(raw: DataFrame) -> DataFrame:
    return deduplicate_stored(raw.select("ingest_seq", *EVALUATION_COLUMNS)).drop(
        "rows_dropped"
    )


def _clean_records(records: DataFrame, medians: DataFrame) -> DataFrame:
    validated = apply_imputation(records, medians).withColumn(
        "data_valid", rules.is_valid()
    )
    return normalise(validated).select(
        *STORED_COLUMNS, *derived_columns(), "ingest_seq"
    )


def _differs_from(stored: Column) -> Column:
    return (col("ingest_seq") != stored["ingest_seq"]) | ~col(CSAT).eqNullSafe(
        stored[CSAT]
    )


def _compare_snapshots(
    before: DataFrame, after: DataFrame, change_filter: KeyPrefilter
) -> DataFrame:
    """Diff two snapshots, joining only the ids that pass `change_filter`. All other rows are identical in both."""
    compared_columns = ["evaluation_id", "ingest_seq", CSAT, "data_valid"]
    old = (
        change_filter.candidates(before)
        .select(*compared_columns)
        .toDF("id_before", "seq_before", "csat_before", "valid_before")
    )
    new = after.select(*compared_columns).toDF(
        "evaluation_id", "ingest_seq", "csat_after", "valid_after"
    )
    action = (
        when(isnull("seq_before"), "added")
        .when(col("seq_before") != col("ingest_seq"), "replaced")
        .when(col("csat_before").eqNullSafe(col("csat_after")), "kept")
        .otherwise("refilled")
    )
    joined = change_filter.candidates(new).join(
        old, col("evaluation_id").eqNullSafe(col("id_before")), "left"
    )
    unchanged_values = {
        "seq_before": col("ingest_seq"),
        "csat_before": col("csat_after"),
        "valid_before": col("valid_after"),
    }
    comparison = (
        change_filter.others(new)
        .withColumns(unchanged_values)
        .unionByName(joined.drop("id_before"))
    )
    state_columns = ["csat_before", "csat_after", "valid_before", "valid_after"]
    return comparison.select(
        "evaluation_id", "ingest_seq", action.alias("refresh_action"), *state_columns
    )
