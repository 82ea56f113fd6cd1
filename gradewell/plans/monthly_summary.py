"""An incrementally maintained summary table by month and team.

The summary stores additive totals. Each update subtracts the replaced version from its group and adds the
new version to its own group. `applied_updates` tracks the latest change applied to each evaluation, so
duplicate or stale updates are no-ops. The reporting table itself is neither copied nor modified.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from gradewell.functions import dates
from gradewell.functions.measures import (
    build_measure_aggs_from_totals,
    build_total_aggs,
)
from gradewell.operators.filters import filter_non_null, valid_rows
from gradewell.operators.reshape import update_totals, union_all
from gradewell.plans.updates import VERSION_COLUMNS, is_later_than, get_latest_updates
from gradewell.storage.keyed import PREVIOUS_COLUMN, KeyedTable
from gradewell.storage.releases import Release, current_release, publish

_GROUP_KEYS = ["period", "team"]
_MEASURES = ("n_evaluations", "avg_qa_score", "pass_rate", "critical_error_rate")
_SOURCE_COLUMNS = (
    "evaluation_id",
    "eval_date",
    "team",
    "evaluation_score",
    "critical_error",
    "status",
    "data_valid",
)
_APPLIED_UPDATES_TABLE = KeyedTable("applied_updates", "evaluation_id")


def initialise_summary(evaluations: DataFrame, output: str) -> Release:
    """Create `monthly_totals` and its `starting_totals` snapshot from the reporting table, if they do not exist."""
    release = current_release(evaluations.sparkSession, output)
    if "monthly_totals" in release.tables:
        return release
    with publish(evaluations.sparkSession, output) as draft:
        draft.write("monthly_totals", _aggregate_monthly_totals(evaluations))
        draft.keep_as("monthly_totals", "starting_totals")
    return draft


def refresh_summary(evaluations: DataFrame, updates: DataFrame, output: str) -> Release:
    """Update `monthly_totals` and publish `restatement`, which compares each group before and after all updates.

    `evaluations` must be the same baseline reporting table in every run, with no updates applied. A rerun then
    publishes the same restatement.
    """
    stored_totals = initialise_summary(evaluations, output).read("monthly_totals")
    with publish(evaluations.sparkSession, output, amend=True) as draft:
        changes = _APPLIED_UPDATES_TABLE.merge(
            draft,
            get_latest_updates(updates.select(*_SOURCE_COLUMNS, *VERSION_COLUMNS)),
            is_later_than,
        )
        first_changes = changes.filter(isnull(PREVIOUS_COLUMN))
        replaced = union_all(
            [
                evaluations.join(first_changes, "evaluation_id", "left_semi"),
                changes.select(f"{PREVIOUS_COLUMN}.*"),
            ]
        )
        restated = update_totals(
            stored_totals,
            _GROUP_KEYS,
            added=_aggregate_monthly_totals(changes),
            removed=_aggregate_monthly_totals(replaced),
        )
        updated_totals = draft.write(
            "monthly_totals", restated.filter(col("n_evaluations") > 0)
        )
        draft.write(
            "restatement",
            _compare_snapshots(draft.read("starting_totals"), updated_totals),
        )
    return draft


def _aggregate_monthly_totals(evaluations: DataFrame) -> DataFrame:
    return (
        filter_non_null(valid_rows(evaluations), "eval_date")
        .groupBy(dates.month_start("eval_date").alias("period"), "team")
        .agg(*build_total_aggs(*_MEASURES))
        .withColumn("period", dates.period("period"))
    )


def _compare_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    n_rows, score, pass_rate, critical_rate = build_measure_aggs_from_totals(
        *_MEASURES, decimals=2
    )
    before_metrics = before.groupBy(_GROUP_KEYS).agg(
        n_rows.alias("n_before"), score.alias("score_before")
    )
    after_metrics = after.groupBy(_GROUP_KEYS).agg(
        n_rows.alias("n_after"),
        score.alias("score_after"),
        pass_rate.alias("pass_rate_after"),
        critical_rate.alias("critical_error_rate_after"),
    )
    count_columns = ["n_before", "n_after"]
    joined = before_metrics.join(after_metrics, _GROUP_KEYS, "full").fillna(
        0, count_columns
    )
    return joined.select(
        *_GROUP_KEYS,
        *count_columns,
        "score_before",
        "score_after",
        "pass_rate_after",
        "critical_error_rate_after",
    )
