"""Daily KPIs, updated incrementally from raw evaluations that include late and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gradewell.functions.dates import parse_day
from gradewell.functions.measures import (
    HEADLINE_MEASURES,
    build_measure_aggs_from_totals,
    build_total_aggs,
)
from gradewell.operators.reshape import update_totals
from gradewell.schema import NAME_COLUMNS
from gradewell.storage.keyed import PREVIOUS_COLUMN, KeyedTable
from gradewell.storage.releases import Draft
from gradewell.streaming import runner
from gradewell.streaming.ingest import deduplicate_and_validate, is_earlier_than

_CONSIDERED_RECORDS_TABLE = KeyedTable("considered_records", "evaluation_id")


def start_daily_kpis(
    raw: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `daily_kpis` from each id's first row by `ingest_seq`, if it is valid or only missing satisfaction.

    Replacing a counted row requires retracting it from its day's totals, which a streaming aggregation
    cannot do. The job therefore stores the selected row per id and applies each batch's net change to the totals.
    """
    return runner.start(raw, output, apply_batch, interval=interval)


def apply_batch(draft: Draft, raw: DataFrame) -> None:
    """Update the stored daily totals and KPIs with a batch of raw rows."""
    changes = _CONSIDERED_RECORDS_TABLE.merge(
        draft, deduplicate_and_validate(raw.drop(*NAME_COLUMNS)), is_earlier_than
    )
    totals = _aggregate_daily_totals(changes)
    if "daily_totals" in draft.tables:
        retractions = _aggregate_daily_totals(changes.select(f"{PREVIOUS_COLUMN}.*"))
        totals = update_totals(
            draft.read("daily_totals"), ["eval_date"], added=totals, removed=retractions
        )
    totals = draft.write("daily_totals", totals.filter(col("n_evaluations") > 0))
    draft.write(
        "daily_kpis",
        totals.groupBy("eval_date").agg(
            *build_measure_aggs_from_totals(*HEADLINE_MEASURES, decimals=2)
        ),
    )


def _aggregate_daily_totals(records: DataFrame) -> DataFrame:
    eligible = records.filter(col("row_state") != "invalid")
    return eligible.groupBy(parse_day("eval_date").alias("eval_date")).agg(
        *build_total_aggs(*HEADLINE_MEASURES)
    )
