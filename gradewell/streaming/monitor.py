"""Hourly data quality monitoring of the incoming feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    floor,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from gradewell.functions import rules
from gradewell.functions.dates import parse_day
from gradewell.storage.releases import Draft
from gradewell.streaming import runner

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS

# Every state partition writes files in every batch, and a few thousand hourly rows need very few partitions.
_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

_COUNTERS = {
    "invalid_scores": "evaluation_score",
    "invalid_csat": "customer_satisfaction",
    "invalid_times": "resolution_time_min",
    "invalid_errors": "errors",
    "invalid_critical": "critical_error",
    "invalid_status": "status",
    "invalid_dates": "eval_date",
}


def start_quality_monitor(
    raw: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `hourly_quality`. State is one row per hour, under 9,000 a year, so each batch rewrites the table."""

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        draft.write("hourly_quality", batch)

    metrics = hourly_quality(raw)
    return runner.start(
        metrics,
        output,
        write_batch,
        output_mode="complete",
        interval=interval,
        settings=_SETTINGS,
    )


def hourly_quality(raw: DataFrame) -> DataFrame:
    """Aggregate data quality metrics by UTC arrival hour.

    Reports the counts of rows (including duplicates), missing cells and invalid values, and the maximum delay in days.
    """
    # Epoch arithmetic keeps hours and days in UTC regardless of the session time zone.
    arrival_seconds = unix_seconds("received_at")
    hour = timestamp_seconds(floor(arrival_seconds / _HOUR_SECONDS) * _HOUR_SECONDS)
    delay_days = floor(arrival_seconds / _DAY_SECONDS) - unix_date(
        parse_day("eval_date")
    )
    violations = rules.violations()
    return raw.groupBy(hour.alias("hour_start")).agg(
        count("*").alias("n_rows"),
        F.sum(rules.missing_cells()).alias("missing_cells"),
        *(
            count_if(violations[column]).alias(counter)
            for counter, column in _COUNTERS.items()
        ),
        F.max(delay_days).cast("int").alias("max_delay_days"),
    )
