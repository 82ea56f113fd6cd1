"""Calendar dimension and daily time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofyear,
    explode,
    floor,
    format_string,
    isnotnull,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    trunc,
    weekday,
    year,
)

from gradewell.dashboard.measures import compute_measures
from gradewell.functions import dates

_COUNTS = ("n_evaluations", "agents_evaluated")
_RATES = ("pass_rate", "critical_error_rate")
_DAILY_MEASURES = (*_COUNTS, "avg_qa_score", *_RATES, "avg_csat", "avg_resolution_time")


def build_calendar_dimension(df: DataFrame) -> DataFrame:
    """Build one row per day, covering full calendar years from the earliest to the latest `eval_date`.

    `week_number` follows the spreadsheet convention, not ISO: week 1 starts on 1 January and later weeks on Mondays.
    """
    years = df.agg(
        sequence(year(F.min("eval_date")), year(F.max("eval_date"))).alias("years")
    )
    days_of_year = sequence(
        make_date("year", lit(1), lit(1)), make_date("year", lit(12), lit(31))
    )
    days = years.select(explode("years").alias("year")).select(
        explode(days_of_year).alias("calendar_date")
    )
    day = col("calendar_date")
    days_since_first_monday = dayofyear(day) - 1 + weekday(trunc(day, "year"))
    return days.select(
        day,
        year(day).alias("calendar_year"),
        month(day).alias("month_number"),
        dates.month_name(day).alias("month_name"),
        format_string("Q%d", quarter(day)).alias("quarter_label"),
        (floor(days_since_first_monday / 7) + 1).cast("int").alias("week_number"),
        dates.day_name(day).alias("day_of_week"),
        (weekday(day) < 5).alias("is_weekday"),
    )


def compute_daily_measures(evaluations: DataFrame) -> DataFrame:
    """Compute the daily measures for each `eval_date` that has evaluations."""
    return compute_measures(
        evaluations, _DAILY_MEASURES, by=["eval_date"], where=isnotnull("eval_date")
    )


def build_daily_series(calendar: DataFrame, daily_measures: DataFrame) -> DataFrame:
    """Left join the calendar to `daily_measures`, filling counts and rates with 0 on days without evaluations."""
    series = calendar.join(
        daily_measures, col("calendar_date") == col("eval_date"), "left"
    )
    return series.select("calendar_date", "is_weekday", *_DAILY_MEASURES).fillna(
        0, [*_COUNTS, *_RATES]
    )
