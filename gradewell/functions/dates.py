"""Strict date parsing and calendar labels, independent of time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, trunc, when

from gradewell.functions.reuse import built_once

# Spark's cast also accepts '2026-3', '2026-03-05 14:05' and the year 0; none of these is a valid evaluation date.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@built_once
def parse_day(column: str) -> Column:
    """Parse a string column as a strict yyyy-MM-dd date, returning null for invalid values."""
    text = col(column)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def month_start(date: Column | str) -> Column:
    """Truncate a date to its month. Group by this before applying `period`, since formatting every row is slow."""
    return trunc(date, "month")


def period(date: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date, "yyyy-MM")


def month_name(date: Column | str) -> Column:
    """Return the full English month name."""
    return date_format(date, "MMMM")


def day_name(date: Column | str) -> Column:
    """Return the full English weekday name."""
    return date_format(date, "EEEE")
