"""Validation rules for raw evaluations, shared by the profiling, cleaning and streaming jobs."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit

from gradewell import policy
from gradewell.functions.dates import parse_day
from gradewell.functions.reuse import built_once
from gradewell.schema import EVALUATION_COLUMNS

# Profiling counts a null in these columns as missing only; in other validated columns it also counts as invalid.
_NULL_ALLOWED_COLUMNS = ("errors", "resolution_time_min")


def _build_validity_conditions() -> dict[str, Column]:
    return {
        "eval_date": parse_day("eval_date").isNotNull(),
        "evaluation_score": col("evaluation_score").between(*policy.SCORE_RANGE),
        "errors": col("errors") >= 0,
        "critical_error": col("critical_error").isin(
            *policy.ALLOWED_VALUES["critical_error"]
        ),
        "customer_satisfaction": col("customer_satisfaction").between(
            *policy.CSAT_RANGE
        ),
        "resolution_time_min": col("resolution_time_min") > 0,
        "status": col("status").isin(*policy.ALLOWED_VALUES["status"]),
    }


@built_once
def checks() -> Mapping[str, Column]:
    """Return the validity check for each validated column, in schema order. Nulls always fail."""
    return {
        column: coalesce(condition, lit(False))
        for column, condition in _build_validity_conditions().items()
    }


@built_once
def is_valid(may_lack: str | None = None) -> Column:
    """Check whether a raw row passes every rule, allowing a null in the column named by `may_lack`."""
    conditions = (
        check | isnull(column) if column == may_lack else check
        for column, check in checks().items()
    )
    return reduce(operator.and_, conditions)


@built_once
def violations() -> Mapping[str, Column]:
    """Return a flag per validated column that is true if the data quality profile counts the raw value as invalid."""
    return {
        column: coalesce(~condition, lit(column not in _NULL_ALLOWED_COLUMNS))
        for column, condition in _build_validity_conditions().items()
    }


def count_true(flags: Iterable[Column]) -> Column:
    """Count the flags that are true in each row."""
    return reduce(operator.add, (flag.cast("int") for flag in flags))


@built_once
def missing_cells() -> Column:
    """Count the nulls in each row across the twelve evaluation columns."""
    return count_true(isnull(column) for column in EVALUATION_COLUMNS)
