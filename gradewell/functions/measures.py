"""Aggregate expressions for the named quality measures.

Each measure is either an additive total or derived from two totals, and totals can be summed and subtracted.
Use `build_measure_aggs` to aggregate evaluations directly. For rollups or incremental updates to a stored
summary, pre-aggregate with `build_total_aggs` and then apply `build_measure_aggs_from_totals`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, try_sum

from gradewell import policy
from gradewell.functions import exact
from gradewell.functions.reuse import built_once

HEADLINE_MEASURES = (
    "n_evaluations",
    "avg_qa_score",
    "pass_rate",
    "critical_error_rate",
    "avg_csat",
    "avg_resolution_time",
)

# Additive totals: the row predicate for each count and the input expression for each sum.
_COUNTS: dict[str, Callable[[], Column]] = {
    "n_evaluations": lambda: lit(True),
    "n_passed": lambda: col("status").eqNullSafe("Pass"),
    "n_not_passed": lambda: ~col("status").eqNullSafe("Pass"),
    "n_failed": lambda: col("status").eqNullSafe("Fail"),
    "n_below_target": lambda: coalesce(
        col("evaluation_score") < policy.SCORE_TARGET, lit(False)
    ),
    "critical_errors": lambda: col("critical_error").eqNullSafe("Yes"),
    "score_count": lambda: isnotnull("evaluation_score"),
    "csat_count": lambda: isnotnull("customer_satisfaction"),
    "time_count": lambda: isnotnull("resolution_time_min"),
    "errors_count": lambda: isnotnull("errors"),
}
_SUMS: dict[str, Callable[[], Column]] = {
    "score_micros": lambda: exact.micros("evaluation_score"),
    "csat_micros": lambda: exact.micros("customer_satisfaction"),
    "time_micros": lambda: exact.micros("resolution_time_min"),
    "errors_micros": lambda: exact.micros("errors"),
    "errors_sum": lambda: col("errors"),
}
TOTALS = (*_COUNTS, *_SUMS)

_DERIVED_MEASURES = {
    "total_errors": (exact.whole_sum, ("errors_sum", "errors_micros")),
    "avg_qa_score": (exact.mean, ("score_micros", "score_count")),
    "avg_csat": (exact.mean, ("csat_micros", "csat_count")),
    "avg_resolution_time": (exact.mean, ("time_micros", "time_count")),
    "avg_errors": (exact.mean, ("errors_micros", "errors_count")),
    "pass_rate": (exact.percent, ("n_passed", "n_evaluations")),
    "fail_rate": (exact.percent, ("n_not_passed", "n_evaluations")),
    "critical_error_rate": (exact.percent, ("critical_errors", "n_evaluations")),
}


@built_once
def _build_measure_agg(name: str, decimals: int | None, from_totals: bool) -> Column:
    def build_total_agg(total_name: str) -> Column:
        if total_name in _SUMS:
            return try_sum(total_name if from_totals else _SUMS[total_name]())
        return (
            coalesce(F.sum(total_name), lit(0))
            if from_totals
            else count_if(_COUNTS[total_name]())
        )

    if name in TOTALS:
        return build_total_agg(name).alias(name)
    derive, total_names = _DERIVED_MEASURES[name]
    return derive(*map(build_total_agg, total_names), decimals).alias(name)


def build_measure_aggs(*names: str, decimals: int | None = None) -> list[Column]:
    """Build aggregates for the named measures over evaluation rows. Means ignore nulls; undefined ratios are null."""
    return [_build_measure_agg(name, decimals, from_totals=False) for name in names]


def build_total_aggs(*names: str) -> list[Column]:
    """Build aggregates over evaluation rows for the totals that the named measures depend on."""
    required_totals = (
        total
        for name in names
        for total in (
            _DERIVED_MEASURES[name][1] if name in _DERIVED_MEASURES else (name,)
        )
    )
    return build_measure_aggs(*dict.fromkeys(required_totals))


def build_measure_aggs_from_totals(
    *names: str, decimals: int | None = None
) -> list[Column]:
    """Build aggregates for the named measures over rows pre-aggregated with `build_total_aggs`."""
    return [_build_measure_agg(name, decimals, from_totals=True) for name in names]


def is_preaggregated(df: DataFrame) -> bool:
    """Check whether `df` holds group totals rather than individual evaluations."""
    return "n_evaluations" in df.columns


def resolve_measure_aggs(
    df: DataFrame, *names: str, decimals: int | None = None
) -> list[Column]:
    """Build measure aggregates over totals if `df` is pre-aggregated, or over evaluation rows otherwise."""
    return [
        _build_measure_agg(name, decimals, from_totals=is_preaggregated(df))
        for name in names
    ]


@built_once
def totals_of_one() -> tuple[Column, ...]:
    """Return row-level expressions for one evaluation's contribution to each of the `TOTALS`."""
    counts = (
        predicate().cast("long").alias(name) for name, predicate in _COUNTS.items()
    )
    return (*counts, *(value().alias(name) for name, value in _SUMS.items()))
