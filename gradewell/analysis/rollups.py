"""Two tables of totals from which most summary tables can be finished, so that a job scans the facts only twice.

The functions of this package that only group and measure take these tables in place of evaluations, as long as
they group by nothing finer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, least, lit, when

from gradewell.functions import dates
from gradewell.functions.measures import (
    TOTALS,
    is_preaggregated,
    build_measure_aggs,
    totals_of_one,
)
from gradewell.operators.filters import filter_non_null
from gradewell.schema import AGENT_GROUP
from gradewell.storage.scratch import checkpoint

_MIN_MAX_AGGREGATES = {"min_csat": F.min, "max_csat": F.max}


def rollup_by_agent(evaluations: DataFrame, reduced: bool = True) -> DataFrame:
    """Totals by agent, team, supervisor and month, whose first day is `eval_date`, and by whether a row `is_scored`."""
    month = dates.month_start("eval_date").alias("eval_date")
    is_scored = isnotnull("evaluation_score")
    return _build_rollup(
        evaluations, [*AGENT_GROUP, month, is_scored.alias("is_scored")], reduced
    )


def rollup_by_process(evaluations: DataFrame, reduced: bool = True) -> DataFrame:
    """Totals by process, day and `score_floor`: the score rounded down to a multiple of 5 from 70 to 95, or null."""
    score = col("evaluation_score")
    floor = when(
        score.isNotNull(), F.floor(least(greatest(score, lit(70)), lit(95)) / 5) * 5
    )
    return _build_rollup(
        evaluations, ["process", "eval_date", floor.alias("score_floor")], reduced
    )


def filter_scored(rows: DataFrame) -> DataFrame:
    """The evaluations that have a score, or their totals `by_agent`."""
    return (
        rows.filter("is_scored")
        if is_preaggregated(rows)
        else filter_non_null(rows, "evaluation_score")
    )


def _build_rollup(
    evaluations: DataFrame, keys: Sequence[Column | str], reduced: bool
) -> DataFrame:
    """For a single use it is cheaper not to reduce: every evaluation is then a group of its own, and nothing runs."""
    csat = col("customer_satisfaction")
    if not reduced:
        return evaluations.select(
            *keys, *totals_of_one(), *map(csat.alias, _MIN_MAX_AGGREGATES)
        )
    extremes = [
        extreme(csat).alias(name) for name, extreme in _MIN_MAX_AGGREGATES.items()
    ]
    return checkpoint(
        evaluations.groupBy(*keys).agg(*build_measure_aggs(*TOTALS), *extremes)
    )
