"""Datasets for the standard charts. Rendering is left to a downstream plotting or BI tool."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, lit, row_number, when, xxhash64

from gradewell.functions import dates
from gradewell.functions.bands import TARGETS, on_target
from gradewell.functions.measures import (
    build_measure_aggs_from_totals,
    build_total_aggs,
)
from gradewell.operators.filters import filter_non_null
from gradewell.operators.ordering import with_row_numbers
from gradewell.storage.scratch import checkpoint

SAMPLE_SIZE = 2000
SAMPLE_SEED = 42
MAX_WARNING_ERRORS = 2


@dataclass(frozen=True)
class Chart:
    """A chart of one KPI against its target: a monthly line if `line_color` is set, otherwise green or red bars."""

    name: str
    label: str
    indicator: str
    line_color: str | None = None

    def rows(self, kpis: DataFrame) -> DataFrame:
        """Build data points from one KPI row per label. `sort_order` is by month for lines and worst first for bars."""
        value = col(self.indicator)
        is_on_target = on_target(self.indicator)
        if self.line_color:
            ordered = kpis.withColumn(
                "sort_order", row_number().over(Window.orderBy(self.label))
            )
        else:
            worst_first = (
                value.desc_nulls_last()
                if self.indicator == "critical_error_rate"
                else value.asc_nulls_last()
            )
            ordered = with_row_numbers(
                kpis.select(self.label, value), [worst_first, self.label], "sort_order"
            )
        return ordered.select(
            lit(self.name).alias("chart"),
            col(self.label).alias("label"),
            col("sort_order").cast("int"),
            value.alias("chart_value"),
            lit(TARGETS[self.indicator]).alias("target"),
            is_on_target.alias("on_target"),
            coalesce(
                lit(self.line_color), when(is_on_target, "green").otherwise("red")
            ).alias("band"),
        )


SCORE_TREND = Chart("qa_trend", "period", "avg_qa_score", "blue")
CSAT_TREND = Chart("csat_trend", "period", "avg_csat", "yellow")
SCORE_BY_TEAM = Chart("qa_by_team", "team", "avg_qa_score")
ERRORS_BY_PROCESS = Chart("errors_by_process", "process", "critical_error_rate")
CHARTS = (SCORE_TREND, CSAT_TREND, SCORE_BY_TEAM, ERRORS_BY_PROCESS)


def compute_chart_kpis(evaluations: DataFrame) -> dict[str, DataFrame]:
    """Compute the rounded KPIs for `CHARTS` by `period`, by `team` and by `process` in a single scan."""
    measures = list(dict.fromkeys(chart.indicator for chart in CHARTS))
    dimensions = ["period", "team", "process"]
    totals = evaluations.groupBy(
        dates.month_start("eval_date").alias("period"), "team", "process"
    ).agg(*build_total_aggs(*measures))
    by_dimension = totals.groupingSets([[dim] for dim in dimensions], *dimensions)
    kpis = checkpoint(
        by_dimension.agg(*build_measure_aggs_from_totals(*measures, decimals=2))
    )
    return {
        dim: filter_non_null(kpis, dim).withColumn("period", dates.period("period"))
        for dim in dimensions
    }


def build_error_histogram(evaluations: DataFrame) -> DataFrame:
    """Count evaluations by number of errors, banded green for none, yellow for up to two and red for more."""
    errors = col("errors")
    band = (
        when(errors == 0, "green")
        .when(errors <= MAX_WARNING_ERRORS, "yellow")
        .otherwise("red")
    )
    return (
        filter_non_null(evaluations, "errors")
        .groupBy(errors)
        .agg(count("*").alias("n_evaluations"), band.alias("band"))
    )


def sample_for_scatter_plot(
    evaluations: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Uniformly sample exactly `sample_size` evaluations (or all, if fewer) for plotting CSAT against score.

    Selects the ids with the lowest seeded hashes, so unlike `DataFrame.sample` the result does not depend on
    partitioning or row order, and stays mostly stable when new evaluations arrive.
    """
    return (
        filter_non_null(evaluations, "evaluation_id")
        .select("evaluation_id", "evaluation_score", "customer_satisfaction")
        .orderBy(xxhash64(lit(seed), "evaluation_id"), "evaluation_id")
        .limit(sample_size)
    )
