"""Headline KPIs and their targets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from gradewell import policy
from gradewell.functions import exact
from gradewell.functions.bands import QA_CATEGORIES, on_target, qa_category
from gradewell.functions.measures import (
    HEADLINE_MEASURES,
    is_preaggregated,
    build_measure_aggs,
    resolve_measure_aggs,
)
from gradewell.operators.reshape import stack_rows

_TABLE_COLUMNS = ("kpi", "kpi_value", "target", "kpi_status", "unit")

_SCORE_TARGET = f">= {policy.SCORE_TARGET:g}"
_PASS_TARGET = f">= {policy.PASS_RATE_TARGET:g}"
_FAIL_TARGET = f"< {100 - policy.PASS_RATE_TARGET:g}"
_CRITICAL_TARGET = f"< {policy.CRITICAL_RATE_LIMIT:g}"
_CSAT_TARGET = f">= {policy.CSAT_TARGET:g}"


def _get_kpi_status(kpi: str, off_target_label: str) -> Column:
    return when(on_target(kpi), "On Target").otherwise(off_target_label)


def compute_headline_kpis(evaluations: DataFrame) -> DataFrame:
    """Compute the headline KPIs as a single row. The pass and critical error rates are 0 for empty input."""
    kpis = evaluations.agg(
        *resolve_measure_aggs(evaluations, *HEADLINE_MEASURES, "avg_errors", decimals=2)
    )
    return kpis.fillna(0.0, ["pass_rate", "critical_error_rate"])


def build_scorecard(evaluations: DataFrame) -> DataFrame:
    """Build the scorecard of eight KPIs with target, status and unit. Status is based on the rounded value."""
    rows = [
        (
            "Total Evaluations",
            col("n_evaluations").cast("double"),
            "N/A",
            "N/A",
            "count",
        ),
        (
            "Average QA Score",
            col("avg_qa_score"),
            f"{_SCORE_TARGET}%",
            _get_kpi_status("avg_qa_score", "Below Target"),
            "%",
        ),
        (
            "Pass Rate",
            col("pass_rate"),
            f"{_PASS_TARGET}%",
            _get_kpi_status("pass_rate", "Below Target"),
            "%",
        ),
        (
            "Fail Rate",
            col("fail_rate"),
            f"{_FAIL_TARGET}%",
            _get_kpi_status("pass_rate", "Above Target"),
            "%",
        ),
        (
            "Critical Error Rate",
            col("critical_error_rate"),
            f"{_CRITICAL_TARGET}%",
            _get_kpi_status("critical_error_rate", "Above Target"),
            "%",
        ),
        ("Average Errors per Evaluation", col("avg_errors"), "N/A", "N/A", "count"),
        (
            "Average CSAT",
            col("avg_csat"),
            _CSAT_TARGET,
            _get_kpi_status("avg_csat", "Below Target"),
            "1–5 scale",
        ),
        (
            "Average Resolution Time",
            col("avg_resolution_time"),
            "Trend Analysis",
            "Monitor",
            "minutes",
        ),
    ]
    kpis = compute_headline_kpis(evaluations).withColumn(
        "fail_rate", F.round(100 - col("pass_rate"), 2)
    )
    return kpis.select(stack_rows(_TABLE_COLUMNS, rows))


def build_workbook_kpis(evaluations: DataFrame) -> DataFrame:
    """Build the KPI sheet of the management workbook, with the reporting period on every row.

    Unlike the scorecard, status is based on the unrounded value, so 84.996 misses a target of 85.
    """
    measures = (*HEADLINE_MEASURES, "fail_rate", "avg_errors")
    kpis = evaluations.agg(
        *build_measure_aggs(*measures),
        struct(*build_measure_aggs(*measures, decimals=2)).alias("shown"),
        F.min("eval_date").alias("period_start"),
        F.max("eval_date").alias("period_end"),
    )
    kpi_specs = [
        ("Total Evaluations", "n_evaluations", "N/A", "N/A", "count"),
        (
            "Average QA Score",
            "avg_qa_score",
            _SCORE_TARGET,
            _get_kpi_status("avg_qa_score", "Below"),
            "%",
        ),
        (
            "Pass Rate",
            "pass_rate",
            _PASS_TARGET,
            _get_kpi_status("pass_rate", "Below"),
            "%",
        ),
        ("Fail Rate", "fail_rate", _FAIL_TARGET, "N/A", "%"),
        (
            "Critical Error Rate",
            "critical_error_rate",
            _CRITICAL_TARGET,
            _get_kpi_status("critical_error_rate", "Above"),
            "%",
        ),
        ("Average Errors / Eval", "avg_errors", "N/A", "Monitor", "count"),
        (
            "Average CSAT",
            "avg_csat",
            _CSAT_TARGET,
            _get_kpi_status("avg_csat", "Below"),
            "1-5 scale",
        ),
        (
            "Average Resolution Time",
            "avg_resolution_time",
            "Trend",
            "Monitor",
            "minutes",
        ),
    ]
    rows = [
        (title, col("shown")[measure].cast("double"), *rest)
        for title, measure, *rest in kpi_specs
    ]
    return kpis.select(stack_rows(_TABLE_COLUMNS, rows), "period_start", "period_end")


def compute_category_distribution(evaluations: DataFrame) -> DataFrame:
    """Compute the distribution of evaluations across the four performance categories, including empty ones.

    Evaluations with a null score have no category but are included in the percentage denominator.
    """
    score_col, row_weight = (
        ("score_floor", col("n_evaluations"))
        if is_preaggregated(evaluations)
        else ("evaluation_score", 1)
    )

    def weighted_count(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, row_weight)), lit(0))

    category = qa_category(col(score_col))
    counts = evaluations.agg(
        weighted_count(lit(True)).alias("n_all"),
        *(
            weighted_count(category == label).alias(label)
            for label in QA_CATEGORIES.labels
        ),
    )
    rows = [
        (label, sort_order, col(label))
        for sort_order, label in enumerate(QA_CATEGORIES.labels, start=1)
    ]
    return (
        counts.select(
            stack_rows(["qa_category", "sort_order", "n_evaluations"], rows), "n_all"
        )
        .withColumn("percentage", exact.percent(col("n_evaluations"), col("n_all"), 2))
        .drop("n_all")
    )
