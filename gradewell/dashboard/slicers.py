"""Dashboard KPI cards, agent rankings and charts for each slicer (a saved set of filters)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from gradewell import policy
from gradewell.dashboard.measures import CARD_MEASURES, SCORE_COLORS, with_status_colors
from gradewell.dashboard.slicing import SLICER_COLUMNS, SlicerSettings
from gradewell.functions import dates
from gradewell.functions.bands import (
    BLUE,
    GREEN,
    PURPLE,
    QA_CATEGORIES,
    RED,
    YELLOW,
    on_target,
    qa_category,
)
from gradewell.functions.measures import TOTALS, build_measure_aggs_from_totals
from gradewell.operators.filters import filter_non_null
from gradewell.operators.ordering import top_n_per_group
from gradewell.operators.reshape import stack_rows

_CHART_MEASURES = (
    "n_evaluations",
    "avg_qa_score",
    "avg_csat",
    "avg_resolution_time",
    "critical_error_rate",
)
_CATEGORY_COLORS = dict(zip(QA_CATEGORIES.labels, (GREEN, BLUE, YELLOW, RED)))


def build_cards_by_slicer(evaluations: DataFrame, slicers: DataFrame) -> DataFrame:
    """Build the KPI cards and their status colours for each slicer, including slicers that match no rows."""
    settings = SlicerSettings(slicers)
    cards = (
        settings.match(settings.reduce(evaluations, CARD_MEASURES))
        .groupBy("setting_id")
        .agg(*build_measure_aggs_from_totals(*CARD_MEASURES))
    )
    return with_status_colors(settings.for_each_slicer(cards, "left"))


def get_top_and_bottom_by_slicer(
    evaluations: DataFrame, slicers: DataFrame, limit: int = policy.LIST_LENGTH
) -> DataFrame:
    """Return the 'top' and 'bottom' agents by mean score for each slicer, breaking ties by name."""
    settings = SlicerSettings(slicers)
    measure_names = ("n_evaluations", "avg_qa_score")
    matches = settings.match(
        settings.reduce(
            filter_non_null(evaluations, "evaluation_score"), measure_names, "agent"
        )
    )
    agent_scores = matches.groupBy("setting_id", "agent").agg(
        *build_measure_aggs_from_totals(*measure_names)
    )
    score = col("avg_qa_score")
    candidates = agent_scores.select(
        "*", stack_rows(["list_name", "sort_key"], [("top", -score), ("bottom", score)])
    )
    ranked = top_n_per_group(
        candidates,
        ["setting_id", "list_name"],
        ["sort_key", "agent"],
        limit,
        "list_rank",
    )
    return settings.for_each_slicer(
        ranked.select("setting_id", "list_name", "list_rank", "agent", *measure_names)
    )


def build_charts_by_slicer(evaluations: DataFrame, slicers: DataFrame) -> DataFrame:
    """Build the data points, targets and colours of the seven overview and quality charts for each slicer.

    Labels with no matching evaluations are omitted, and monthly charts exclude evaluations with a null date.
    """
    settings = SlicerSettings(slicers)
    axes = {
        "by_month": dates.month_start("eval_date"),
        "by_team": col("team"),
        "by_process": col("process"),
        "by_category": qa_category(col("evaluation_score")),
    }
    preaggregated = settings.reduce(
        evaluations,
        _CHART_MEASURES,
        *(label.alias(axis) for axis, label in axes.items())
    )
    total_columns = [name for name in preaggregated.columns if name in TOTALS]
    labelled = preaggregated.withColumn("by_month", dates.period("by_month"))
    unpivoted = filter_non_null(
        labelled.unpivot(
            [*SLICER_COLUMNS, *total_columns], list(axes), "axis", "label"
        ),
        "label",
    )
    axis_totals = unpivoted.groupBy(*SLICER_COLUMNS, "axis", "label").agg(
        *build_measure_aggs_from_totals(*total_columns)
    )
    axis_measures = (
        settings.match(axis_totals)
        .groupBy("setting_id", "axis", "label")
        .agg(*build_measure_aggs_from_totals(*_CHART_MEASURES))
    )

    display_columns = ["chart_value", "target", "color"]
    points = axis_measures.select(
        "*", stack_rows(["chart", "chart_axis", *display_columns], _get_chart_specs())
    ).filter("chart_axis = axis")
    return settings.for_each_slicer(
        points.select("setting_id", "chart", "label", "n_evaluations", *display_columns)
    )


def _get_chart_specs() -> (
    list[tuple[str, str, Column, float | None, Column | str | None]]
):
    """Return a (name, axis, value, target, colour) tuple for each chart."""
    score = col("avg_qa_score")
    rate = col("critical_error_rate")
    rate_color = when(on_target("critical_error_rate"), GREEN).otherwise(RED)
    category_color = coalesce(
        *(
            when(col("label") == label, color)
            for label, color in _CATEGORY_COLORS.items()
        )
    )
    return [
        ("qa_trend", "by_month", score, policy.SCORE_TARGET, BLUE),
        ("csat_trend", "by_month", col("avg_csat"), policy.CSAT_TARGET, YELLOW),
        ("resolution_trend", "by_month", col("avg_resolution_time"), None, PURPLE),
        (
            "qa_by_team",
            "by_team",
            score,
            policy.SCORE_TARGET,
            SCORE_COLORS.label(score),
        ),
        ("qa_by_process", "by_process", score, None, None),
        (
            "errors_by_process",
            "by_process",
            rate,
            policy.CRITICAL_RATE_LIMIT,
            rate_color,
        ),
        (
            "qa_categories",
            "by_category",
            col("n_evaluations").cast("double"),
            None,
            category_color,
        ),
    ]
