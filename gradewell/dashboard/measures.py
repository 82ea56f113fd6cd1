"""Named dashboard measures for any grouping and filter.

    compute_measures(evaluations, ["avg_qa_score", "pass_rate"], by=["period", "team"], where="process = 'Onboarding'")

Groupings and filters can use the derived `period` (yyyy-MM) and `qa_category` as well as the table's own columns.
"""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from gradewell import policy
from gradewell.functions import dates
from gradewell.functions.bands import GREEN, RED, YELLOW, Bands, on_target, qa_category
from gradewell.functions.measures import (
    build_measure_aggs,
    build_measure_aggs_from_totals,
    build_total_aggs,
)
from gradewell.operators.filters import filter_non_null
from gradewell.operators.reshape import grouping_label, union_all

MEASURES = (
    "n_evaluations",
    "agents_evaluated",
    "avg_qa_score",
    "qa_vs_target",
    "pass_rate",
    "fail_rate",
    "critical_errors",
    "critical_error_rate",
    "total_errors",
    "avg_errors",
    "avg_csat",
    "csat_vs_target",
    "avg_resolution_time",
    "min_resolution_time",
    "max_resolution_time",
)
CARD_MEASURES = (
    "n_evaluations",
    "avg_qa_score",
    "pass_rate",
    "critical_error_rate",
    "avg_csat",
)

_TARGET_GAPS = {
    "qa_vs_target": ("avg_qa_score", policy.SCORE_TARGET),
    "csat_vs_target": ("avg_csat", policy.CSAT_TARGET),
}
_MIN_MAX_AGGREGATES: dict[str, Callable[[str], Column]] = {
    "min_resolution_time": F.min,
    "max_resolution_time": F.max,
}
_ADDITIVE_MEASURES = tuple(
    name
    for name in MEASURES
    if name not in ("agents_evaluated", *_TARGET_GAPS, *_MIN_MAX_AGGREGATES)
)

SCORE_COLORS = Bands({GREEN: 90, YELLOW: policy.SCORE_TARGET}, RED)
_CSAT_COLORS = Bands({GREEN: policy.CSAT_TARGET, YELLOW: 3.8}, RED)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_measures(
    evaluations: DataFrame,
    measure_names: Sequence[str] = MEASURES,
    by: Sequence[str] = (),
    where: Column | str | None = None,
) -> DataFrame:
    """Filter the evaluations and compute the requested measures for each non-empty group."""
    derived_columns = {
        "period": dates.period("eval_date"),
        "qa_category": qa_category(col("evaluation_score")),
    }
    filtered_df = (
        evaluations
        if where is None
        else evaluations.withColumns(derived_columns).filter(where)
    )
    return compute_grouping_sets(filtered_df, [by], measure_names).drop("grouped_by")


def compute_grouping_sets(
    evaluations: DataFrame,
    grouping_sets: Sequence[Sequence[str]],
    measure_names: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute the requested measures for multiple grouping sets, identified by `grouped_by`.

    Evaluations are pre-aggregated at the finest grain before being expanded into each grouping set.
    Distinct agent counts are non-additive, so they are computed separately from distinct (group, agent) pairs.
    """
    if unknown := sorted(set(measure_names) - set(MEASURES)):
        raise ValueError(f"unknown measures {unknown}; choose from {MEASURES}")
    dimensions = list(
        dict.fromkeys(
            column for grouping_set in grouping_sets for column in grouping_set
        )
    )
    enriched_df = evaluations.withColumns(
        {
            "period": dates.month_start("eval_date"),
            "qa_category": qa_category(col("evaluation_score")),
        }
    )
    label = (grouping_label(dimensions) if dimensions else lit("all")).alias(
        "grouped_by"
    )

    def apply_grouping(df: DataFrame) -> GroupedData:
        return (
            df.groupingSets(grouping_sets, *dimensions) if dimensions else df.groupBy()
        )

    preaggregated_df = enriched_df.groupBy(*dimensions).agg(
        *build_total_aggs(*_ADDITIVE_MEASURES),
        *(
            agg_func("resolution_time_min").alias(name)
            for name, agg_func in _MIN_MAX_AGGREGATES.items()
        ),
    )
    results = apply_grouping(preaggregated_df).agg(
        label,
        *build_measure_aggs_from_totals(*_ADDITIVE_MEASURES),
        *(agg_func(name).alias(name) for name, agg_func in _MIN_MAX_AGGREGATES.items()),
    )
    if "agents_evaluated" in measure_names:
        distinct_agents = enriched_df.select(
            *dimensions, col("agent").alias("member")
        ).distinct()
        agent_counts = apply_grouping(distinct_agents).agg(
            label, count_distinct("member").alias("agents_evaluated")
        )
        merge_aggs = [
            F.max(name).alias(name)
            for name in (*_ADDITIVE_MEASURES, *_MIN_MAX_AGGREGATES, "agents_evaluated")
        ]
        results = (
            union_all([results, agent_counts])
            .groupBy("grouped_by", *dimensions)
            .agg(*merge_aggs)
        )

    results = results.withColumns(
        {
            name: col(measure) - target
            for name, (measure, target) in _TARGET_GAPS.items()
        }
    )
    output_dimensions = [
        dates.period(column).alias(column) if column == "period" else column
        for column in dimensions
    ]
    return results.filter(col("n_evaluations") > 0).select(
        "grouped_by", *output_dimensions, *measure_names
    )


def measure_cube(
    evaluations: DataFrame, dimensions: Sequence[str] = ("period", "team", "process")
) -> DataFrame:
    """Build a cube of all measures over `dimensions`, including subtotals and the grand total."""
    grouping_sets = [
        subset
        for size in range(len(dimensions), -1, -1)
        for subset in combinations(dimensions, size)
    ]
    return compute_grouping_sets(evaluations, grouping_sets)


def compute_page_measures(evaluations: DataFrame) -> DataFrame:
    """Compute all measures separately by month, team, process and category for the overview and quality charts."""
    return compute_grouping_sets(
        evaluations, [["period"], ["team"], ["process"], ["qa_category"]]
    )


def build_kpi_cards(evaluations: DataFrame) -> DataFrame:
    """Return one row with the overview page's KPI card values and status colours."""
    return with_status_colors(evaluations.agg(*build_measure_aggs(*CARD_MEASURES)))


def with_status_colors(kpis: DataFrame) -> DataFrame:
    """Fill null counts and rates with 0 and add status colours to a DataFrame of `CARD_MEASURES`."""
    colors = {
        "qa_color": SCORE_COLORS.label(col("avg_qa_score")),
        "pass_color": when(on_target("pass_rate"), GREEN).otherwise(RED),
        "critical_color": when(on_target("critical_error_rate"), GREEN).otherwise(RED),
        "csat_color": _CSAT_COLORS.label(col("avg_csat")),
    }
    return kpis.fillna(
        0, ["n_evaluations", "pass_rate", "critical_error_rate"]
    ).withColumns(colors)


def estimate_agents_evaluated(evaluations: DataFrame) -> DataFrame:
    """Estimate distinct agents evaluated by month, by process, by both and overall, with about 1% error.

    One HyperLogLog sketch is built per month and process and merged for the rollups, to avoid shuffling agent names.
    """
    dimensions = ["period", "process"]
    # Hash the name first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("agent"), _SKETCH_BITS)
    return (
        filter_non_null(evaluations, "eval_date")
        .groupBy(dates.month_start("eval_date").alias("period"), "process")
        .agg(count("*").alias("n_evaluations"), sketch.alias("sketch"))
        .withColumn("period", dates.period("period"))
        .cube(*dimensions)
        .agg(
            grouping_label(dimensions).alias("grouped_by"),
            F.sum("n_evaluations").alias("n_evaluations"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("agents_estimate"),
        )
        .select("grouped_by", *dimensions, "n_evaluations", "agents_estimate")
    )
