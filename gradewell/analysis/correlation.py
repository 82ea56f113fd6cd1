"""Correlations between score, CSAT, resolution time and errors. Correlation does not imply causation."""

from collections.abc import Iterable
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    format_string,
    lit,
    lower,
    map_from_entries,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from gradewell.functions.bands import Bands
from gradewell.operators.filters import filter_non_null
from gradewell.operators.reshape import stack_rows

VARIABLES = (
    "evaluation_score",
    "customer_satisfaction",
    "resolution_time_min",
    "errors",
    "critical_error_flag",
)

SCORE_VS_CSAT = "QA Score vs CSAT"

# Variable pairs reported to the business, and the labels for correlation strength.
RELATIONSHIPS = {
    SCORE_VS_CSAT: ("evaluation_score", "customer_satisfaction"),
    "QA Score vs Resolution Time": ("evaluation_score", "resolution_time_min"),
    "Errors vs CSAT": ("errors", "customer_satisfaction"),
    "Critical Errors vs QA Score": ("critical_error_flag", "evaluation_score"),
}
STRENGTH_BANDS = Bands({"Strong": 0.7, "Moderate": 0.4, "Weak": 0.2}, "Negligible")

# Further digits are floating-point noise, which could give an exact 0 a sign or push 0.7 below its band threshold.
_RELIABLE_DECIMALS = 12


def select_numeric_variables(evaluations: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `extra_cols`, followed by the five `VARIABLES` cast to double."""
    flagged = evaluations.withColumn(
        "critical_error_flag", col("critical_error").eqNullSafe("Yes")
    )
    return flagged.select(
        *extra_cols, *(col(variable).cast("double") for variable in VARIABLES)
    )


def is_non_constant(column: Column) -> Column:
    """Return an aggregate testing for at least two distinct values. Unlike variance, it has no rounding error."""
    return F.min(column) < F.max(column)


def pearson(x: Column, y: Column) -> Column:
    """Return Pearson's r of two non-null columns as an aggregate; null if either is constant, where `corr` fails."""
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        is_non_constant(x) & is_non_constant(y),
        when(F.abs(r) > 1, signum(r)).otherwise(r),
    )


def _compute_pairwise_correlations(
    evaluations: DataFrame, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return one row with an (`n_pairs`, `r`) struct column per pair, named by `_get_pair_column_name`."""
    # Aggregating all pairs as columns is too wide for codegen. Unpivoted, they share one narrow aggregation and scan.
    pair_cols = [(_get_pair_column_name(a, b), col(a), col(b)) for a, b in pairs]
    indexed_pairs = [(index, x, y) for index, (_, x, y) in enumerate(pair_cols)]
    observations = filter_non_null(
        select_numeric_variables(evaluations).select(
            stack_rows(["pair", "x", "y"], indexed_pairs)
        ),
        "x",
        "y",
    )
    stats_struct = struct(
        count("*").alias("n_pairs"), pearson(col("x"), col("y")).alias("r")
    )
    pair_stats = observations.groupBy("pair").agg(stats_struct.alias("result"))
    stats_by_index = pair_stats.agg(
        map_from_entries(collect_list(struct("pair", "result"))).alias("results")
    )
    return stats_by_index.select(
        *(
            col("results")[index].alias(name)
            for index, (name, _, _) in enumerate(pair_cols)
        )
    )


def _get_pair_column_name(a: str, b: str) -> str:
    return "_and_".join(sorted([a, b]))


def correlation_matrix(evaluations: DataFrame) -> DataFrame:
    """Compute Pearson's r for all 25 ordered pairs of `VARIABLES`, using pairwise complete observations."""
    pairs = combinations_with_replacement(VARIABLES, 2)
    cells = [
        (a, b, col(_get_pair_column_name(a, b)))
        for a, b in product(VARIABLES, repeat=2)
    ]
    return (
        _compute_pairwise_correlations(evaluations, pairs)
        .select(stack_rows(["variable_a", "variable_b", "result"], cells))
        .select(
            "variable_a",
            "variable_b",
            "result.n_pairs",
            col("result.r").alias("pearson_r"),
        )
        .fillna({"n_pairs": 0})
    )


def summarize_correlations(evaluations: DataFrame) -> DataFrame:
    """Return r to four decimals, its strength, direction and a text interpretation for each of the `RELATIONSHIPS`."""
    rows = [
        (relationship, col(_get_pair_column_name(*pair))["r"])
        for relationship, pair in RELATIONSHIPS.items()
    ]
    r = F.round("r", _RELIABLE_DECIMALS)
    summary = (
        _compute_pairwise_correlations(evaluations, RELATIONSHIPS.values())
        .select(stack_rows(["relationship", "r"], rows))
        .select(
            "relationship",
            F.round(r, 4).alias("pearson_r"),
            STRENGTH_BANDS.label(F.abs(r)).alias("strength"),
            when(r > 0, "Positive")
            .when(r < 0, "Negative")
            .otherwise("None")
            .alias("direction"),
        )
    )
    formatted_r = coalesce(
        col("pearson_r").cast("decimal(5,4)").cast("string"), lit("nan")
    )
    interpretation = format_string(
        "%s %s correlation (r = %s)", "strength", lower("direction"), formatted_r
    )
    return summary.withColumn("interpretation", interpretation)
