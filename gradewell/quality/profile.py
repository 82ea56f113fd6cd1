"""Completeness and validity profiling of the raw evaluations, and the overall data quality score."""

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    date_format,
    greatest,
    inline,
    isnull,
    lit,
    struct,
)

from gradewell import policy
from gradewell.functions import exact, rules
from gradewell.functions.bands import Bands
from gradewell.functions.dates import parse_day
from gradewell.operators.reshape import combine_single_rows, stack_rows
from gradewell.quality.duplicates import count_duplicates
from gradewell.schema import EVALUATION_COLUMNS

SCORE_METRIC = "DATA QUALITY SCORE (%)"
OVERVIEW_CATEGORIES = (
    "Dimensions",
    "Duplicates",
    "Missing Values",
    "Validation",
    "Overall",
)

# Labels for the data quality score, using the quality office's wording.
QUALITY_LABELS = Bands(
    {"ALTA CALIDAD": 98, "BUENA CALIDAD": 95, "CALIDAD ACEPTABLE": 90}, "CALIDAD BAJA"
)

# Maps each validated column to the report metric that counts its invalid values.
_VALIDATION_METRICS = {
    "evaluation_score": "Invalid QA Scores",
    "customer_satisfaction": "Invalid CSAT",
    "resolution_time_min": "Invalid Resolution Time",
    "errors": "Invalid Errors Column",
    "critical_error": "Invalid Critical Error",
    "status": "Invalid Status",
    "eval_date": "Invalid Dates",
}
_NUMERIC_COLUMNS = (
    "evaluation_score",
    "customer_satisfaction",
    "resolution_time_min",
    "errors",
)


def quality_score(n_issues: Column, n_rows: Column) -> Column:
    """Return 100 minus the issues per 100 rows, floored at 0 and rounded to two decimals. Empty input scores 0.

    An issue is an exact duplicate row, a null cell or an invalid value. A row can have multiple issues.
    """
    return coalesce(
        exact.percent(greatest(n_rows - n_issues, lit(0)), n_rows, 2), lit(0.0)
    )


def profile(raw_df: DataFrame) -> DataFrame:
    """Return a single row with all quality report counts, the valid date range, and the quality score and label."""
    aggs = {"n_rows": count("*")}
    aggs |= {
        f"missing_{column}": count_if(isnull(column)) for column in EVALUATION_COLUMNS
    }
    aggs |= {
        f"invalid_{column}": count_if(is_invalid)
        for column, is_invalid in rules.violations().items()
    }
    aggs |= {
        "first_date": F.min(parse_day("eval_date")),
        "last_date": F.max(parse_day("eval_date")),
    }
    stats_df = raw_df.agg(*(expr.alias(name) for name, expr in aggs.items()))

    n_missing = reduce(
        operator.add, (col(f"missing_{column}") for column in EVALUATION_COLUMNS)
    )
    n_invalid = reduce(
        operator.add, (col(f"invalid_{column}") for column in _VALIDATION_METRICS)
    )
    return (
        combine_single_rows(stats_df, count_duplicates(raw_df))
        .withColumn("missing_cells", n_missing)
        .withColumn("issues", col("full_duplicates") + col("missing_cells") + n_invalid)
        .withColumn("quality_score", quality_score(col("issues"), col("n_rows")))
        .withColumn("quality_label", QUALITY_LABELS.label(col("quality_score")))
    )


def quality_report(
    raw_df: DataFrame, categories: Collection[str] | None = None
) -> DataFrame:
    """Unpivot the profile into `metric`, `metric_value` (string) and `category`, optionally filtered by category."""
    metrics = [
        ("Total Records", col("n_rows"), "Dimensions"),
        ("Total Columns", lit(len(EVALUATION_COLUMNS)), "Dimensions"),
        ("Full Duplicate Rows", col("full_duplicates"), "Duplicates"),
        ("Duplicate Evaluation IDs", col("duplicate_ids"), "Duplicates"),
        ("Total Missing Values", col("missing_cells"), "Missing Values"),
        *(
            (metric, col(f"invalid_{column}"), "Validation")
            for column, metric in _VALIDATION_METRICS.items()
        ),
        ("Date Range Start", col("first_date"), "Date Range"),
        ("Date Range End", col("last_date"), "Date Range"),
        (SCORE_METRIC, col("quality_score").cast("decimal(5,2)"), "Overall"),
        *(
            (f"Missing — {column}", col(f"missing_{column}"), "Missing by Column")
            for column in EVALUATION_COLUMNS
        ),
    ]
    rows = [
        (metric, value.cast("string"), category) for metric, value, category in metrics
    ]
    report_df = profile(raw_df).select(
        stack_rows(["metric", "metric_value", "category"], rows)
    )
    return (
        report_df
        if categories is None
        else report_df.filter(col("category").isin(*categories))
    )


def with_run_time(report_df: DataFrame) -> DataFrame:
    """Prepend a row with the generation timestamp to the quality report."""
    now = date_format(current_timestamp(), "yyyy-MM-dd HH:mm:ss")
    timestamp_row = stack_rows(
        report_df.columns, [("Report Generated At", now, "Info")]
    )
    return (
        report_df.sparkSession.range(1, numPartitions=1)
        .select(timestamp_row)
        .unionByName(report_df)
    )


def missing_by_column(raw_df: DataFrame) -> DataFrame:
    """Return the null count and percentage for each evaluation column. Blank strings do not count as missing."""
    counts_df = raw_df.agg(
        count("*").alias("n_rows"),
        *(count(name).alias(name) for name in EVALUATION_COLUMNS),
    )
    n_nulls = col("n_rows") - col("n_filled")
    return counts_df.unpivot(
        "n_rows", EVALUATION_COLUMNS, "column_name", "n_filled"
    ).select(
        "column_name",
        n_nulls.alias("missing_count"),
        exact.percent(n_nulls, col("n_rows"), 2).alias("missing_pct"),
    )


def numeric_range_checks(raw_df: DataFrame) -> DataFrame:
    """Return the out-of-range count and the observed minimum and maximum for each numeric column."""
    violations = rules.violations()
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            count_if(violations[column]).alias("invalid_count"),
            F.min(column).cast("double").alias("min_found"),
            F.max(column).cast("double").alias("max_found"),
        )
        for column in _NUMERIC_COLUMNS
    ]
    return raw_df.agg(array(*column_stats).alias("findings")).select(inline("findings"))


def category_value_checks(raw_df: DataFrame) -> DataFrame:
    """Count each distinct value in the two categorical columns and flag whether it is allowed."""
    values_df = raw_df.unpivot(
        [], list(policy.ALLOWED_VALUES), "column_name", "raw_value"
    )
    allowed_conditions = [
        (col("column_name") == column) & col("raw_value").isin(*allowed_values)
        for column, allowed_values in policy.ALLOWED_VALUES.items()
    ]
    return (
        values_df.groupBy("column_name", "raw_value")
        .agg(count("*").alias("n_rows"))
        .withColumn(
            "allowed", coalesce(reduce(operator.or_, allowed_conditions), lit(False))
        )
    )
