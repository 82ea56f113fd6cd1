"""Cleaning steps: deduplicate, impute, validate, normalise and derive columns.

Order matters. CSAT imputation groups by the raw names, and validation runs before text normalisation,
so a status of 'PASS' is published as 'Pass' but flagged as invalid. Invalid rows are retained and
flagged through `data_valid`; only duplicates are dropped.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    month,
    weekofyear,
    when,
    year,
)

from gradewell.functions import dates, rules
from gradewell.functions.bands import qa_category
from gradewell.functions.reuse import built_once
from gradewell.functions.text import clean_label
from gradewell.operators.dedup import keep_first
from gradewell.operators.filters import filter_non_null
from gradewell.operators.medians import compute_medians
from gradewell.operators.skew import lookup_join, split_duplicate_candidates
from gradewell.schema import EVALUATION_COLUMNS, LABEL_COLUMNS, STORED_COLUMNS
from gradewell.storage.scratch import checkpoint, stage

CSAT = "customer_satisfaction"
IMPUTATION_KEYS = ("agent", "process")
MIN_VALUES_FOR_GROUP_MEDIAN = 3


def deduplicate(raw_df: DataFrame) -> DataFrame:
    """Keep the first ingested row per id and count its duplicates in `rows_dropped`. Null ids are treated as equal."""
    return keep_first(raw_df, "evaluation_id", "ingest_seq", dropped_as="rows_dropped")


def deduplicate_stored(raw_df: DataFrame) -> DataFrame:
    """Deduplicate an input that is safe to re-read, skipping the sort and shuffle for rows with a unique id."""
    duplicate_candidates, unique_df = split_duplicate_candidates(
        raw_df, "evaluation_id"
    )
    return unique_df.withColumn("rows_dropped", lit(0).cast("long")).unionByName(
        deduplicate(duplicate_candidates)
    )


def impute_satisfaction(deduped_df: DataFrame) -> DataFrame:
    """Impute missing CSAT with a median and record each value's source in `fill_source`.

    Uses the median for the same agent and process if that group has at least three ratings ('group'),
    falling back to the median of all rows ('global'). Existing ratings are always preserved ('observed'),
    even if the agent or process is null. If there are no ratings at all, values stay null ('none').

    The input is staged because it is read several times, and its approximate distinct rating count is
    collected in the same pass. Only rows with missing CSAT are joined.
    """
    observation = Observation()
    deduped_df = stage(
        deduped_df.observe(observation, approx_count_distinct(CSAT).alias("n_distinct"))
    )
    return apply_imputation(
        deduped_df,
        compute_imputation_medians(deduped_df, observation.get["n_distinct"]),
    )


def compute_imputation_medians(
    deduped_df: DataFrame, n_distinct: int | None = None
) -> DataFrame:
    """Compute the medians needed to impute missing CSAT in a materialised, deduplicated table."""
    is_usable = col("is_overall") | (col("n_values") >= MIN_VALUES_FOR_GROUP_MEDIAN)
    return checkpoint(
        compute_medians(deduped_df, IMPUTATION_KEYS, CSAT, n_distinct).filter(
            is_usable & (col("n_missing") > 0)
        )
    )


def apply_imputation(deduped_df: DataFrame, medians: DataFrame) -> DataFrame:
    """Impute CSAT with medians from `compute_imputation_medians`, for all or some of the rows they were computed on."""
    global_median = medians.filter("is_overall").select("median").scalar()
    missing_df = lookup_join(
        deduped_df.filter(isnull(CSAT)),
        filter_non_null(medians, *IMPUTATION_KEYS).select(*IMPUTATION_KEYS, "median"),
        IMPUTATION_KEYS,
    )
    fill_source = (
        when(isnotnull("median"), "group")
        .when(isnotnull(CSAT), "global")
        .otherwise("none")
    )
    imputed_df = (
        missing_df.withColumn(CSAT, coalesce("median", global_median))
        .withColumn("fill_source", fill_source)
        .drop("median")
    )
    return (
        filter_non_null(deduped_df, CSAT)
        .withColumn("fill_source", lit("observed"))
        .unionByName(imputed_df)
    )


def prepare_and_validate(raw_df: DataFrame) -> DataFrame:
    """Deduplicate, impute CSAT and add the `data_valid` flag. All other columns keep their raw values."""
    return impute_satisfaction(deduplicate_stored(raw_df)).withColumn(
        "data_valid", rules.is_valid()
    )


def normalise(df: DataFrame) -> DataFrame:
    """Parse `eval_date` (null if invalid) and normalise names and categories."""
    labels = {column: clean_label(column) for column in LABEL_COLUMNS}
    return df.withColumns({"eval_date": dates.parse_day("eval_date"), **labels})


@built_once
def derived_columns() -> tuple[Column, ...]:
    """Return expressions for the calendar columns, score category and 0/1 flags of normalised rows.

    The week is the ISO week but the year is the calendar year, so 2025-12-30 is in week 1 of 2025.
    """
    return (
        weekofyear("eval_date").alias("eval_week"),
        month("eval_date").alias("eval_month"),
        dates.month_name("eval_date").alias("month_name"),
        year("eval_date").alias("eval_year"),
        dates.day_name("eval_date").alias("day_of_week"),
        qa_category(col("evaluation_score")).alias("qa_category"),
        col("critical_error")
        .eqNullSafe("Yes")
        .cast("int")
        .alias("critical_error_flag"),
        col("status").eqNullSafe("Pass").cast("int").alias("pass_flag"),
    )


def clean_evaluations(raw_df: DataFrame) -> DataFrame:
    """Build the clean table: one row per id, with `data_valid` and the derived columns."""
    validated_df = prepare_and_validate(
        raw_df.select("ingest_seq", *EVALUATION_COLUMNS)
    )
    return normalise(validated_df).select(*STORED_COLUMNS, *derived_columns())
