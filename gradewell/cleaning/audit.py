"""Audit the rows that cleaning drops, imputes or flags, and measure the impact on KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from gradewell.cleaning.steps import CSAT, prepare_and_validate
from gradewell.functions import rules
from gradewell.functions.measures import HEADLINE_MEASURES, build_measure_aggs
from gradewell.operators.filters import valid_rows
from gradewell.operators.reshape import combine_single_rows, union_all
from gradewell.quality.duplicates import count_duplicates

# No validation rule reads these columns, so aggregate-only jobs drop them before the shuffle.
_UNVALIDATED_COLUMNS = ("batch_id", "received_at", "team", "supervisor")


def _revert_csat_imputation(validated_df: DataFrame) -> DataFrame:
    return validated_df.withColumn(
        CSAT, when(col("fill_source") == "observed", col(CSAT))
    )


def get_invalid_rows(raw_df: DataFrame) -> DataFrame:
    """Return deduplicated rows that fail validation, with their raw values and the count and names of failed checks."""
    failure_flags = {column: ~passed for column, passed in rules.checks().items()}
    failure_columns = {
        "n_failed": rules.count_true(failure_flags.values()),
        "failed_checks": concat_ws(
            ",", *(when(failed, column) for column, failed in failure_flags.items())
        ),
    }
    invalid_df = (
        prepare_and_validate(raw_df)
        .filter(~col("data_valid"))
        .withColumns(failure_columns)
    )
    return _revert_csat_imputation(invalid_df).select(*raw_df.columns, *failure_columns)


def cleaning_summary(raw_df: DataFrame) -> DataFrame:
    """Return one row reconciling raw and clean row counts, with the rows dropped, imputed or flagged by each step."""
    counts = prepare_and_validate(
        raw_df.withColumn("lacks_supervisor", isnull("supervisor")).drop(
            *_UNVALIDATED_COLUMNS
        )
    ).agg(
        coalesce(F.sum(col("rows_dropped") + 1), lit(0)).alias("raw_rows"),
        count("*").alias("clean_rows"),
        count_if(~rules.checks()["eval_date"]).alias("invalid_dates"),
        count_if("lacks_supervisor").alias("missing_supervisors"),
        count_if(col("fill_source") != "observed").alias("missing_csat"),
        count_if("data_valid").alias("valid_rows"),
        count_if(~col("data_valid")).alias("invalid_rows"),
    )
    return combine_single_rows(counts, count_duplicates(raw_df)).select(
        "raw_rows",
        "full_duplicates",
        (col("duplicate_ids") - col("full_duplicates")).alias("id_duplicates"),
        *counts.drop("raw_rows").columns,
    )


def compute_cleaning_impact(raw_df: DataFrame) -> DataFrame:
    """Compute unrounded headline KPIs for the raw, deduplicated and valid clean rows."""
    validated_df = prepare_and_validate(raw_df.drop(*_UNVALIDATED_COLUMNS))
    stages = {
        "raw": raw_df,
        "deduplicated": _revert_csat_imputation(validated_df),
        "valid": valid_rows(validated_df),
    }
    kpi_aggs = build_measure_aggs(*HEADLINE_MEASURES, "avg_errors")
    return union_all(
        df.agg(lit(stage).alias("stage"), *kpi_aggs) for stage, df in stages.items()
    )
