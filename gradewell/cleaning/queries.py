"""Queries that run individual cleaning steps and audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gradewell.cleaning import audit, labels, steps
from gradewell.schema import EVALUATION_COLUMNS
from gradewell.sources.tables import read_raw


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ingested record for each id, with the number of duplicates dropped."""
    return steps.deduplicate(
        read_raw(spark, data_dir).select("ingest_seq", *EVALUATION_COLUMNS)
    )


def impute_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSAT for each deduplicated record, imputing nulls with a median."""
    raw_df = read_raw(spark, data_dir).select(
        "ingest_seq", "evaluation_id", *steps.IMPUTATION_KEYS, steps.CSAT
    )
    return steps.impute_satisfaction(steps.deduplicate(raw_df)).select(
        "ingest_seq", steps.CSAT, "fill_source"
    )


def derive_calendar_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the parsed date, calendar columns, score category and flags for every raw record."""
    return steps.normalise(read_raw(spark, data_dir)).select(
        "ingest_seq", "eval_date", *steps.derived_columns()
    )


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw spelling of a name or category with its normalised value."""
    return labels.count_label_spellings(read_raw(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that remain distinct after cleaning but differ only in whitespace or punctuation."""
    return labels.find_name_variants(read_raw(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped, imputed or flagged by each cleaning step."""
    return audit.cleaning_summary(read_raw(spark, data_dir))


def cleaning_impact_on_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of duplicate and invalid records on the headline KPIs."""
    return audit.compute_cleaning_impact(read_raw(spark, data_dir))
