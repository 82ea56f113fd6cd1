"""Data quality reports that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gradewell.quality import deliveries, duplicates, headers, profile
from gradewell.sources.csv_exports import read_export_lines, unread_files
from gradewell.sources.tables import read_raw


def data_quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality score, label and issue counts for all raw evaluations."""
    return profile.profile(read_raw(spark, data_dir)).select(
        "n_rows",
        "full_duplicates",
        "missing_cells",
        "issues",
        "quality_score",
        "quality_label",
    )


def data_quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality report without its per-column and date range rows."""
    return profile.quality_report(
        read_raw(spark, data_dir), profile.OVERVIEW_CATEGORIES
    )


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each column of the raw evaluations."""
    return profile.missing_by_column(read_raw(spark, data_dir))


def numeric_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-range count, minimum and maximum for each numeric column of the raw evaluations."""
    return profile.numeric_range_checks(read_raw(spark, data_dir))


def category_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of the categorical columns and whether each is allowed."""
    return profile.category_value_checks(read_raw(spark, data_dir))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate IDs, classified as exact duplicates or conflicting versions."""
    return duplicates.duplicate_id_conflicts(read_raw(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line parsing results per input CSV file, so that malformed files can be sent back."""
    return deliveries.audit_files(
        read_export_lines(spark, data_dir), unread_files(spark, data_dir)
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each header in the input CSV files against the expected header and report the affected lines."""
    return headers.check_headers(read_export_lines(spark, data_dir))
