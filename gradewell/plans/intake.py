"""Ingestion jobs: CSV export loading, data quality reporting, quality gating and cleaning."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit, xxhash64

from gradewell import policy
from gradewell.cleaning import audit, steps
from gradewell.operators.skew import lookup_join
from gradewell.quality import deliveries, profile
from gradewell.schema import EVALUATION_COLUMNS
from gradewell.sources import csv_exports
from gradewell.storage.releases import Draft, Release, publish

logger = logging.getLogger(__name__)


def parse_raw_records(lines: DataFrame, seq_offset: int) -> DataFrame:
    """Parse accepted CSV lines into raw table rows, numbered from `seq_offset`. Each file is one upload batch."""
    offset = lit(seq_offset).cast("long")
    return csv_exports.parse_records(lines).select(
        (offset + col("line_id")).alias("ingest_seq"),
        xxhash64(offset, "file_name").alias("batch_id"),
        current_timestamp().alias("received_at"),
        *EVALUATION_COLUMNS,
    )


def write_intake(draft: Draft, exports: str, seq_offset: int) -> DataFrame:
    """Write `evaluations_raw`, the quarantined `rejected_lines` and `unread_files`, and return the raw table."""
    lines = csv_exports.read_export_lines(draft.spark, exports, own_output=draft.output)
    draft.write_all(
        {
            "evaluations_raw": lambda: parse_raw_records(lines, seq_offset),
            "rejected_lines": lambda: csv_exports.rejected_lines(lines),
            "unread_files": lambda: csv_exports.unread_files(
                draft.spark, exports, own_output=draft.output
            ),
        }
    )
    return draft.read("evaluations_raw")


def ingest_exports(
    spark: SparkSession, exports: str, output: str, seq_offset: int | None = None
) -> Release:
    """Publish CSV exports as the typed table `evaluations_raw`, along with `rejected_lines` and `unread_files`.

    `ingest_seq` is the line id plus `seq_offset`, which defaults to the current time in nanoseconds. The clock advances
    faster than lines are read, so a later ingestion sorts after all earlier ones and shares no `batch_id` with them.
    """
    with publish(spark, output) as draft:
        write_intake(
            draft, exports, time.time_ns() if seq_offset is None else seq_offset
        )
    return draft


def write_quality_report(draft: Draft, raw: DataFrame) -> DataFrame:
    """Write `quality_report`, including the run timestamp, as a CSV file with a header."""
    report = profile.with_run_time(profile.quality_report(raw))
    return draft.write("quality_report", report.coalesce(1), file_format="csv")


def report_quality(raw: DataFrame, output: str) -> Release:
    """Publish the data quality report for the raw evaluations as `quality_report`."""
    with publish(raw.sparkSession, output) as draft:
        write_quality_report(draft, raw)
    return draft


def gate_uploads(
    raw: DataFrame, output: str, minimum: float = policy.MIN_UPLOAD_QUALITY
) -> Release:
    """Route uploads that meet the quality threshold to `evaluations_raw` and the rest to `quarantine`.

    `upload_scores` records each upload's result. Every row is written unchanged to exactly one of the two tables.
    """
    with publish(raw.sparkSession, output) as draft:
        scores = draft.write("upload_scores", deliveries.score_uploads(raw, minimum))
        failed_batches = scores.filter(~col("published")).select(
            "batch_id", lit("quarantine").alias("destination")
        )
        routed = lookup_join(raw, failed_batches, ["batch_id"]).fillna(
            {"destination": "evaluations_raw"}
        )
        draft.write_split(routed, "destination", ["evaluations_raw", "quarantine"])
    return draft


def row_counts(clean: DataFrame) -> DataFrame:
    """Return a single row with the valid, invalid and total row counts of a clean table."""
    return clean.agg(
        count_if("data_valid").alias("valid_rows"),
        count_if(~col("data_valid")).alias("invalid_rows"),
        count("*").alias("total_rows"),
    )


def publish_clean(raw: DataFrame, output: str) -> Release:
    """Publish the clean table, including invalid rows, as `evaluations`, along with its `row_counts`.

    Downstream jobs can read only the valid rows with `sources.tables.read_valid(spark, output)`.
    """
    with publish(raw.sparkSession, output) as draft:
        clean = draft.write("evaluations", steps.clean_evaluations(raw))
        counts = draft.write("row_counts", row_counts(clean)).first()
    logger.info("clean table: %d valid and %d invalid of %d rows", *counts)
    return draft


def publish_invalid_rows(raw: DataFrame, output: str) -> Release:
    """Publish rows that fail validation as `invalid_rows`, with their raw values and failure reasons."""
    with publish(raw.sparkSession, output) as draft:
        draft.write("invalid_rows", audit.get_invalid_rows(raw))
    return draft
