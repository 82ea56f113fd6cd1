"""Data quality checks for individual raw table uploads and CSV export files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, size, when

from gradewell import policy
from gradewell.functions import rules
from gradewell.operators.reshape import union_all
from gradewell.quality.duplicates import find_duplicate_ids, find_duplicate_versions
from gradewell.quality.profile import QUALITY_LABELS, quality_score
from gradewell.schema import EVALUATION_COLUMNS
from gradewell.sources import csv_exports


def score_uploads(
    raw: DataFrame, min_score: float = policy.MIN_UPLOAD_QUALITY
) -> DataFrame:
    """Return each upload's issue count, quality score and label, and whether it meets the threshold to publish."""
    issues_per_row = rules.missing_cells() + rules.count_true(
        rules.violations().values()
    )
    row_issues = raw.select(
        "batch_id", lit(1).alias("n_rows"), issues_per_row.alias("issues")
    )
    duplicate_issues = find_duplicate_versions(
        raw, find_duplicate_ids(raw), "batch_id"
    ).selectExpr("batch_id", "copies - 1 AS issues")
    score = col("quality_score")
    return (
        union_all([row_issues, duplicate_issues])
        .groupBy("batch_id")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("issues").alias("issues"))
        .withColumn("quality_score", quality_score(col("issues"), col("n_rows")))
        .withColumns(
            {
                "quality_label": QUALITY_LABELS.label(score),
                "published": score >= min_score,
            }
        )
    )


def audit_files(lines: DataFrame, unread_files: DataFrame) -> DataFrame:
    """Count the skipped, rejected and accepted lines in each CSV file. Unread CSV files are listed with zero lines."""
    unread_csv_files = unread_files.filter(col("reason") != csv_exports.NOT_CSV).select(
        "file_name"
    )
    kind = col("kind")
    is_accepted = kind == csv_exports.RECORD
    is_rejected = kind.isin(*csv_exports.REJECTED_KINDS)
    return (
        union_all([csv_exports.classify_lines(lines), unread_csv_files])
        .groupBy("file_name")
        .agg(
            count(kind).alias("n_lines"),
            bool_or(kind.eqNullSafe(csv_exports.HEADER) & (col("line_no") == 1)).alias(
                "has_header"
            ),
            count_if(kind.isin(*csv_exports.SKIPPED_KINDS)).alias("skipped_lines"),
            count_if(is_rejected).alias("rejected_lines"),
            count_if(is_accepted).alias("accepted_lines"),
            count_if(is_accepted & (size("fields") < len(EVALUATION_COLUMNS))).alias(
                "short_lines"
            ),
            F.min(when(is_rejected, col("line_no"))).alias("first_rejected_line"),
        )
    )
