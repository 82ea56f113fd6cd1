"""Entry points for one-off runs of the batch jobs against a data directory.

Each job publishes to a new directory under `spark.checkpoint.dir` and returns its main output table as written.
"""

from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradewell.analysis.charts import CHARTS
from gradewell.analysis.executive import KEY_FACTS
from gradewell.operators.filters import filter_non_null
from gradewell.operators.reshape import union_all
from gradewell.plans import (
    clean_refresh,
    dashboard_model,
    exports,
    full_run,
    intake,
    monthly_summary,
    risk_model,
    sql_table,
    summary,
    updates,
)
from gradewell.plans.workbook import export_workbook
from gradewell.reports.runner import STANDARD_REPORTS, run_sql, read_sql_file
from gradewell.schema import EVALUATION_COLUMNS, STORED_COLUMNS
from gradewell.sources.tables import (
    read_with_inferred_schema,
    read_evaluations,
    read_raw,
    read_updates,
    read_valid,
)
from gradewell.storage.scratch import new_folder


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from CSV exports to the executive report, and return the run summary."""
    return full_run.run_full_analysis(
        spark, data_dir, new_folder(spark, "analysis")
    ).read("run_summary")


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV exports into typed rows, quarantining malformed lines."""
    release = intake.ingest_exports(
        spark, data_dir, new_folder(spark, "intake"), seq_offset=0
    )
    return release.read("evaluations_raw").select(
        col("ingest_seq").alias("line_id"), *EVALUATION_COLUMNS
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw evaluations, write the quality report and return it without the run timestamp."""
    release = intake.report_quality(
        read_raw(spark, data_dir), new_folder(spark, "quality")
    )
    return release.read("quality_report").filter(col("category") != "Info")


def quality_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish uploads that pass the quality gate, quarantine the rest and return each upload's result."""
    return intake.gate_uploads(
        read_raw(spark, data_dir), new_folder(spark, "gate")
    ).read("upload_scores")


def clean_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table from the raw evaluations."""
    return intake.publish_clean(
        read_raw(spark, data_dir), new_folder(spark, "clean")
    ).read("evaluations")


def refresh_clean_dataset(
    spark: SparkSession, data_dir: str, cutoff: datetime = clean_refresh.DEFAULT_CUTOFF
) -> DataFrame:
    """Build the clean table as of `cutoff`, refresh it with later rows and return the outcome for each id."""
    raw = read_raw(spark, data_dir)
    is_before_cutoff = col("received_at") < cutoff
    output = clean_refresh.start_clean_table(
        raw.filter(is_before_cutoff), new_folder(spark, "refreshed")
    ).output
    return clean_refresh.refresh_clean_table(
        raw.filter(~is_before_cutoff), output
    ).read("changes")


def invalid_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid evaluations for review and return their identifiers and failed checks."""
    release = intake.publish_invalid_rows(
        read_raw(spark, data_dir), new_folder(spark, "invalid")
    )
    return release.read("invalid_rows").select(
        "ingest_seq", "evaluation_id", "batch_id", "n_failed", "failed_checks"
    )


def export_summary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight summary workbook tables and return their control totals."""
    return summary.control_totals(
        summary.export_summary(read_raw(spark, data_dir), new_folder(spark, "summary"))
    )


def executive_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the executive report from the raw evaluations and return its key facts."""
    release = summary.report_to_executives(
        read_raw(spark, data_dir), new_folder(spark, "executive")
    )
    return release.read("executive_facts").select(*KEY_FACTS)


def load_evaluations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean table into the catalog for SQL users and return monthly reconciliation metrics."""
    return sql_table.load_table(
        spark, data_dir, new_folder(spark, "table"), _scoped_table_name(data_dir)
    ).read("load_check")


def build_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stored and newly cleaned evaluations into one table and return its calendar and category breakdown."""
    table = _scoped_table_name(data_dir, sql_table.HISTORY_TABLE)
    release = sql_table.load_history(
        spark, data_dir, data_dir, new_folder(spark, "history"), table
    )
    return sql_table.calendar_breakdown(release.read("evaluations"))


def sql_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fifteen standard reports against the loaded table and return their row counts."""
    release = sql_table.run_report_pack(
        _get_loaded_table(spark, data_dir), new_folder(spark, "reports")
    )
    return sql_table.count_report_rows(release, STANDARD_REPORTS)


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str | None = None
) -> DataFrame:
    """Run an ad hoc query against the loaded table, defaulting to an example that compares quarters."""
    return run_sql(
        statement or read_sql_file("quarterly_process_quality"),
        _get_loaded_table(spark, data_dir),
    )


def workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four management workbook tables and return the KPI sheet."""
    release = export_workbook(
        read_evaluations(spark, data_dir), new_folder(spark, "workbook")
    )
    return release.read("indicators").drop("target", "unit")


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reporting table with its derived columns to CSV and return the data read back from those files."""
    return exports.read_csv_export(
        exports.export_csv(read_evaluations(spark, data_dir), new_folder(spark, "csv"))
    )


def chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trend and bar chart data and return each point with its value, target and colour."""
    release = exports.export_charts(
        read_valid(spark, data_dir), new_folder(spark, "charts")
    )
    return union_all(release.read(chart.name) for chart in CHARTS)


def dashboard_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard tables and return the daily series for the full calendar range."""
    evaluations = read_with_inferred_schema(spark, data_dir, "evaluations")
    return dashboard_model.refresh_dashboard(
        evaluations, new_folder(spark, "dashboard")
    ).read("daily_series")


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema from the reporting table and return the fact row count for every dimension member."""
    release = dashboard_model.build_star_schema(
        read_evaluations(spark, data_dir), new_folder(spark, "star")
    )
    return release.read("member_usage")


def append_new_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append late-arriving evaluations to a copy of the reporting table and return all rows with a non-null id."""
    output = updates.initialise_table(
        read_evaluations(spark, data_dir), new_folder(spark, "appended")
    ).output
    table = updates.append_new(read_updates(spark, data_dir), output).read(
        "evaluations"
    )
    return filter_non_null(table, "evaluation_id").select(*STORED_COLUMNS, "update_id")


def upsert_regraded_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest changes into a copy of the reporting table and return all rows with a non-null id."""
    output = updates.initialise_table(
        read_evaluations(spark, data_dir), new_folder(spark, "merged")
    ).output
    table = updates.merge_changes(read_updates(spark, data_dir), output).read(
        "evaluations"
    )
    return filter_non_null(table, "evaluation_id").select(
        *STORED_COLUMNS, "update_id", "merge_action"
    )


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary by month and team, apply the updates and return each group's before and after metrics."""
    evaluations = read_evaluations(spark, data_dir)
    pending = read_updates(spark, data_dir)
    return monthly_summary.refresh_summary(
        evaluations, pending, new_folder(spark, "monthly")
    ).read("restatement")


def critical_error_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the critical error model and return its risk scores for the latest three months."""
    release = risk_model.train_risk_model(
        read_valid(spark, data_dir), new_folder(spark, "risk")
    )
    return release.read("risks").drop("baseline_risk")


def _scoped_table_name(data_dir: str, table: str = sql_table.DEFAULT_TABLE) -> str:
    """Return a table name unique to the data directory, so a one-off run never replaces the shared table."""
    return f"{table}_{sha256(str(data_dir).encode()).hexdigest()[:12]}"


def _get_loaded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_table.loaded_table(
        spark, data_dir, new_folder(spark, "table"), _scoped_table_name(data_dir)
    )
