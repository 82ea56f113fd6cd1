"""Jobs that export tables for spreadsheet, dashboard and plotting tools."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, initcap

from gradewell.analysis import charts
from gradewell.cleaning.steps import derived_columns
from gradewell.schema import CLEAN_CSV_HEADER, DERIVED_COLUMNS, STORED_COLUMNS
from gradewell.storage.releases import Release, publish

CSV_TABLE = "evaluations_csv"


def export_csv(evaluations: DataFrame, output: str) -> Release:
    """Publish the reporting table with its derived columns as CSV files, each with a header row.

    Quoting follows RFC 4180. Nulls are written as empty fields and empty strings are quoted, so the export is lossless.
    """
    formatted = evaluations.withColumn(
        "data_valid", initcap(col("data_valid").cast("string"))
    )
    csv_df = formatted.select(*STORED_COLUMNS, *derived_columns()).toDF(
        *CLEAN_CSV_HEADER
    )
    with publish(evaluations.sparkSession, output) as draft:
        draft.write(CSV_TABLE, csv_df, file_format="csv")
    return draft


def read_csv_export(release: Release) -> DataFrame:
    """Read the output of `export_csv`, restoring the clean table's column names and types."""
    csv_df = release.read(CSV_TABLE).toDF(*STORED_COLUMNS, *DERIVED_COLUMNS)
    return csv_df.withColumn("data_valid", col("data_valid").cast("boolean"))


def export_charts(valid: DataFrame, output: str) -> Release:
    """Publish the data for the two trend charts and two bar charts, naming each table after its chart."""
    kpis = charts.compute_chart_kpis(valid)
    with publish(valid.sparkSession, output) as draft:
        draft.write_all(
            {
                chart.name: partial(chart.rows, kpis[chart.label])
                for chart in charts.CHARTS
            }
        )
    return draft
