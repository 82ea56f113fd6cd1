"""One-off runs of the streaming jobs over a data folder.

Each query streams the input table's available files into a new folder under `spark.checkpoint.dir` and returns
the published table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gradewell.errors import MissingInputError
from gradewell.operators.reshape import union_all
from gradewell.sources.tables import table_paths
from gradewell.storage.releases import Release, current_release
from gradewell.storage.scratch import new_folder
from gradewell.streaming.daily import start_daily_kpis
from gradewell.streaming.ingest import start_validated_ingest
from gradewell.streaming.monitor import start_quality_monitor
from gradewell.streaming.runner import read_file_stream
from gradewell.streaming.watchlist import start_agent_watchlist


def stream_validated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and return one validated record per id."""
    return _process_available_data(
        spark, data_dir, "evaluations_raw", start_validated_ingest
    ).read("validated_records")


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily KPIs from raw evaluations that include late and duplicate rows."""
    return _process_available_data(
        spark, data_dir, "evaluations_raw", start_daily_kpis
    ).read("daily_kpis")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics on missing cells, invalid values and late records in the incoming feed."""
    return _process_available_data(
        spark, data_dir, "evaluations_raw", start_quality_monitor
    ).read("hourly_quality")


def stream_agent_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's current metrics and watchlist status."""
    return _process_available_data(
        spark, data_dir, "evaluations", start_agent_watchlist
    ).read("agent_standings")


def _process_available_data(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable[[DataFrame, str], StreamingQuery],
) -> Release:
    paths = table_paths(spark, data_dir, table)
    if not paths:
        raise MissingInputError(
            f"the table {table} at {data_dir} has no files to stream"
        )
    output = new_folder(spark, "stream")
    start(
        union_all(read_file_stream(spark, path, table) for path in paths), output
    ).awaitTermination()
    return current_release(spark, output)
