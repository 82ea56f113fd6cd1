"""Helpers for reading file streams and running streaming jobs."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gradewell.errors import MissingInputError
from gradewell.schema import TABLE_SCHEMAS
from gradewell.session import overridden, task_count
from gradewell.storage import files
from gradewell.storage.releases import Draft, publish
from gradewell.storage.scratch import freeing_staged

_BATCH_BYTES_PER_TASK = 256 * 2**20

# By default Spark ignores files more than a week older than the newest one seen, which could skip backfills.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}

# Streams that start concurrently must not inherit or restore each other's settings.
_query_start_lock = threading.Lock()


def read_file_stream(
    spark: SparkSession, path: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet folder or single file as a stream, using the table's declared schema.

    A backlog is processed in batches sized for the cluster, or limited to `max_files_per_batch` files. Files are
    read regardless of modification time, so the stream retains the path of every file it has seen.
    """
    if not files.exists(spark, path):
        raise MissingInputError(f"{path} does not exist")
    # The file source requires a directory unless the path is a glob pattern.
    parent, name = files.qualify_path(spark, path).rsplit("/", 1)
    if max_files_per_batch:
        rate_limit = {"maxFilesPerTrigger": max_files_per_batch}
    else:
        rate_limit = {"maxBytesPerTrigger": task_count(spark) * _BATCH_BYTES_PER_TASK}
    schema = TABLE_SCHEMAS[table]
    stream = (
        spark.readStream.schema(schema)
        .options(**rate_limit, **_MAX_FILE_AGE_OPTIONS)
        .parquet(f"{parent}/{{{name}}}")
    )
    return stream.select(*schema.names)


def start(
    stream: DataFrame,
    output: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    *,
    output_mode: str = "append",
    interval: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to a draft of the output folder's tables and publishes it.

    With an `interval` such as '5 minutes', the query runs until stopped. Otherwise it processes all
    available data and terminates. The checkpoint is stored in the output folder alongside the tables.
    `settings` apply only to this query, which clones the session when it starts.
    """
    spark = stream.sparkSession

    def publish_batch(batch: DataFrame, _batch_id: int) -> None:
        with freeing_staged(spark), publish(spark, output, amend=True) as draft:
            apply_batch(draft, batch)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(publish_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _query_start_lock, overridden(spark, settings or {}):
        return writer.option("checkpointLocation", f"{output}/_stream").start()
