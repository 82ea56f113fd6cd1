"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss.

<shared folder>/scratch/<application>/   staged tables, no longer needed once the application has ended
<shared folder>/outputs/                 outputs published by one-off runs
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gradewell.errors import ConfigurationError
from gradewell.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staged_paths: ContextVar[list[str]] = ContextVar("staged_in_block")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="gradewell-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for a one-off run."""
    return f"{shared_folder(spark)}/outputs/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` for reuse. Intended for aggregates and other narrow rows."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet. Intended for wide rows where downstream steps benefit from column pruning."""
    spark = df.sparkSession
    folder = f"{shared_folder(spark)}/scratch/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    _staged_paths.get([]).append(folder)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def freeing_staged(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that `stage` created in the block. DataFrames that read them become unusable."""
    folders = []
    token = _staged_paths.set(folders)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for folder in folders:
            files.remove(spark, folder)
