"""Lightweight metadata operations for local, HDFS and object store paths.

Data I/O goes through Spark's readers and writers. PySpark has no API for listing a directory or writing a
small text file, so these helpers use the Hadoop FileSystem client in the session's JVM.
"""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from gradewell.errors import ConflictError


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def list_files(spark: SparkSession, location: str) -> dict[str, int]:
    """List files recursively, including hidden ones, as a mapping of qualified path to size in bytes."""
    file_system, path = _resolve(spark, location)
    sizes = {}
    for status in file_system.listStatus(path):
        child = status.getPath().toString()
        sizes |= (
            list_files(spark, child)
            if status.isDirectory()
            else {child: status.getLen()}
        )
    return sizes


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory created by this run."""
    file_system, path = _resolve(spark, folder)
    file_system.delete(path, True)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    file_system, path = _resolve(spark, location)
    return file_system.getContentSummary(path).getLength()


def signature(spark: SparkSession, location: str) -> str:
    """Return a metadata fingerprint that changes when the file, or the set of files in the directory, is replaced."""
    file_system, path = _resolve(spark, location)
    status = file_system.getFileStatus(path)
    summary = file_system.getContentSummary(path)
    return f"{status.getPath()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raises `ConflictError` instead of overwriting an existing file."""
    file_system, path = _resolve(spark, location)
    _, temp_path = _resolve(spark, f"{location}.{uuid.uuid4().hex}.tmp")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise ConflictError(f"{location} was written by another run")
