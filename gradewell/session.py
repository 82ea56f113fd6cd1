"""SparkSession setup for the CLI, and helpers that work with any session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs with many tables exceed Spark's default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_MAX_CONCURRENT_STEPS = 8


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to `spark-submit` or `overrides`."""
    return (
        SparkSession.builder.appName("gradewell")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def task_count(spark: SparkSession) -> int:
    """Return the task count for a large stage: the greater of shuffle partitions and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, so that straggler tasks in one step do not leave the cluster idle.

    Returns the results in input order. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        # Each step gets its own copy of the caller's context variables, job group and other Spark local properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
