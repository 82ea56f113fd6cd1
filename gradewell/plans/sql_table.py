"""Jobs that load the catalog table for SQL users and run the report pack against it."""

import logging
import math
import threading
from collections.abc import Mapping, Sequence
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lit

from gradewell.cleaning.steps import clean_evaluations, derived_columns
from gradewell.errors import ConflictError, ReconciliationError
from gradewell.functions import dates
from gradewell.functions.measures import build_measure_aggs
from gradewell.operators.filters import valid_rows
from gradewell.operators.reshape import union_all
from gradewell.operators.skew import KeyPrefilter
from gradewell.reports.runner import STANDARD_REPORTS, run_sql, read_sql_file
from gradewell.reports.views import Views
from gradewell.schema import DERIVED_COLUMNS, STORED_COLUMNS
from gradewell.session import task_count
from gradewell.sources.tables import read_evaluations, read_raw, table_paths
from gradewell.storage import files
from gradewell.storage.releases import Release, current_release, publish
from gradewell.storage.scratch import stage

logger = logging.getLogger(__name__)

DEFAULT_TABLE = "evaluations"
HISTORY_TABLE = "evaluation_history"

# Low to high cardinality, so each column has long runs and Parquet statistics allow data skipping on any of them.
_SORT_ORDER = (
    "period",
    "data_valid",
    "status",
    "process",
    "team",
    "agent",
    "eval_date",
    "evaluation_id",
)
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#agent": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

# A task can sort this many rows in under 200 MB, which avoids spilling to disk.
ROWS_PER_RANGE = 500_000

_SOURCE_PROPERTY = "gradewell.source"
_FOLDER_PROPERTY = "gradewell.folder"
_SOURCE_DOCUMENT = "source_version.txt"

# Replacing a table takes several statements, which must not interleave with jobs running in other threads.
_catalog_lock = threading.Lock()


def load_table(
    spark: SparkSession, source: str, output: str, table: str = DEFAULT_TABLE
) -> Release:
    """Copy the clean table to `output`, optimised for selective reads, and register it in the catalog.

    The copy includes the eight derived columns and is partitioned by month on an added `period` column. It is
    registered only after `load_check` reconciles with the source, so a failed load leaves the old table in place.
    """
    return _load(
        read_evaluations(spark, source), _source_version(spark, source), output, table
    )


def load_history(
    spark: SparkSession, stored: str, raw: str, output: str, table: str = HISTORY_TABLE
) -> Release:
    """Load the full history table: the stored evaluations unchanged, plus cleaned raw evaluations with new ids.

    Null ids never match, so those rows are kept from both sources. Layout and checks are the same as in `load_table`.
    """
    evaluations = read_evaluations(spark, stored)
    raw_evaluations = read_raw(spark, raw)
    new_rows = _filter_new_rows(clean_evaluations(raw_evaluations), evaluations)
    version = _source_version(spark, stored) + _source_version(
        spark, raw, "evaluations_raw"
    )
    return _load(
        evaluations.unionByName(stage(new_rows.select(*STORED_COLUMNS))),
        version,
        output,
        table,
    )


def calendar_breakdown(loaded: DataFrame) -> DataFrame:
    """Aggregate row counts, passes, critical errors and average CSAT by calendar attributes and QA category."""
    return loaded.groupBy(
        "eval_year",
        "eval_month",
        "month_name",
        "eval_week",
        "day_of_week",
        "qa_category",
    ).agg(
        count("*").alias("n_evaluations"),
        count_if("data_valid").alias("valid_rows"),
        F.sum("pass_flag").alias("passes"),
        F.sum("critical_error_flag").alias("critical_errors"),
        *build_measure_aggs("avg_csat"),
    )


def _filter_new_rows(cleaned: DataFrame, stored: DataFrame) -> DataFrame:
    """Return cleaned rows whose id is not in `stored`. Join just the ids first to avoid shuffling new rows."""
    join_key = "evaluation_id"
    matched_ids = stage(
        cleaned.select(join_key).join(
            stored.select(join_key).hint("merge"), join_key, "left_semi"
        )
    )
    prefilter = KeyPrefilter(matched_ids)
    return prefilter.others(cleaned).unionByName(
        prefilter.candidates(cleaned).join(matched_ids, join_key, "left_anti")
    )


def _sort_for_write(df: DataFrame) -> DataFrame:
    """Range-partition and sort by `_SORT_ORDER`, with more partitions than the session's task count if needed."""
    n_partitions = math.ceil(df.count() / ROWS_PER_RANGE)
    partition_args = (
        [n_partitions] if n_partitions > task_count(df.sparkSession) else []
    )
    return df.repartitionByRange(*partition_args, *_SORT_ORDER).sortWithinPartitions(
        *_SORT_ORDER
    )


def _load(evaluations: DataFrame, version: str, output: str, table: str) -> Release:
    spark = evaluations.sparkSession
    with _catalog_lock:
        _require_replaceable(spark, table)

    with_period = evaluations.withColumn("period", dates.period("eval_date"))
    sorted_rows = _sort_for_write(with_period).select(
        *STORED_COLUMNS, *derived_columns(), "period"
    )
    with publish(spark, output) as draft:
        loaded = draft.write(
            "evaluations",
            sorted_rows,
            partition_by=["period"],
            options=_BLOOM_FILTER_OPTIONS,
        )
        load_stats = draft.write("load_check", load_check(loaded))
        n_loaded = load_stats.agg(F.sum("valid_rows")).first()[0] or 0
        n_expected = valid_rows(evaluations).count()
        if n_loaded != n_expected:
            raise ReconciliationError(
                f"{n_loaded} valid rows were loaded, but the source has {n_expected}"
            )
        draft.write_document(_SOURCE_DOCUMENT, version)
    with _catalog_lock:
        _register_table(draft, table, version)
    logger.info("loaded %s with %d valid rows", table, n_loaded)
    return draft


def load_check(loaded: DataFrame) -> DataFrame:
    """Return the total and valid row counts, distinct agent count and id range for each `period`."""
    return loaded.groupBy("period").agg(
        count("*").alias("loaded_rows"),
        count_if("data_valid").alias("valid_rows"),
        count_distinct("agent").alias("n_agents"),
        F.min("evaluation_id").alias("min_id"),
        F.max("evaluation_id").alias("max_id"),
    )


def loaded_table(
    spark: SparkSession, source: str, output: str, table: str = DEFAULT_TABLE
) -> DataFrame:
    """Return the named table, loading it first if it does not exist or its source has changed.

    The result is pinned to the table's current files, so it does not reflect reloads by other jobs.
    """
    version = _source_version(spark, source)
    with _catalog_lock:
        properties = _get_table_properties(spark, table)
        if properties.get(_SOURCE_PROPERTY) == version and files.exists(
            spark, properties[_FOLDER_PROPERTY]
        ):
            return spark.read.schema(spark.table(table).schema).parquet(
                properties[_FOLDER_PROPERTY]
            )
        # Without a metastore, the catalog entry is lost between sessions, but the last load's files can be reused.
        last_load = current_release(spark, output)
        if (
            _SOURCE_DOCUMENT in last_load.documents
            and last_load.read_document(_SOURCE_DOCUMENT) == version
        ):
            _register_table(last_load, table, version)
            return last_load.read("evaluations")
    return load_table(spark, source, output, table).read("evaluations")


def run_report_pack(
    evaluations: DataFrame, output: str, reports: Mapping[str, str] | None = None
) -> Release:
    """Run `reports`, a mapping of name to SQL, and publish each result. Defaults to the fifteen standard reports."""
    if reports is None:
        reports = {name: read_sql_file(name) for name in STANDARD_REPORTS}
    views = Views(evaluations, shared=True)
    with publish(evaluations.sparkSession, output) as draft:
        draft.write_all(
            {
                name: partial(run_sql, statement, views)
                for name, statement in reports.items()
            }
        )
    return draft


def count_report_rows(release: Release, names: Sequence[str]) -> DataFrame:
    """Return the row count of each published report, numbering the reports from 1."""
    return union_all(
        release.read(name).agg(
            lit(report_no).alias("report_no"),
            lit(name).alias("report_name"),
            count("*").alias("row_count"),
        )
        for report_no, name in enumerate(names, start=1)
    )


def _source_version(spark: SparkSession, source: str, name: str = "evaluations") -> str:
    """Return a fingerprint of the source files and the derived column names, for change detection."""
    signatures = [
        files.signature(spark, path)
        for path in table_paths(spark, source, name, with_deltas=True)
    ]
    return sha256("\n".join([*signatures, *DERIVED_COLUMNS]).encode()).hexdigest()


def _get_table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    if not spark.catalog.tableExists(table):
        return {}
    return dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:table)", {"table": table}).collect()
    )


def _require_replaceable(spark: SparkSession, table: str) -> None:
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ConflictError(
            f"{table} is a view or a managed table, which replacing would destroy; drop it first"
        )


def _register_table(release: Release, table: str, version: str) -> None:
    """Register `table` over the release's files. Only external tables are replaced, so no files are deleted."""
    spark = release.spark
    _require_replaceable(spark, table)
    (location,) = release.paths("evaluations")
    schema_ddl = release.read("evaluations").schema.toDDL()
    sql_params = {"table": table, "folder": location, "version": version}
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", sql_params)
    table_ddl = f"({schema_ddl}) USING parquet PARTITIONED BY (period)"
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:table) {table_ddl} LOCATION :folder", sql_params
    )
    spark.catalog.recoverPartitions(table)
    # Set the properties last: a table without them is only partially registered and is not treated as loaded.
    properties = f"'{_SOURCE_PROPERTY}' = :version, '{_FOLDER_PROPERTY}' = :folder"
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:table) SET TBLPROPERTIES ({properties})", sql_params
    )
