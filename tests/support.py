"""Helpers for building test tables and comparing results against DuckDB reference queries."""

import math
import random
import string
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from datetime import UTC, date, datetime
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from gradewell.functions import sizing
from gradewell.operators import medians, skew
from gradewell.schema import TABLE_SCHEMAS
from gradewell.session import overridden

# All people and teams in the tests are fictional.
_DEFAULT_EVALUATION = {
    "agent": "Ada Vell",
    "team": "North",
    "supervisor": "Sam Orr",
    "process": "Billing",
    "evaluation_score": 90.0,
    "errors": 0,
    "critical_error": "No",
    "customer_satisfaction": 4.0,
    "resolution_time_min": 5.0,
    "status": "Pass",
}
NOON = datetime(2026, 3, 5, 12, tzinfo=UTC)


def _make_default_row(table, row_number):
    evaluation = {
        **_DEFAULT_EVALUATION,
        "evaluation_id": row_number,
        "eval_date": date(2025, 3, 5),
        "data_valid": True,
    }
    ingest_metadata = {"ingest_seq": row_number, "batch_id": 1, "received_at": NOON}
    return {
        "evaluations": evaluation,
        "evaluations_raw": {**evaluation, **ingest_metadata, "eval_date": "2026-03-05"},
        "evaluation_updates": {
            **evaluation,
            "update_id": row_number,
            "changed_at": NOON,
        },
        "export_lines": {
            "line_id": row_number,
            "file_name": "export.csv",
            "line_no": row_number,
        },
        "dashboard_slicers": {"slicer_id": row_number},
    }[table]


def make_arrow_table(table, rows):
    """Build an Arrow input table, filling omitted columns with valid defaults and sequential IDs."""
    full_rows = [
        _make_default_row(table, row_number) | row
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(full_rows, to_arrow_schema(TABLE_SCHEMAS[table]))


def make_df(spark, table, rows):
    """Build a DataFrame from the output of `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(folder, **tables):
    """Write each table as `<name>.parquet` and return the folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), Path(folder) / f"{table}.parquet")
    return str(folder)


@contextmanager
def lowered_size_limits(spark):
    """Force the large-table code paths on small inputs: many range partitions, salted joins, no broadcasts."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)
        patch.setattr(skew, "MIN_PIECE_ROWS", 1)
        patch.setattr(medians, "MAX_DISTINCT_VALUES", 0)
        yield


def make_wide_rows(n_rows, width):
    """Generate rows with team names of `width` random letters to defeat shuffle compression."""
    rng = random.Random(0)
    return [
        {"team": "".join(rng.choices(string.ascii_lowercase, k=width)).title()}
        for _ in range(n_rows)
    ]


def measure_shuffle_bytes(spark, job):
    """Run a job locally and return its total shuffle file size, polling because Spark may delete files mid-job."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_shuffle_file_sizes():
        file_sizes = {}
        for path in (
            path
            for folder in local_dirs
            for path in Path(folder).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size
        return file_sizes

    existing, seen = get_shuffle_file_sizes(), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while not wait([future], timeout=0.05).done:
            seen |= get_shuffle_file_sizes()
    future.result()
    return sum(
        size
        for path, size in (seen | get_shuffle_file_sizes()).items()
        if path not in existing
    )


def query_duckdb(data_dir, statement):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_as_dict(df, key_col, value_col):
    """Collect a DataFrame into a dict mapping `key_col` to `value_col`."""
    return {row[key_col]: row[value_col] for row in df.collect()}


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    for got, want in zip_longest(_sort_rows(actual), _sort_rows(expected)):
        assert (
            got and want and all(map(_values_match, got, want))
        ), f"{actual.column_names}\n{got}\n{want}"


def _sort_rows(table):
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_indices = sorted(
        range(len(columns)), key=lambda index: pa.types.is_floating(columns[index].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in sort_indices],
    )


def _values_match(got, want):
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want and type(got) is type(want)
