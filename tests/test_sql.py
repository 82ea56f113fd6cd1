"""Test the catalog table, the report pack and ad hoc SQL."""

import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException

from gradewell.errors import ConflictError, MissingInputError, ReconciliationError
from gradewell.plans import queries, sql_table
from gradewell.reports.runner import run_sql
from gradewell.reports.views import VIEWS
from gradewell.session import task_count
from gradewell.storage.releases import current_release
from tests.support import make_df, write_tables


@pytest.fixture
def table():
    return f"evaluations_{uuid.uuid4().hex}"


def test_month_is_read_from_its_own_partition(spark, awkward_dir, output, table):
    sql_table.load_table(spark, awkward_dir, output, table)
    january_rows = (
        spark.table(table)
        .filter("period = '2025-01'")
        .select("eval_date", "_metadata.file_path")
        .collect()
    )
    assert {
        (eval_date.month, path.split("/")[-2]) for eval_date, path in january_rows
    } == {(1, "period=2025-01")}


def test_files_are_sorted_for_data_skipping(spark, sample_dir, output, table):
    sql_table.load_table(spark, sample_dir, output, table)
    paths = list(Path(output).glob("*/evaluations/*/*.parquet"))
    assert paths
    for path in paths:
        sort_keys = pq.ParquetFile(path).read(
            ["data_valid", "status", "process", "team", "agent"]
        )
        assert sort_keys == sort_keys.sort_by(
            [(column, "ascending") for column in sort_keys.column_names]
        )


def test_table_is_loaded_only_when_missing_or_stale(spark, tmp_path, output, table):
    source_dir = write_tables(tmp_path / "clean", evaluations=[{}])
    sql_table.loaded_table(spark, source_dir, output, table)
    snapshot_df = sql_table.loaded_table(spark, source_dir, output, table)
    spark.sql(f"DROP TABLE {table}")
    sql_table.loaded_table(spark, source_dir, output, table)
    assert current_release(spark, output).number == spark.table(table).count() == 1

    write_tables(source_dir, evaluations=[{}, {"eval_date": date(2025, 4, 1)}])
    assert (
        sql_table.loaded_table(spark, source_dir, output, table).count()
        == spark.table(table).count()
        == 2
    )
    assert snapshot_df.count() == 1


def test_failed_reconciliation_preserves_existing_table(
    spark, tmp_path, output, table, monkeypatch
):
    sql_table.load_table(
        spark, write_tables(tmp_path / "old", evaluations=[{}]), output, table
    )
    original_check = sql_table.load_check
    monkeypatch.setattr(
        sql_table,
        "load_check",
        lambda df: original_check(df.filter("evaluation_id > 1")),
    )
    with pytest.raises(ReconciliationError):
        sql_table.load_table(
            spark, write_tables(tmp_path / "new", evaluations=[{}] * 3), output, table
        )
    assert spark.table(table).count() == 1


def test_load_requires_source_and_does_not_overwrite_managed_table(
    spark, awkward_dir, tmp_path, output, table
):
    with pytest.raises(MissingInputError):
        sql_table.load_table(spark, str(tmp_path), output, table)
    sql_table.load_table(spark, awkward_dir, output, f"{table}_other")
    spark.range(2).write.saveAsTable(table)
    for load in (sql_table.load_table, sql_table.loaded_table):
        with pytest.raises(ConflictError):
            load(spark, awkward_dir, output, table)
    assert spark.table(table).count() == 2


def test_report_pack_accepts_custom_reports_and_writes_empty_results(spark, output):
    reports = {
        "teams": "SELECT team FROM evaluations;",
        "none": "SELECT agent FROM evaluations WHERE false",
    }
    release = sql_table.run_report_pack(
        make_df(spark, "evaluations", [{}]), output, reports
    )
    assert sorted(sql_table.count_report_rows(release, list(reports)).collect()) == [
        (1, "teams", 1),
        (2, "none", 0),
    ]
    assert release.read("none").columns == ["agent"]


def test_run_sql_preserves_string_literals_and_row_order(spark):
    statement = """
        WITH good AS (SELECT * FROM Evaluations WHERE evaluation_score >= :score_target)
        SELECT evaluation_id, '{a}; 12:30?' AS note FROM good ORDER BY evaluation_id DESC; -- that's all
    """
    evaluations_df = make_df(spark, "evaluations", [{}, {"evaluation_score": 80.0}, {}])
    assert run_sql(statement, evaluations_df).collect() == [
        (3, "{a}; 12:30?"),
        (1, "{a}; 12:30?"),
    ]


def test_adhoc_sql_exposes_derived_columns(spark, tmp_path):
    rows = [{}, {"status": "Fail"}, {"evaluation_score": 95.0}]
    statement = "SELECT qa_category, day_of_week, sum(pass_flag) FROM evaluations GROUP BY 1, 2 ORDER BY 1"
    result_df = queries.adhoc_sql(
        spark, write_tables(tmp_path, evaluations=rows), statement
    )
    assert result_df.collect() == [
        ("Excellent", "Wednesday", 1),
        ("Good", "Wednesday", 1),
    ]


def test_load_history_keeps_existing_ids_and_appends_unmatched_rows(
    spark, tmp_path, output, table
):
    existing = [{"agent": "as stored"}, {"evaluation_id": None}]
    source_dir = write_tables(
        tmp_path,
        evaluations=existing,
        evaluations_raw=[{}, {"agent": "bo"}, {"evaluation_id": None}],
    )
    sql_table.load_history(spark, source_dir, source_dir, output, table)
    assert spark.sql(
        f"SELECT eval_year, evaluation_id, agent FROM {table} ORDER BY 1, 2"
    ).collect() == [
        (2025, None, "Ada Vell"),
        (2025, 1, "as stored"),
        (2026, None, "Ada Vell"),
        (2026, 2, "Bo"),
    ]


def test_range_partition_count_scales_with_table_size(
    spark, tmp_path, output, table, monkeypatch
):
    monkeypatch.setattr(sql_table, "ROWS_PER_RANGE", 10)
    n_ranges = 2 * task_count(spark)
    sql_table.load_table(
        spark, write_tables(tmp_path, evaluations=[{}] * 10 * n_ranges), output, table
    )
    assert (len(spark.table(table).inputFiles()), spark.table(table).count()) == (
        n_ranges,
        10 * n_ranges,
    )


def test_view_is_built_only_when_referenced_as_table(spark, monkeypatch):
    for name in ("eligible_agents", "agent_months"):
        monkeypatch.setitem(
            VIEWS, name, lambda _views: pytest.fail("a view was built in vain")
        )
    statement = """
        WITH agent_months AS (SELECT * FROM evaluations WHERE team IN (SELECT team FROM `Team_Standings`))
        SELECT 1 AS one, count(*) AS eligible_agents FROM agent_months ORDER BY one, eligible_agents
    """
    assert run_sql(statement, make_df(spark, "evaluations", [{}, {}])).collect() == [
        (1, 2)
    ]


def test_run_sql_rejects_non_query_statements(spark):
    with pytest.raises(ParseException):
        run_sql("DROP TABLE evaluations", make_df(spark, "evaluations", [{}]))
