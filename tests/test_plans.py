"""Test physical plan properties that results on small datasets would not reveal."""

import re
from functools import cache
from itertools import pairwise

import pytest

from gradewell.catalog import QUERIES
from gradewell.session import overridden


@pytest.fixture(scope="module")
def plans_of(spark, sample_dir):
    """Yield a function that returns the physical plans of a query's checkpoints, writes and result."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().simpleString())
        return df

    @cache
    def explain(name):
        plans.clear()
        capture_plan(QUERIES[name](spark, sample_dir))
        return "\n".join(plans)

    with pytest.MonkeyPatch.context() as patch, overridden(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(capture_plan(df))
        )
        patch.setattr(
            df_class,
            "write",
            property(lambda df: original_write.fget(capture_plan(df))),
        )
        yield explain


@pytest.mark.parametrize("name", QUERIES)
def test_no_cross_joins_or_row_at_a_time_python_udfs(plans_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plans_of(name)
    )


@pytest.mark.parametrize(
    ("name", "facts", "most"),
    [
        ("correlation_matrix", "evaluations.parquet]", 1),
        ("approx_resolution_percentiles", "evaluations.parquet]", 1),
        ("chart_tables", "evaluations.parquet]", 1),
        ("sliced_dashboard_charts", "evaluations.parquet]", 1),
        ("sql_report_pack", "/evaluations]", 4),
        # Two rollups, four tables that need row-level evaluations, and a count that reads no columns.
        ("full_analysis_run", "/evaluations]", 7),
        # Two rollups and the correlations, each over rows with and without missing values, plus two median scans.
        ("export_summary_tables", "/scratch/", 8),
        ("executive_insights", "/scratch/", 8),
    ],
)
def test_fact_table_scan_count_is_bounded(plans_of, name, facts, most):
    plans_of("load_evaluations_table")
    assert 0 < plans_of(name).count(facts) <= most


@pytest.mark.parametrize("name", ["export_summary_tables", "executive_insights"])
def test_fact_table_is_staged_once(plans_of, name):
    assert len(set(re.findall(r"/scratch/[^\]]+", plans_of(name)))) == 1


@pytest.mark.parametrize(
    "name", ["data_quality_report", "quality_gated_publish", "cleaning_summary"]
)
def test_full_row_comparison_is_limited_to_duplicate_ids(plans_of, name):
    (pre_shuffle_plan,) = re.findall(
        r"hashpartitioning\(.*agent#.*status#.*(?s:(.*?))FileScan", plans_of(name)
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", pre_shuffle_plan)


@pytest.mark.parametrize(
    "name", ["measure_cube", "sliced_measures", "sliced_top_bottom_agents"]
)
def test_fact_table_is_aggregated_before_row_expansion(plans_of, name):
    nodes = re.findall("Aggregate|Expand|Generate|FileScan", plans_of(name))
    assert {parent for parent, node in pairwise(nodes) if node == "FileScan"} == {
        "Aggregate"
    }


def test_sql_report_pushes_down_filters_and_prunes_columns(plans_of):
    (scan,) = re.findall(
        "PushedFilters: .*", plans_of("critical_errors_by_team_process")
    )
    assert "EqualTo(data_valid,true)" in scan and "EqualTo(critical_error,Yes)" in scan
    assert "agent" not in scan and "eval_date" not in scan


@pytest.mark.parametrize(
    "name", ["team_performance", "dedup_keep_first", "csv_file_audit"]
)
def test_single_scan_and_shuffle_with_partial_aggregation(plans_of, name):
    plan = plans_of(name)
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_" in plan


def test_csv_audit_splits_each_line_once(plans_of):
    assert plans_of("csv_file_audit").count("split(") == 1
