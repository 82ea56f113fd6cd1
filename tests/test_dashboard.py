"""Tests for the measure layer, dashboard refresh and star schema."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from gradewell.dashboard import calendar, measures, queries, slicers, slicing, star
from gradewell.errors import ReconciliationError, SchemaError
from gradewell.plans import dashboard_model
from gradewell.schema import NAME_COLUMNS
from gradewell.sources.tables import read_evaluations
from gradewell.storage.releases import current_release
from tests.support import assert_same_rows, collect_as_dict, query_duckdb, make_df


def test_measures_support_custom_grouping_and_filter(spark, awkward_dir):
    measure_names = ["agents_evaluated", "qa_vs_target", "max_resolution_time"]
    result = measures.compute_measures(
        read_evaluations(spark, awkward_dir),
        measure_names,
        by=["supervisor"],
        where="errors > 0",
    )
    reference_sql = """
        SELECT supervisor, count(DISTINCT agent) AS agents_evaluated, avg(evaluation_score) - 85 AS qa_vs_target,
               max(resolution_time_min) AS max_resolution_time
        FROM evaluations WHERE errors > 0 GROUP BY supervisor
    """
    assert_same_rows(result.toArrow(), query_duckdb(awkward_dir, reference_sql))


def test_measures_overall_and_by_agent(spark):
    evaluations = make_df(
        spark, "evaluations", [{"agent": "Ada"}, {"agent": "Ada"}, {"agent": "Bo"}]
    )
    measure_names = ["n_evaluations", "agents_evaluated"]
    assert measures.compute_measures(evaluations, measure_names).collect() == [(3, 2)]
    assert (
        measures.compute_measures(evaluations, measure_names, where="false").collect()
        == []
    )
    assert sorted(
        measures.compute_measures(evaluations, measure_names, by=["agent"]).collect()
    ) == [("Ada", 2, 1), ("Bo", 1, 1)]


def test_filter_can_reference_period_and_qa_category(spark):
    rows = [
        {},
        {"evaluation_score": 95.0},
        {"evaluation_score": 99.0, "eval_date": date(2025, 4, 1)},
    ]
    predicate = "period = '2025-03' AND qa_category = 'Excellent'"
    result = measures.compute_measures(
        make_df(spark, "evaluations", rows),
        ["avg_qa_score"],
        by=["period"],
        where=predicate,
    )
    assert result.collect() == [("2025-03", 95.0)]


def test_slicer_chart_colors_change_at_target_thresholds(spark):
    rows = [{"evaluation_score": 85.0}] * 49 + [
        {"evaluation_score": 85.0, "critical_error": "Yes"}
    ]
    rows += [
        {
            "team": "South",
            "process": "Sales",
            "evaluation_score": 84.75,
            "eval_date": None,
        },
        {"team": "West"},
    ]
    slicers_df = make_df(
        spark,
        "dashboard_slicers",
        [{"teams": ["North", "South"]}, {"supervisor": "Nobody"}],
    )
    assert sorted(
        row[1:]
        for row in slicers.build_charts_by_slicer(
            make_df(spark, "evaluations", rows), slicers_df
        ).collect()
    ) == [
        ("csat_trend", "2025-03", 50, 4.0, 4.2, "#f39c12"),
        ("errors_by_process", "Billing", 50, 2.0, 2.0, "#e74c3c"),
        ("errors_by_process", "Sales", 1, 0.0, 2.0, "#2ecc71"),
        ("qa_by_process", "Billing", 50, 85.0, None, None),
        ("qa_by_process", "Sales", 1, 84.75, None, None),
        ("qa_by_team", "North", 50, 85.0, 85.0, "#f39c12"),
        ("qa_by_team", "South", 1, 84.75, 85.0, "#e74c3c"),
        ("qa_categories", "Below Target", 1, 1.0, None, "#e74c3c"),
        ("qa_categories", "Meets Target", 50, 50.0, None, "#f39c12"),
        ("qa_trend", "2025-03", 50, 85.0, 85.0, "#3498db"),
        ("resolution_trend", "2025-03", 50, 5.0, None, "#9b59b6"),
    ]


def test_evaluations_matching_same_slicer_filters_are_pre_aggregated(spark):
    rows = [
        {"team": f"Team {n % 10}", "eval_date": date(2025, 3, 1 + n // 10)}
        for n in range(300)
    ]
    slicers_df = make_df(
        spark,
        "dashboard_slicers",
        [{"teams": ["Team 1"], "date_from": date(2025, 3, 10)}, {}, {}],
    )
    slicer_settings = slicing.SlicerSettings(slicers_df)
    aggregated_df = slicer_settings.reduce(
        make_df(spark, "evaluations", rows), ["n_evaluations"]
    )
    assert sorted(row.n_evaluations for row in aggregated_df.collect()) == [
        9,
        21,
        81,
        189,
    ]
    assert slicer_settings.match(aggregated_df).count() == 1 + 4


def test_unknown_measure_raises(spark):
    with pytest.raises(ValueError, match="median_score"):
        measures.compute_measures(make_df(spark, "evaluations", [{}]), ["median_score"])


def test_approximate_distinct_agent_count_is_within_five_percent(spark):
    rows = [
        {"agent": f"Agent {n}", "eval_date": date(2025, month, 1)}
        for month in (1, 2)
        for n in range(month * 10_000, month * 10_000 + 20_000)
    ]
    rows += [
        {"agent": "", "process": "Rare", "eval_date": date(2025, 1, 1)},
        {"agent": "Undated", "eval_date": None},
    ]
    estimates = measures.estimate_agents_evaluated(
        make_df(spark, "evaluations", rows)
    ).collect()
    expected = {
        ("all", None, None): 30_001,
        ("period", "2025-01", None): 20_001,
        ("period", "2025-02", None): 20_000,
        ("process", None, "Billing"): 30_000,
        ("process", None, "Rare"): 1,
        ("period,process", "2025-01", "Billing"): 20_000,
        ("period,process", "2025-02", "Billing"): 20_000,
        ("period,process", "2025-01", "Rare"): 1,
    }
    assert {row[:3]: row.agents_estimate for row in estimates} == pytest.approx(
        expected, rel=0.05
    )
    assert max(row.n_evaluations for row in estimates) == 40_001


def test_calendar_weeks_start_on_january_first_and_mondays(spark):
    evaluations = make_df(
        spark,
        "evaluations",
        [{"eval_date": date(2024, 6, 1)}, {"eval_date": date(2025, 6, 1)}],
    )
    weeks = collect_as_dict(
        calendar.build_calendar_dimension(evaluations), "calendar_date", "week_number"
    )
    assert len(weeks) == 366 + 365
    assert [
        weeks[date(*day)] for day in [(2024, 12, 31), (2025, 1, 5), (2025, 1, 6)]
    ] == [53, 1, 2]


def test_refresh_rejects_schema_mismatch(spark, output):
    evaluations = (
        make_df(spark, "evaluations", [{}])
        .withColumn("eval_date", lit("2025-03-05"))
        .drop("errors")
    )
    with pytest.raises(
        SchemaError,
        match="eval_date should be date but is string; errors should be bigint",
    ):
        dashboard_model.refresh_dashboard(evaluations, output)
    assert current_release(spark, output).number == 0


@pytest.mark.parametrize("dimension_keys", ["(1)", "(1), (2), (2)"])
def test_fact_key_must_match_exactly_one_dimension_row(spark, dimension_keys):
    with pytest.raises(ReconciliationError):
        dashboard_model.check_referential_integrity(
            spark.sql("VALUES (1), (2)"), spark.sql(f"VALUES {dimension_keys}"), "teams"
        )


@pytest.mark.parametrize("n_hashes", [None, 64])
def test_joining_star_schema_reconstructs_input(
    spark, awkward_dir, output, monkeypatch, n_hashes
):
    if n_hashes:
        monkeypatch.setattr(
            star,
            "hash_key",
            lambda name, attempt: pmod(xxhash64(name, attempt), lit(n_hashes)),
        )
    evaluations = read_evaluations(spark, awkward_dir)
    release = dashboard_model.build_star_schema(evaluations, output)

    joined_df = release.read("fact_evaluations")
    for name in NAME_COLUMNS:
        joined_df = joined_df.join(release.read(f"dim_{name}"), f"{name}_key")
    assert_same_rows(
        joined_df.select(*evaluations.columns).toArrow(), evaluations.toArrow()
    )

    usage_sql = """
        SELECT dimension, member_name, count(*) AS fact_rows, min(eval_date) AS first_date, max(eval_date) AS last_date
        FROM evaluations UNPIVOT (member_name FOR dimension IN (agent, team, supervisor, process)) GROUP BY ALL
    """
    members = release.read("member_usage")
    assert_same_rows(
        members.drop("member_key").toArrow(), query_duckdb(awkward_dir, usage_sql)
    )
    key_columns = ["dimension", "member_name", "member_key"]
    recomputed_keys = star.assign_surrogate_keys(evaluations.repartition(3))
    assert_same_rows(
        recomputed_keys.select(key_columns).toArrow(),
        members.select(key_columns).toArrow(),
    )
