"""Tests for analysis edge cases, approximate results and sampling."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from gradewell.analysis import (
    agents,
    calibration,
    charts,
    coaching,
    correlation,
    kpis,
    resolution,
    teams,
    trends,
)
from gradewell.operators.filters import filter_non_null
from gradewell.reports.runner import run_report
from gradewell.sources.tables import read_valid
from tests.support import collect_as_dict, make_df

MONDAY = date(2024, 12, 16)


def test_mean_just_below_target_passes_only_when_rounded(spark):
    evaluations = make_df(spark, "evaluations", [{"evaluation_score": 84.996}])
    assert teams.team_performance(evaluations).first().qa_on_target
    assert (
        collect_as_dict(kpis.build_scorecard(evaluations), "kpi", "kpi_status")[
            "Average QA Score"
        ]
        == "On Target"
    )
    assert (
        collect_as_dict(kpis.build_workbook_kpis(evaluations), "kpi", "kpi_status")[
            "Average QA Score"
        ]
        == "Below"
    )
    team = run_report("team_dashboard", evaluations).first()
    assert (team.qa_status, team.performance_level) == (
        "On Target",
        "Needs Improvement",
    )


def test_low_score_streak_spans_year_boundary_and_ends_at_missing_week(spark):
    rows = [
        {"eval_date": MONDAY + timedelta(weeks=week), "evaluation_score": 80.0}
        for week in (0, 1, 2, 3, 5, 6)
    ]
    (alert,) = teams.find_calibration_alerts(
        make_df(spark, "evaluations", rows)
    ).collect()
    assert (alert.first_week, alert.last_week, alert.n_weeks, alert.ongoing) == (
        MONDAY,
        date(2025, 1, 6),
        4,
        False,
    )


@pytest.mark.parametrize(
    ("baseline", "score", "is_problem"),
    [
        ([89, 89, 89, 90, 91, 91, 91], 86.75, True),
        ([89, 89, 89, 90, 91, 91, 91], 87.0, False),
        ([89, 89, 89, 91, 91, 91], 10.0, False),
        ([90.1] * 7, 10.0, False),
    ],
)
def test_anomaly_must_exceed_three_sigma_of_non_constant_full_week_baseline(
    spark, baseline, score, is_problem
):
    scores = [*baseline, score]
    rows = [
        {"eval_date": MONDAY + timedelta(day), "evaluation_score": value}
        for day, value in enumerate(scores)
    ]
    assert (
        trends.detect_anomalous_days(make_df(spark, "evaluations", rows)).count()
        == is_problem
    )


def test_agent_is_never_their_own_mentor(spark):
    groups = [
        {"agent": "Ada", "supervisor": "First", "evaluation_score": 70.0},
        {"agent": "Ada", "supervisor": "Second", "evaluation_score": 99.0},
        {"agent": "Ada", "supervisor": "Third", "evaluation_score": 98.0},
        {"agent": "Bo", "evaluation_score": 85.0},
        {"agent": "Cy", "evaluation_score": 80.0},
        {"agent": "Di", "team": "South", "evaluation_score": 80.0},
    ]
    priorities = coaching.rank_coaching_priorities(
        make_df(spark, "evaluations", groups * 30)
    ).sort("priority")
    assert priorities.select("agent", "mentor").collect() == [
        ("Ada", "Bo"),
        ("Cy", "Ada"),
        ("Di", None),
    ]


def test_supervisor_passing_all_borderline_evaluations_is_lenient(spark):
    statuses = {
        "Soft": ["Pass", "Pass"],
        "Even": ["Pass", "Fail"],
        "Hard": ["Fail", "Fail"],
    }
    rows = [
        {"supervisor": name, "status": s, "evaluation_score": 78.0}
        for name in statuses
        for s in statuses[name]
    ]
    result = calibration.compute_verdict_consistency(
        make_df(spark, "evaluations", [*rows * 10, {"supervisor": "Untested"}])
    )
    expected = {
        "Soft": "lenient",
        "Even": "consistent",
        "Hard": "strict",
        "Untested": "consistent",
    }
    assert collect_as_dict(result, "supervisor", "leaning") == expected


def test_process_mix_shift_is_not_attributed_to_performance(spark):
    easy = {"process": "Easy", "evaluation_score": 90.0}
    hard = {"process": "Hard", "evaluation_score": 70.0}
    months = {1: [easy, easy, easy, hard], 2: [easy, hard, hard, hard]}
    rows = [
        row | {"eval_date": date(2025, month, 1)}
        for month, month_rows in months.items()
        for row in month_rows
    ]
    february = (
        trends.decompose_score_change(make_df(spark, "evaluations", rows))
        .filter("period = '2025-02'")
        .first()
    )
    assert (
        february.score_change,
        february.mix_effect,
        february.performance_effect,
    ) == (-10, -10, 0)


def test_standing_depends_on_variance_for_equal_means(spark):
    scores = {"Steady": (83.0, 85.0), "Erratic": (68.0, 100.0), "Good": (89.0, 91.0)}
    rows = [
        {"agent": agent, "evaluation_score": score}
        for agent in scores
        for score in scores[agent]
    ] * 15
    standings = collect_as_dict(
        agents.compute_score_confidence_intervals(make_df(spark, "evaluations", rows)),
        "agent",
        "standing",
    )
    assert standings == {"Steady": "below", "Erratic": "unclear", "Good": "meets"}


def test_constant_and_uncorrelated_variables_have_no_correlation_direction(spark):
    points = [(80.1, 3.3), (80.2, 4.7), (80.3, 3.3)] * 7
    rows = [
        {"evaluation_score": x, "customer_satisfaction": y, "resolution_time_min": 0.1}
        for x, y in points
    ]
    interpretations = collect_as_dict(
        correlation.summarize_correlations(make_df(spark, "evaluations", rows)),
        "relationship",
        "interpretation",
    )
    assert (
        interpretations["QA Score vs CSAT"]
        == "Negligible none correlation (r = 0.0000)"
    )
    assert (
        interpretations["QA Score vs Resolution Time"]
        == "Negligible none correlation (r = nan)"
    )


@pytest.mark.parametrize("tiles", [4, 10])
def test_ntile_from_rank_matches_spark_ntile_for_small_tables(spark, tiles):
    ranks = spark.range(1, 45).select(
        col("id").alias("n"), explode(sequence(lit(1), "id")).alias("rank")
    )
    ntile = F.ntile(tiles).over(Window.partitionBy("n").orderBy("rank"))
    matches = ranks.select(
        resolution.ntile_from_rank(col("rank"), col("n"), tiles) == ntile
    )
    assert matches.distinct().collect() == [(True,)]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approximate_percentiles_are_within_rank_error_bound(spark, request, folder):
    valid_df = read_valid(spark, request.getfixturevalue(folder))
    times_by_group = defaultdict(list)
    for row in (
        filter_non_null(valid_df, "resolution_time_min")
        .sort("resolution_time_min")
        .collect()
    ):
        for group_key in [("all", "all"), ("process", row.process), ("team", row.team)]:
            times_by_group[group_key].append(row.resolution_time_min)

    estimates = resolution.estimate_percentiles(valid_df).collect()
    assert len(estimates) == len(times_by_group) * len(resolution.PERCENTILES)
    for *group_key, percentile, n_rows, minutes in estimates:
        times = times_by_group[tuple(group_key)]
        assert n_rows == len(times) and minutes in times
        assert bisect_left(times, minutes) <= (percentile / 100 + 0.001) * n_rows + 1
        assert bisect_right(times, minutes) >= (percentile / 100 - 0.001) * n_rows - 1


def test_scatter_sample_is_deterministic_and_representative(spark, sample_dir):
    valid_df = read_valid(spark, sample_dir)
    population = {row.evaluation_id: row for row in valid_df.collect()}
    sample = charts.sample_for_scatter_plot(valid_df).collect()

    assert sample == charts.sample_for_scatter_plot(valid_df.repartition(5)).collect()
    assert len({row.evaluation_id for row in sample}) == charts.SAMPLE_SIZE
    for column in ("evaluation_score", "customer_satisfaction"):
        assert all(
            row[column] == population[row.evaluation_id][column] for row in sample
        )
        values, sample_values = (
            [row[column] for row in rows] for rows in (population.values(), sample)
        )
        assert abs(np.mean(sample_values) - np.mean(values)) < 5 * np.std(
            values
        ) / np.sqrt(len(sample_values))
    sample_month_counts = Counter(
        population[row.evaluation_id].eval_date.replace(day=1) for row in sample
    )
    for month, count in Counter(
        row.eval_date.replace(day=1) for row in population.values()
    ).items():
        assert sample_month_counts[month] / len(sample) == pytest.approx(
            count / len(population), abs=0.025
        )


def test_small_table_sample_includes_all_rows_with_non_null_id(spark):
    evaluations = make_df(
        spark, "evaluations", [{}, {"evaluation_score": None}, {"evaluation_id": None}]
    )
    assert collect_as_dict(
        charts.sample_for_scatter_plot(evaluations), "evaluation_id", "evaluation_score"
    ) == {1: 90.0, 2: None}
