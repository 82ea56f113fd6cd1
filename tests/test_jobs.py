"""Tests for the outputs that batch jobs write in addition to their query results."""

import csv
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from gradewell.errors import MissingInputError
from gradewell.plans import exports, intake, summary
from gradewell.plans.full_run import run_full_analysis
from gradewell.plans.workbook import export_workbook
from gradewell.sources.tables import read_evaluations, read_valid
from gradewell.storage.releases import current_release
from tests.support import make_df


def test_full_run_publishes_all_outputs(spark, sample_dir, output):
    run_full_analysis(spark, sample_dir, output)
    release = current_release(spark, output)
    metrics = release.read("run_summary").first()
    row_counts = {name: release.read(name).count() for name in release.tables}

    assert row_counts.pop("unread_files") == 0
    assert all(row_counts.values())
    assert row_counts["quality_report"] == row_counts[summary.QUALITY_TABLE] == 28
    assert (
        row_counts["evaluations"]
        == metrics.clean_rows
        > metrics.valid_rows
        == read_valid(spark, output).count()
    )
    assert (
        row_counts["chart_score_trend"]
        == row_counts["chart_csat_trend"]
        == row_counts["Monthly Trend"]
        == metrics.n_months
    )
    assert row_counts["chart_score_by_team"] == metrics.n_teams
    assert row_counts["chart_critical_rate_by_process"] == metrics.n_processes
    assert row_counts["Agent Analysis"] == metrics.n_agent_groups
    assert (
        sum(
            row.n_evaluations
            for row in release.read("chart_error_distribution").collect()
        )
        == metrics.valid_rows
    )
    assert (
        f"Based on {metrics.valid_rows:,} valid evaluations"
        in release.read_document("executive_report.txt")
    )


def test_rerun_produces_same_metrics_when_output_is_in_input_directory(spark, tmp_path):
    # Synthetic export data.
    (tmp_path / "export.csv").write_text(
        "1,2026-03-05,Ada Vell,North,Sam Orr,Billing,91,0,No,4.5,6,Pass\n"
    )
    first, second = (
        run_full_analysis(spark, str(tmp_path), str(tmp_path)) for _ in range(2)
    )
    assert (second.number, second.read("evaluations_raw").count()) == (2, 1)
    assert second.read("run_summary").collect() == first.read("run_summary").collect()


def test_missing_input_fails_job_before_writing(spark, tmp_path, output):
    with pytest.raises(MissingInputError):
        run_full_analysis(spark, str(tmp_path / "absent"), output)
    with pytest.raises(MissingInputError):
        export_workbook(read_evaluations(spark, tmp_path), output)
    assert not Path(output).exists()


def test_quality_report_is_single_csv_with_run_timestamp(spark, output):
    release = intake.report_quality(
        make_df(spark, "evaluations_raw", [{}, {"agent": None}]), output
    )
    (path,) = release.read("quality_report").inputFiles()
    header, first_row, *rows = csv.reader(
        Path(urlparse(path).path).read_text(encoding="utf-8").splitlines()
    )

    assert header == ["metric", "metric_value", "category"]
    assert (first_row[0], first_row[2], len(rows)) == (
        "Report Generated At",
        "Info",
        27,
    )
    assert ["Missing — agent", "1", "Missing by Column"] in rows
    assert ["DATA QUALITY SCORE (%)", "50.00", "Overall"] in rows


def test_publish_clean_writes_row_counts_and_exposes_valid_rows(spark, output):
    raw_df = make_df(
        spark, "evaluations_raw", [{}, {}, {"errors": -1}, {"evaluation_id": 1}]
    )
    assert intake.publish_clean(raw_df, output).read("row_counts").collect() == [
        (2, 1, 3)
    ]
    assert sorted(row.evaluation_id for row in read_valid(spark, output).collect()) == [
        1,
        2,
    ]


def test_executive_report_shows_status_for_each_target(spark, output):
    rows = [
        {"team": "Süd", "eval_date": "2026-01-05", "evaluation_score": 96.0},
        {"team": "North", "eval_date": "2026-02-05", "evaluation_score": 88.0},
    ]
    release = summary.report_to_executives(
        make_df(spark, "evaluations_raw", rows), output
    )
    report = release.read_document("executive_report.txt")

    assert "Quality score: 92.00. MEETS the target of at least 85." in report
    assert "Pass rate: 100.00. MEETS" in report
    assert "Critical error rate: 0.00. MEETS the target of under 2." in report
    assert "Customer satisfaction: 4.00. MISSES the target of at least 4.2." in report
    assert "Best team: Süd (96.00, n = 1)." in report
    assert "declining: 96.00 in 2026-01, 88.00 in 2026-02 (-8.00)" in report
    assert release.read("executive_facts").first().main_risk == "csat"


def test_charts_compare_rounded_value_to_target(spark, output):
    march = [{"evaluation_score": 84.995, "customer_satisfaction": 4.195}] * 50
    april = {
        "eval_date": date(2025, 4, 1),
        "evaluation_score": 84.994,
        "customer_satisfaction": 4.194,
    }
    rows = [
        march[0] | {"critical_error": "Yes"},
        *march[1:],
        april | {"team": "South", "process": "Audit"},
    ]
    release = exports.export_charts(make_df(spark, "evaluations", rows), output)
    assert {
        name: [row[1:] for row in release.read(name).sort("sort_order").collect()]
        for name in release.tables
    } == {
        "qa_trend": [
            ("2025-03", 1, 85.0, 85.0, True, "blue"),
            ("2025-04", 2, 84.99, 85.0, False, "blue"),
        ],
        "csat_trend": [
            ("2025-03", 1, 4.2, 4.2, True, "yellow"),
            ("2025-04", 2, 4.19, 4.2, False, "yellow"),
        ],
        "qa_by_team": [
            ("South", 1, 84.99, 85.0, False, "red"),
            ("North", 2, 85.0, 85.0, True, "green"),
        ],
        "errors_by_process": [
            ("Billing", 1, 2.0, 2.0, False, "red"),
            ("Audit", 2, 0.0, 2.0, True, "green"),
        ],
    }


def test_csv_export_is_lossless_and_compatible_with_standard_reader(spark, output):
    names = [
        "",
        " a\t",
        "NA",
        '"',
        '""',
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "b\r",
        "\\",
        '\\"',
        "#𝒜é",
        "\0",
    ]
    names.append("x" * 9000)
    null_row = dict.fromkeys(["evaluation_id", "eval_date", "errors"]) | {
        "data_valid": False
    }
    rows = [
        *({"agent": name, "resolution_time_min": 0.1 + 0.2} for name in names),
        null_row,
    ]
    evaluations = make_df(spark, "evaluations", rows).coalesce(1)
    release = exports.export_csv(evaluations, output)
    assert (
        exports.read_csv_export(release).select(*evaluations.columns).collect()
        == evaluations.collect()
    )

    (path,) = Path(output).rglob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        *agent_rows, last_row = csv.DictReader(file, strict=True)
    assert [row["Agent"] for row in agent_rows] == names
    assert [
        agent_rows[0][column] for column in ("Date", "data_valid", "Week", "Pass_Flag")
    ] == ["2025-03-05", "True", "10", "1"]
    assert [
        last_row[column]
        for column in ("Evaluation_ID", "Date", "data_valid", "Month_Name")
    ] == ["", "", "False", ""]
