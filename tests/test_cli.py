"""Tests for the CLI, including jobs chained through their output directories."""

import shlex
from pathlib import Path

import pytest

from gradewell.catalog import QUERIES
from gradewell.cli import main
from tests.awkward import HEADER

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    def run_command(command):
        assert main(shlex.split(command)) == 0
        return capsys.readouterr().out

    return run_command


def test_csv_to_exported_report_end_to_end(run, tmp_path):
    # Synthetic export data.
    records = [
        f"{n},2026-03-05,ada vell,NORTH,Sam Orr,Billing,{80 + n},0,No,4.5,6,Pass"
        for n in (1, 2)
    ]
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *records]))

    assert "rejected_lines" in run(
        f"ingest --input {tmp_path}/export.csv --output {tmp_path}/raw"
    )
    run(f"gate --input {tmp_path}/raw --output {tmp_path}/gated")
    run(f"clean --input {tmp_path}/gated --output {tmp_path}/clean")
    assert "Ada Vell" in run(
        f"show evaluations --input {tmp_path}/clean --order-by evaluation_id:desc"
    )

    run(
        f"query team_performance --input {tmp_path}/clean --output {tmp_path}/teams --format csv"
    )
    (report,) = Path(tmp_path / "teams").rglob("*.csv")
    assert report.read_text().splitlines()[1].startswith("North,2,81.5,100.0")

    table_args = f"--input {tmp_path}/clean --table-folder {tmp_path}/table --table from_the_command_line"
    assert "163.0" in run(
        f"sql 'SELECT sum(evaluation_score) FROM evaluations' {table_args}"
    )
    (tmp_path / "own.sql").write_text("SELECT agent FROM evaluations")
    assert "own" in run(
        f"reports {table_args} --output {tmp_path}/reports --sql {tmp_path}/own.sql"
    )


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_missing_input_prints_error_and_exits_with_status_1(tmp_path, capsys):
    assert (
        main(["clean", "--input", str(tmp_path), "--output", str(tmp_path / "clean")])
        == 1
    )
    assert "evaluations_raw was not found" in capsys.readouterr().err
