"""Tests for reading CSV exports. All lines, including the malformed ones, are synthetic."""

import csv
import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewell.errors import MissingInputError
from gradewell.plans.intake import ingest_exports
from gradewell.quality.queries import csv_file_audit, csv_header_check
from gradewell.schema import EVALUATION_COLUMNS
from gradewell.sources import csv_exports
from gradewell.sources.tables import read_raw
from tests.awkward import HEADER
from tests.support import collect_as_dict, make_df

TEXT = st.none() | st.text(' ,"\\aé𝒜\t', max_size=6).filter(bool)
INTEGERS = st.none() | st.integers(-(2**63), 2**63 - 1)
FLOATS = st.none() | st.floats(allow_nan=False, allow_infinity=False)
RECORDS = st.tuples(
    INTEGERS, TEXT, TEXT, TEXT, TEXT, TEXT, FLOATS, INTEGERS, TEXT, FLOATS, FLOATS, TEXT
)


def make_export_lines_df(spark, lines):
    return make_df(spark, "export_lines", [{"line_text": line} for line in lines])


def parse_column_values(spark, column, fields):
    prefix = "," * EVALUATION_COLUMNS.index(column)
    records = csv_exports.parse_records(
        make_export_lines_df(spark, [f"{prefix}{field}," for field in fields])
    )
    return dict(
        zip(
            fields,
            (row[column] for row in records.sort("line_id").collect()),
            strict=True,
        )
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(RECORDS, min_size=15, max_size=30))
def test_csv_writer_output_round_trips(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    parsed_df = csv_exports.parse_records(
        make_export_lines_df(spark, buffer.getvalue().split("\n"))
    )
    assert parsed_df.sort("line_id").select(*EVALUATION_COLUMNS).collect() == records


def test_unparseable_numbers_become_null(spark):
    integers = {" +12 ": 12, '"-3"': -3} | dict.fromkeys(
        ["3.0", "two", "9223372036854775808", "\t3", "٣", "NA"]
    )
    floats = {" .5 ": 0.5, "1.": 1.0, "-1E2": -100.0}
    floats |= dict.fromkeys(["91%", "1e999", "Infinity", "1d", '"4,5"', "."])
    assert parse_column_values(spark, "errors", integers) == integers
    assert parse_column_values(spark, "evaluation_score", floats) == floats


def test_only_exact_null_markers_become_null(spark):
    expected = {
        "N/A": None,
        '"None"': None,
        '""': None,
        " NA": " NA",
        "none": "none",
        "Nan": "Nan",
    }
    assert parse_column_values(spark, "agent", expected) == expected


def test_malformed_lines_are_rejected_with_reason(spark):
    reasons = {
        '1,"open': "broken_quoting",
        '1,in"side': "broken_quoting",
        '1,"closed" late': "broken_quoting",
        "," * 12: "too_many_fields",
    }
    lines = make_export_lines_df(
        spark, [*reasons, "," * 11, '"' + "," * 20 + '"', HEADER + ',"', ""]
    )
    assert (
        collect_as_dict(csv_exports.rejected_lines(lines), "line_text", "reason")
        == reasons
    )


@pytest.mark.usefixtures("as_if_large")
def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    contents = {
        "a+b ü%.csv": [f"{n},first\r" for n in range(500)],
        "later/c.csv.gz": ["", "1,second"],
    }
    (tmp_path / "later").mkdir()
    for name, lines in contents.items():
        data = "\n".join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    (tmp_path / "readme.txt").write_text("not an export")

    expected = [
        (name, line_no, text)
        for name, lines in contents.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    lines_df = csv_exports.read_export_lines(spark, tmp_path)
    assert sorted(lines_df.collect()) == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]


def test_ingest_publishes_raw_and_quarantine_tables(spark, tmp_path, output):
    export_path = tmp_path / "march.csv"
    export_path.write_text(
        f'\N{BYTE ORDER MARK}{HEADER}\n7,2026-03-05,"Vell, Ada"\n8,"open\n',
        encoding="utf-8",
    )
    release = ingest_exports(spark, str(export_path), output)

    assert collect_as_dict(read_raw(spark, output), "evaluation_id", "agent") == {
        7: "Vell, Ada"
    }
    assert release.read("rejected_lines").collect() == [
        (3, "march.csv", 3, "broken_quoting", '8,"open')
    ]


def test_every_input_file_is_read_or_reported_as_skipped(spark, tmp_path, output):
    (tmp_path / "_drafts").mkdir()
    contents = {
        "a.csv": "1",
        "b.Csv": "2",
        "_c.csv": "3",
        "_drafts/d.csv": "4",
        "empty.csv": "",
        "notes.txt": "5",
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text)

    audit = {
        row.file_name: (row.n_lines, row.has_header)
        for row in csv_file_audit(spark, str(tmp_path)).collect()
    }
    reasons = {
        "_c.csv": "hidden_name",
        "_drafts/d.csv": "hidden_name",
        "empty.csv": "empty_file",
    }
    assert audit == {"a.csv": (1, False), "b.Csv": (1, False)} | dict.fromkeys(
        reasons, (0, False)
    )
    for _ in range(2):
        release = ingest_exports(spark, str(tmp_path), output)
    assert sorted(row.evaluation_id for row in read_raw(spark, output).collect()) == [
        1,
        2,
    ]
    assert collect_as_dict(
        release.read("unread_files"), "file_name", "reason"
    ) == reasons | {"notes.txt": "not_csv"}


def test_later_ingest_gets_higher_sequence_numbers_and_new_batch_id(spark, tmp_path):
    (tmp_path / "export.csv").write_text("1\n2\n")
    releases = [
        ingest_exports(spark, str(tmp_path / "export.csv"), str(tmp_path / name))
        for name in ("may", "june")
    ]
    first, second = (release.read("evaluations_raw").toPandas() for release in releases)
    assert first.ingest_seq.max() < second.ingest_seq.min()
    assert set(first.batch_id).isdisjoint(second.batch_id)


def test_header_mismatches_are_reported_with_affected_line_counts(spark, tmp_path):
    lines = [
        "1",
        "",
        HEADER,
        "2",
        "3",
        HEADER.replace("Agent,Team", "Team,Agent"),
        HEADER[:-6] + "Verdict,Team",
        "4",
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    assert sorted(
        row[2:] for row in csv_header_check(spark, str(tmp_path)).collect()
    ) == [
        (1, "missing", None, None, None, 1),
        (3, "ok", "", "", 0, 2),
        (6, "reordered", "", "Agent,Team", 0, 0),
        (7, "different", "Status", "", 2, 1),
    ]


@pytest.mark.parametrize("location", ["absent", "."])
def test_missing_or_empty_directory_raises(spark, tmp_path, location):
    with pytest.raises(MissingInputError):
        csv_exports.read_export_lines(spark, tmp_path / location)
