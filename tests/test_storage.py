"""Test releases, keyed tables and the shared folder."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from gradewell.errors import ConfigurationError, ConflictError, MissingInputError
from gradewell.session import run_concurrently
from gradewell.storage import files, keyed, scratch
from gradewell.storage.keyed import IDS_PER_RANGE, KeyedTable
from gradewell.storage.releases import (
    DELTA_BUCKET,
    current_release,
    publish,
    superseded_folders,
)
from tests.support import make_df


def test_new_release_replaces_previous_without_affecting_readers(spark, output):
    with publish(spark, output) as first:
        old_df = first.write("numbers", spark.range(3))
        first.write("extra", spark.range(1))
    with publish(spark, output) as second:
        second.write("numbers", spark.range(5))
        second.write_document("note.txt", "naïve — ы")

    release = current_release(spark, output)
    assert (release.number, release.read("numbers").count(), old_df.count()) == (
        2,
        5,
        3,
    )
    assert release.read_document("note.txt") == "naïve — ы"
    with pytest.raises(MissingInputError):
        release.read("extra")


def test_failed_run_publishes_nothing(spark, output):
    with publish(spark, output) as draft:
        draft.write("numbers", spark.range(3))
    with pytest.raises(ZeroDivisionError), publish(spark, output) as draft:
        draft.write_all(
            {"numbers": lambda: spark.range(9), "broken": lambda: spark.range(1 // 0)}
        )
    assert current_release(spark, output).read("numbers").count() == 3


def test_concurrent_publish_raises_conflict_on_later_commit(spark, output):
    with pytest.raises(ConflictError), publish(spark, output) as slow_draft:
        slow_draft.write("numbers", spark.range(1))
        with publish(spark, output) as fast_draft:
            fast_draft.write("numbers", spark.range(2))
    assert current_release(spark, output).read("numbers").count() == 2


def test_only_unused_run_folders_are_superseded(spark, output):
    with publish(spark, output) as first:
        first.write("kept", spark.range(1))
    with publish(spark, output, amend=True) as second:
        second.write("replaced", spark.range(1))
    with publish(spark, output, amend=True) as third:
        third.write("replaced", spark.range(2))
    (Path(output) / "notes").mkdir()

    with publish(spark, output) as uncommitted:
        uncommitted.write("unfinished", spark.range(1))
        assert superseded_folders(spark, output) == [
            second.paths("replaced")[0].removesuffix("/replaced")
        ]


def test_csv_round_trip_preserves_strings(spark, output):
    names = [
        " padded\t",
        'with "quotes", commas',
        "two\nlines",
        "back\\slash",
        "",
        None,
    ]
    with publish(spark, output) as draft:
        df = make_df(spark, "evaluations_raw", [{"agent": name} for name in names])
        assert sorted(draft.write("rows", df, file_format="csv").collect()) == sorted(
            df.collect()
        )


def test_write_split_preserves_schema_of_empty_table(spark, output):
    with publish(spark, output) as draft:
        draft.write_split(
            spark.range(4).withColumn("table", lit("full")), "table", ["full", "empty"]
        )
    release = current_release(spark, output)
    assert (release.read("full").count(), release.read("empty").count()) == (4, 0)
    assert release.read("empty").columns == ["id"]


def make_versioned_df(spark, ids, version):
    return spark.createDataFrame(
        [(key, version) for key in ids], "id long, version int"
    )


def test_merging_one_change_into_large_table_writes_one_row(spark, output):
    table = KeyedTable("rows", "id")
    with publish(spark, output) as initial:
        table.append(initial, spark.range(200_000).withColumn("version", lit(1)))
    with publish(spark, output, amend=True) as merged:
        table.merge(
            merged,
            make_versioned_df(spark, [7], 2),
            wins_over=lambda existing: col("version") > existing["version"],
        )

    new_paths = set(merged.paths("rows")) - set(initial.paths("rows"))
    assert spark.read.parquet(*new_paths).collect() == [(7, 2)]
    assert dict(
        current_release(spark, output).read("rows").groupBy("version").count().collect()
    ) == {1: 199_999, 2: 1}


def test_in_place_append_repartitions_to_avoid_fragmenting_buckets(
    spark, output, monkeypatch
):
    monkeypatch.setattr(keyed, "_PIECES_PER_BUCKET", 1)
    df = spark.range(64, numPartitions=8).selectExpr(
        f"id % 4 * {IDS_PER_RANGE} + id AS id"
    )
    with publish(spark, output) as draft:
        KeyedTable("rows", "id").append(draft, df, in_place=True)
    assert len(draft.read("rows").inputFiles()) == 4
    assert sorted(draft.read("rows").collect()) == sorted(df.collect())


def test_compaction_rewrites_only_changed_buckets(spark, output):
    table = KeyedTable("rows", "id")
    with publish(spark, output) as initial:
        table.append(
            initial,
            make_versioned_df(spark, range(IDS_PER_RANGE - 2, IDS_PER_RANGE + 2), 1),
        )
    with publish(spark, output, amend=True) as upserted:
        table.upsert(
            upserted,
            make_versioned_df(spark, [IDS_PER_RANGE + 1, IDS_PER_RANGE + 2], 2),
        )
    with publish(spark, output, amend=True) as compacted:
        table.compact(compacted)

    assert compacted.paths("rows", {0, DELTA_BUCKET}) == initial.paths("rows", {0})
    assert (
        compacted.paths("rows", {1})
        != initial.paths("rows", {1})
        == upserted.paths("rows", {1})
    )
    for release in (upserted, compacted):
        assert [row.version for row in release.read("rows").sort("id").collect()] == [
            1,
            1,
            1,
            2,
            2,
        ]


def test_latest_delta_takes_precedence_before_and_after_delta_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_FOLDERS_PER_BUCKET", 2)
    table = KeyedTable("rows", "id")
    expected = {}
    delta_counts = []
    for version, ids in enumerate(
        [[None, 1, 2, 3, 4], [None, 1, 2], [None, 2, 3], [3, 5]]
    ):
        with publish(spark, output, amend=True) as draft:
            table.upsert(draft, make_versioned_df(spark, ids, version))
        expected |= dict.fromkeys(ids, version)
        delta_counts.append(len(draft.paths("rows", {DELTA_BUCKET})))
        assert Counter(map(tuple, draft.read("rows").collect())) == Counter(
            expected.items()
        )
    assert delta_counts == [0, 1, 2, 1]


def test_current_release_lookup_uses_few_existence_checks(spark, output, monkeypatch):
    for release_number in range(1, 71):
        with publish(spark, output) as draft:
            assert draft.number == release_number
    calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files, "exists", lambda *args: calls.append(args) or original_exists(*args)
    )
    assert current_release(spark, output).number == 70
    assert len(calls) <= 14


def test_new_keys_are_appended_without_rewrite_until_bucket_folder_limit(
    spark, output, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_FOLDERS_PER_BUCKET", 2)
    table = KeyedTable("rows", "id")
    folder_counts = []
    for last_id in range(3):
        with publish(spark, output, amend=True) as draft:
            table.merge(
                draft, spark.range(last_id + 1), wins_over=lambda _existing: lit(False)
            )
        folder_counts.append(len(draft.paths("rows")))

    assert folder_counts == [1, 2, 1]
    assert sorted(row.id for row in draft.read("rows").collect()) == [0, 1, 2]


def test_keyed_table_preserves_bucket_count_when_session_config_changes(
    spark, output, configure
):
    table = KeyedTable("rows", "name")
    for n_buckets, df in [("3", spark.range(40)), ("1001", spark.range(38, 42))]:
        configure({keyed.BUCKETS_SETTING: n_buckets})
        with publish(spark, output, amend=True) as draft:
            table.merge(
                draft,
                df.selectExpr("id", "string(id) AS name"),
                wins_over=lambda _existing: lit(True),
            )
    assert set(draft.tables["rows"].folders.values()) == {0, 1, 2, DELTA_BUCKET}
    assert sorted(row.id for row in draft.read("rows").collect()) == list(range(42))


def test_cleanup_deletes_only_files_staged_inside_context(spark):
    def stage_file():
        return scratch.stage(spark.range(2)).inputFiles()[0]

    outer_path = stage_file()
    with scratch.freeing_staged(spark):
        inner_paths = [stage_file(), *run_concurrently(spark, stage_file)]
    assert [files.exists(spark, path) for path in (outer_path, *inner_paths)] == [
        True,
        False,
        False,
    ]
    assert "/scratch/" in outer_path and "/scratch/" not in scratch.new_folder(
        spark, "report"
    )


def test_intermediate_results_are_written_to_configured_folder(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert all(
        shared_dir in path for path in scratch.stage(spark.range(2)).inputFiles()
    )
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_folder_config():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
