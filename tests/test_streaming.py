"""Test the streaming queries with incremental input and restarts."""

import os
import time

import pyarrow.parquet as pq
import pytest

from gradewell.errors import ConflictError, MissingInputError
from gradewell.plans import updates
from gradewell.storage.releases import current_release
from gradewell.streaming.daily import start_daily_kpis
from gradewell.streaming.ingest import start_validated_ingest
from gradewell.streaming.monitor import start_quality_monitor
from gradewell.streaming.queries import stream_agent_watchlist
from gradewell.streaming.runner import read_file_stream
from gradewell.streaming.watchlist import start_agent_watchlist
from tests.support import make_arrow_table, collect_as_dict, make_df

STREAMS = {
    "stream_validated_ingest": (
        start_validated_ingest,
        "evaluations_raw",
        "validated_records",
    ),
    "stream_daily_kpis": (start_daily_kpis, "evaluations_raw", "daily_kpis"),
    "stream_quality_monitor": (
        start_quality_monitor,
        "evaluations_raw",
        "hourly_quality",
    ),
    "stream_agent_watchlist": (start_agent_watchlist, "evaluations", "agent_standings"),
}


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


def write_file_atomically(inbox, filename, arrow_table, days_old=0):
    """Write a Parquet file and move it into the inbox atomically to simulate an upload."""
    pq.write_table(arrow_table, inbox.parent / filename)
    os.utime(inbox.parent / filename, (time.time() - days_old * 86_400,) * 2)
    (inbox.parent / filename).rename(inbox / filename)


def test_merged_table_requires_compaction_before_streaming(spark, output):
    updates.initialise_table(
        make_df(spark, "evaluations", [{}, {"evaluation_id": None}]), output
    )
    updates.merge_changes(
        make_df(spark, "evaluation_updates", [{"agent": "Bo"}]), output
    )
    with pytest.raises(ConflictError, match="compact"):
        stream_agent_watchlist(spark, output)
    updates.compact_tables(spark, output)
    assert collect_as_dict(
        stream_agent_watchlist(spark, output), "agent", "n_evaluations"
    ) == {"Ada Vell": 1, "Bo": 1}


def test_late_record_with_lower_ingest_seq_restates_both_days(spark, inbox, output):
    for seq, day in [(9, "2026-03-05"), (1, "2026-01-01")]:
        write_file_atomically(
            inbox,
            f"{seq}.parquet",
            make_arrow_table(
                "evaluations_raw", [{"ingest_seq": seq, "eval_date": day}]
            ),
        )
        start_daily_kpis(
            read_file_stream(spark, str(inbox), "evaluations_raw"), output
        ).awaitTermination()
        daily_kpis = current_release(spark, output).read("daily_kpis").collect()
        assert [
            (row.eval_date.isoformat(), row.n_evaluations) for row in daily_kpis
        ] == [(day, 1)]


def test_running_stream_removes_agent_from_watchlist_when_score_recovers(
    spark, inbox, output
):
    query = start_agent_watchlist(
        read_file_stream(spark, str(inbox), "evaluations"), output, interval="1 second"
    )
    try:
        for score, on_watchlist in [(80.0, True), (90.0, False)]:
            write_file_atomically(
                inbox,
                f"{score}.parquet",
                make_arrow_table("evaluations", [{"evaluation_score": score}] * 30),
            )
            query.processAllAvailable()
            standings_df = current_release(spark, output).read("agent_standings")
            assert collect_as_dict(standings_df, "agent", "on_watchlist") == {
                "Ada Vell": on_watchlist
            }
    finally:
        query.stop()


def test_stream_sets_state_partitions_without_changing_session_config(
    spark, inbox, output, configure
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    write_file_atomically(
        inbox,
        "first.parquet",
        make_arrow_table("evaluations", [{"agent": f"Agent {n}"} for n in range(50)]),
    )
    query = start_agent_watchlist(
        read_file_stream(spark, str(inbox), "evaluations"), output, partitions=2
    )
    query.awaitTermination()

    (state_operator,) = query.recentProgress[0].stateOperators
    assert (
        state_operator.numShufflePartitions
        == len(current_release(spark, output).paths("agent_standings"))
        == 2
    )
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_missing_inbox_raises_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_file_stream(spark, str(tmp_path / "absent"), "evaluations")
