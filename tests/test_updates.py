"""Test incremental, out-of-order and duplicate updates, and retries after an interruption."""

import pytest

from gradewell.plans import clean_refresh, monthly_summary, updates
from gradewell.sources.tables import read_evaluations
from gradewell.storage.releases import Draft
from tests.support import make_df

OUT_OF_ORDER_BATCH_FILTERS = (
    "update_id % 3 = 2",
    "update_id % 3 = 0",
    "update_id % 3 > 0",
)


def test_append_reports_added_and_ignored_counts(spark, output):
    updates.initialise_table(make_df(spark, "evaluations", [{}]), output)
    id_pairs = [(1, 1), (2, 7), (2, 7), (3, 7)]
    updates_df = make_df(
        spark,
        "evaluation_updates",
        [{"update_id": u, "evaluation_id": e} for u, e in id_pairs],
    )
    assert updates.append_new(updates_df, output).read(
        "update_counts"
    ).first().asDict() == {"added": 1, "ignored": 2}


@pytest.mark.parametrize("job", [updates.append_new, updates.merge_changes])
def test_interrupted_run_leaves_table_readable_and_can_be_retried(
    spark, output, monkeypatch, job
):
    def interrupt_commit(_draft):
        raise InterruptedError

    updates.initialise_table(make_df(spark, "evaluations", [{}]), output)
    updates_df = make_df(spark, "evaluation_updates", [{"evaluation_id": 2}])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "commit", interrupt_commit)
        job(updates_df, output)
    assert read_evaluations(spark, output).count() == 1

    job(updates_df, output)
    assert read_evaluations(spark, output).count() == 2


def test_incremental_refresh_adds_replaces_and_reimputes_rows(spark, output):
    initial_rows = [
        {"customer_satisfaction": None},
        {"ingest_seq": 50},
        {"ingest_seq": 51},
    ]
    new_rows = [
        {"ingest_seq": seq, "evaluation_id": key, "customer_satisfaction": 9.0}
        for seq, key in [(7, 2), (8, 4)]
    ]
    clean_refresh.start_clean_table(
        make_df(spark, "evaluations_raw", initial_rows), output
    )
    changes_df = clean_refresh.refresh_clean_table(
        make_df(spark, "evaluations_raw", new_rows), output
    ).read("changes")
    assert sorted(changes_df.collect()) == [
        (1, 1, "refilled", 4.0, 9.0, True, False),
        (2, 7, "replaced", 4.0, 9.0, True, False),
        (3, 51, "kept", 4.0, 4.0, True, True),
        (4, 8, "added", None, 9.0, None, False),
    ]


def test_reassigned_evaluation_restates_previous_group_as_empty(spark, output):
    updates_df = make_df(
        spark, "evaluation_updates", [{"team": "South", "evaluation_score": None}]
    )
    restatement_df = monthly_summary.refresh_summary(
        make_df(spark, "evaluations", [{}]), updates_df, output
    ).read("restatement")
    assert sorted(restatement_df.collect()) == [
        ("2025-03", "North", 1, 0, 90.0, None, None, None),
        ("2025-03", "South", 0, 1, None, None, 100.0, 0.0),
    ]
