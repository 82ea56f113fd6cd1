"""Tests for the individual data cleaning rules."""

from gradewell.cleaning import audit, labels, steps
from tests.support import collect_as_dict, make_df


def make_rating_rows(agent, *ratings):
    return [{"agent": agent, "customer_satisfaction": rating} for rating in ratings]


def test_deduplicate_keeps_first_ingested_row_regardless_of_completeness(spark):
    rows = [
        {"evaluation_id": 1, "ingest_seq": 9},
        {"evaluation_id": 1, "ingest_seq": 2, "evaluation_score": None},
        {"evaluation_id": None, "ingest_seq": 7},
        {"evaluation_id": None, "ingest_seq": 5},
        {"evaluation_id": 0, "ingest_seq": 6},
    ]
    deduplicated_df = steps.deduplicate(make_df(spark, "evaluations_raw", rows))
    assert collect_as_dict(deduplicated_df, "ingest_seq", "rows_dropped") == {
        2: 1,
        5: 1,
        6: 0,
    }


def test_group_imputation_requires_three_ratings_with_exact_agent_name(spark):
    rows = (
        make_rating_rows("Ada", 1.0, 2.0, 9.0, None)
        + make_rating_rows("ADA", 5.0, 5.0, None)
        + make_rating_rows(None, 4.0, 4.0, 5.0, None)
    )
    result = steps.impute_satisfaction(
        make_df(spark, "evaluations_raw", rows)
    ).collect()
    imputed = {
        row.agent: (row.customer_satisfaction, row.fill_source)
        for row in result
        if row.fill_source != "observed"
    }
    assert imputed == {
        "Ada": (2.0, "group"),
        "ADA": (4.5, "global"),
        None: (4.5, "global"),
    }
    assert sorted(row.customer_satisfaction for row in result if row.agent is None) == [
        4.0,
        4.0,
        4.5,
        5.0,
    ]


def test_all_null_ratings_stay_null_and_fail_validation(spark):
    validated_df = steps.prepare_and_validate(
        make_df(spark, "evaluations_raw", make_rating_rows("Ada", None, None))
    )
    result = validated_df.select("customer_satisfaction", "fill_source", "data_valid")
    assert result.collect() == [(None, "none", False)] * 2


def test_text_is_validated_before_normalization(spark):
    row = steps.clean_evaluations(
        make_df(spark, "evaluations_raw", [{"status": " PASS"}])
    ).first()
    assert (row.status, row.pass_flag, row.data_valid) == ("Pass", 1, False)


def test_date_columns_use_iso_week_and_calendar_year(spark):
    row = steps.clean_evaluations(
        make_df(spark, "evaluations_raw", [{"eval_date": "2025-12-30"}])
    ).first()
    assert (row.eval_year, row.eval_week, row.month_name, row.day_of_week) == (
        2025,
        1,
        "December",
        "Tuesday",
    )


def test_audit_reports_raw_values_and_failed_checks_in_column_order(spark):
    invalid_row = {"status": "PASS", "eval_date": "soon", "customer_satisfaction": None}
    (row,) = audit.get_invalid_rows(
        make_df(spark, "evaluations_raw", [{}, invalid_row])
    ).collect()
    assert (row.n_failed, row.failed_checks) == (2, "eval_date,status")
    assert {column: row[column] for column in invalid_row} == invalid_row


def test_finds_name_variants_that_remain_distinct_after_normalization(spark):
    teams = ["North Desk", " NORTH DESK", "North  Desk", "north-desk", "North Dusk"]
    variants = labels.find_name_variants(
        make_df(spark, "evaluations_raw", [{"team": team} for team in teams])
    )
    assert collect_as_dict(variants, "clean_value", "likely_name") == {
        "North  Desk": "North Desk",
        "North-Desk": "North Desk",
    }
