"""Tests for column expressions: exact arithmetic, text normalization, date parsing and validation."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from gradewell.functions import rules
from gradewell.functions.bands import qa_category
from gradewell.functions.dates import parse_day
from gradewell.functions.measures import (
    HEADLINE_MEASURES,
    build_measure_aggs,
    build_measure_aggs_from_totals,
    build_total_aggs,
)
from gradewell.functions.text import clean_label
from gradewell.reports.runner import run_sql
from tests.support import collect_as_dict, make_df


def evaluate_expression(spark, column, expression, values):
    df = make_df(spark, "evaluations_raw", [{column: value} for value in values])
    return collect_as_dict(
        df.select(column, expression.alias("result")), column, "result"
    )


def test_mean_rounding_matches_decimal_half_up_in_python_and_sql(spark):
    rng = random.Random(1)
    times = {
        f"team {n}": [
            Decimal(rng.randrange(-4000, 4000)) / 200 for _ in range(n % 5 + 1)
        ]
        for n in range(600)
    }
    rows = [
        {"team": team, "resolution_time_min": float(time)}
        for team, values in times.items()
        for time in values
    ]
    evaluations = make_df(spark, "evaluations", rows)
    expected = {
        team: float(
            (sum(values) / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for team, values in times.items()
    }
    statement = """
        SELECT team, rounded_mean(sum(micros(resolution_time_min)), count(*), 2) AS avg_resolution_time
        FROM evaluations GROUP BY team
    """

    python_result = evaluations.groupBy("team").agg(
        *build_measure_aggs("avg_resolution_time", decimals=2)
    )
    assert collect_as_dict(python_result, "team", "avg_resolution_time") == expected
    assert (
        collect_as_dict(run_sql(statement, evaluations), "team", "avg_resolution_time")
        == expected
    )


def test_equal_means_produce_identical_doubles(spark):
    scores = {"A": [0.1, 0.2, 0.3], "B": [0.3, 0.2, 0.1], "C": [0.2]}
    rows = [
        {"agent": agent, "evaluation_score": score}
        for agent, values in scores.items()
        for score in values
    ]
    means = (
        make_df(spark, "evaluations", rows)
        .groupBy("agent")
        .agg(*build_measure_aggs("avg_qa_score"))
    )
    assert collect_as_dict(means, "agent", "avg_qa_score") == {
        "A": 0.2,
        "B": 0.2,
        "C": 0.2,
    }


@pytest.mark.parametrize("value", [1 / 3, 1e-9, 1e30])
def test_mean_preserves_precision_beyond_six_decimals(spark, value):
    evaluations = make_df(spark, "evaluations", [{"resolution_time_min": value}] * 3)
    assert evaluations.agg(*build_measure_aggs("avg_resolution_time")).first()[
        0
    ] == pytest.approx(value, rel=1e-14, abs=0)


def test_bigint_overflow_nulls_error_total_but_preserves_mean(spark):
    evaluations = make_df(
        spark, "evaluations", [{"errors": 2**62}] * 3 + [{"team": "South"}]
    )
    measure_names = ("total_errors", "avg_errors")
    rollup_df = (
        evaluations.groupBy("team")
        .agg(*build_total_aggs(*measure_names))
        .agg(*build_measure_aggs_from_totals(*measure_names))
    )
    assert (
        evaluations.agg(*build_measure_aggs(*measure_names)).first()
        == rollup_df.first()
        == (None, 0.75 * 2**62)
    )


def test_measures_from_totals_match_direct_aggregation(spark, awkward_dir):
    evaluations = spark.read.parquet(f"{awkward_dir}/evaluations.parquet")
    rollup_df = (
        evaluations.groupBy("agent")
        .agg(*build_total_aggs(*HEADLINE_MEASURES))
        .agg(*build_measure_aggs_from_totals(*HEADLINE_MEASURES))
    )
    assert (
        rollup_df.collect()
        == evaluations.agg(*build_measure_aggs(*HEADLINE_MEASURES)).collect()
    )


def test_clean_label_normalizes_names(spark):
    expected = {
        "d'ORVA 2nd-line": "D'Orva 2Nd-Line",
        "\t\xa0ada  VELL\u3000\n": "Ada  Vell",
        "Ada Vell ": "Ada Vell",
        "McDonald": "Mcdonald",
        "ЫЛА ÖST": "Ыла Öst",
        "ΟΣ": "Ος",
        "İPEK": "İpek",
        "henry ⅷ": "Henry ⅷ",
        " \t": "",
        None: "Nan",
    }
    assert (
        evaluate_expression(spark, "agent", clean_label("agent"), expected) == expected
    )
    assert evaluate_expression(
        spark, "supervisor", clean_label("supervisor"), [None, ""]
    ) == {None: "Unknown", "": ""}


def test_long_text_is_normalized_without_truncation(spark):
    texts = ["Ab " * 50_000 + "zz", "a" + " " * 200_000 + "b"]
    assert evaluate_expression(spark, "process", clean_label("process"), texts) == {
        text: text.title() for text in texts
    }


def test_parse_day_accepts_only_valid_dates_in_exact_format(spark):
    invalid = [
        "2026-02-29",
        "2026-3-05",
        "2026-03",
        " 2026-03-05",
        "2026-03-05\n",
        "2026-03-05 14:05",
        "0000-01-01",
        None,
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
    } | dict.fromkeys(invalid)
    assert (
        evaluate_expression(spark, "eval_date", parse_day("eval_date"), expected)
        == expected
    )


def test_qa_category_lower_bounds_are_inclusive(spark):
    expected = {
        101.0: "Excellent",
        95.0: "Excellent",
        90.0: "Good",
        85.0: "Meets Target",
        84.99: "Below Target",
    }
    expected |= {-1.0: "Below Target", None: "Unknown"}
    assert (
        evaluate_expression(
            spark, "evaluation_score", qa_category(col("evaluation_score")), expected
        )
        == expected
    )


def test_null_resolution_time_fails_validation_but_is_not_profiled_as_invalid(spark):
    column = "resolution_time_min"
    assert evaluate_expression(spark, column, rules.is_valid(), [None, 0.0, 0.1]) == {
        None: False,
        0.0: False,
        0.1: True,
    }
    assert evaluate_expression(
        spark, column, rules.violations()[column], [None, 0.0, 0.1]
    ) == {None: False, 0.0: True, 0.1: False}
