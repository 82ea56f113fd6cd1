"""Test the models against NumPy reference fits and held-out evaluations."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from gradewell.models import critical_risk, effects, satisfaction
from gradewell.plans.risk_model import score_contacts, train_risk_model
from gradewell.sources.tables import read_valid
from tests.support import collect_as_dict, make_df


def assert_least_squares(valid_df):
    """Assert that fitted values match the NumPy fit; they are unique even when the coefficients are not."""
    pdf = valid_df.toPandas().dropna(
        subset=["customer_satisfaction", *satisfaction.PREDICTORS[:3]]
    )
    pdf["critical_error_flag"] = pdf.critical_error == "Yes"
    terms = {
        "slope": pdf[list(satisfaction.PREDICTORS)],
        "intercept": pd.get_dummies(pdf.process),
    }
    design = pd.concat(terms, axis=1).astype(float)
    expected_coefs, *_ = np.linalg.lstsq(design, pdf.customer_satisfaction)

    model = (
        satisfaction.fit_satisfaction_model(valid_df)
        .toPandas()
        .set_index(["term_type", "term"])
    )
    assert sorted(model.index) == sorted(design.columns)
    np.testing.assert_allclose(
        design @ model.coefficient, design @ expected_coefs, atol=1e-9
    )
    assert (
        model.n_evaluations["intercept"].to_dict()
        == pdf.process.value_counts().to_dict()
    )
    assert set(model.n_evaluations["slope"]) == {len(pdf)}


def assert_ridge_minimum(valid_df):
    pdf = valid_df.toPandas().dropna(subset="evaluation_score")
    design = pd.concat(
        {
            factor: pd.get_dummies(pdf[factor], dtype=float)
            for factor in ("agent", "process")
        },
        axis=1,
    )
    mean = pdf.evaluation_score.mean()
    penalised_gram = design.T @ design + effects.PENALTY * np.eye(design.shape[1])
    expected = mean + np.linalg.solve(
        penalised_gram, design.T @ (pdf.evaluation_score - mean)
    )

    fitted = effects.fit_agent_and_process_effects(valid_df).collect()
    assert {row[:2]: row.adjusted_score for row in fitted} == pytest.approx(
        dict(zip(design.columns, expected)), abs=1e-8
    )
    assert {row[:2]: row.n_evaluations for row in fitted} == design.sum().to_dict()


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_satisfaction_model_matches_least_squares_fit(spark, request, folder):
    assert_least_squares(read_valid(spark, request.getfixturevalue(folder)))


def test_satisfaction_model_handles_constant_and_collinear_predictors(spark):
    rng = random.Random(5)
    rows = [
        {
            "process": f"Process {n % 3}",
            "errors": n % 7,
            "evaluation_score": 100 - 2.5 * (n % 7),
            "resolution_time_min": 0.1 + n % 3,
            "customer_satisfaction": rng.uniform(1, 5),
        }
        for n in range(90)
    ]
    assert_least_squares(
        make_df(spark, "evaluations", [*rows, {"process": "Seen once"}])
    )


def test_trend_line_handles_constant_values(spark):
    def fit_with_varying(column):
        rows = [
            {
                "evaluation_score": 90.1,
                "customer_satisfaction": 4.1,
                column: 1.0 + n % 4,
            }
            for n in range(21)
        ]
        return (
            satisfaction.fit_trend_line(make_df(spark, "evaluations", rows))
            .select("slope", "pearson_r")
            .first()
        )

    assert fit_with_varying("evaluation_score") == (0.0, None)
    assert fit_with_varying("customer_satisfaction") == (None, None)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_effects_match_ridge_solution(spark, request, folder):
    assert_ridge_minimum(read_valid(spark, request.getfixturevalue(folder)))


def test_effects_match_ridge_solution_above_dense_process_limit(spark, monkeypatch):
    monkeypatch.setattr(effects, "MAX_DENSE_PROCESSES", 1)
    rng = random.Random(6)
    rows = [
        {
            "agent": rng.choice(["", "Same", "Ada"]),
            "process": rng.choice(["", "Same"]),
            "evaluation_score": float(n),
        }
        for n in range(100)
    ]
    assert_ridge_minimum(
        make_df(spark, "evaluations", [*rows, {"evaluation_score": None}])
    )


def test_effects_match_ridge_solution_above_dense_process_limit_on_sample_data(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(effects, "MAX_DENSE_PROCESSES", 1)
    assert_ridge_minimum(read_valid(spark, sample_dir))


def test_risk_model_log_loss_is_within_tolerance_of_baseline_on_sample_data(
    spark, sample_dir, output
):
    release = train_risk_model(read_valid(spark, sample_dir), output)
    risks = release.read("risks").toPandas()
    losses = release.read("log_loss").first()
    likelihood = np.where(risks.is_critical, risks.risk, 1 - risks.risk)

    assert risks.risk.between(0, 1, inclusive="neither").all()
    assert losses.model_log_loss == pytest.approx(-np.log(likelihood).mean())
    assert losses.model_log_loss <= 1.01 * losses.baseline_log_loss


def test_risk_model_identifies_high_risk_team_and_scores_ungraded_contacts(
    spark, output, tmp_path
):
    rng = random.Random(8)
    error_rates = {"Careful": 0.01, "Hasty": 0.2}
    rows = [
        {
            "team": team,
            "eval_date": date(2025, rng.randint(1, 12), 28),
            "resolution_time_min": rng.choice([None, -1.0, 3.0, 40.0]),
            "critical_error": "Yes" if rng.random() < rate else "No",
        }
        for team, rate in error_rates.items()
        for _ in range(3000)
    ]
    release = train_risk_model(make_df(spark, "evaluations", rows), output)
    losses = release.read("log_loss").first()
    assert losses.n_scored == sum(row["eval_date"].month >= 10 for row in rows)
    assert losses.model_log_loss < 0.92 * losses.baseline_log_loss

    unseen_values = {"team": "New", "process": "New", "resolution_time_min": 1e6}
    contacts_df = make_df(
        spark, "evaluations", [{"team": "Careful"}, {"team": "Hasty"}, unseen_values]
    )
    ungraded_df = contacts_df.select(
        "evaluation_id", "team", "process", "eval_date", "resolution_time_min"
    )
    risks = collect_as_dict(
        score_contacts(ungraded_df, output, str(tmp_path / "later")).read("risks"),
        "evaluation_id",
        "risk",
    )
    assert risks[1] < 0.04 and risks[2] > 0.15 and risks[3] == 0.02


def test_risk_defaults_to_two_percent_without_training_rows(spark, output):
    evaluations_df = make_df(
        spark, "evaluations", [{"critical_error": "Yes"}, {}, {"eval_date": None}]
    )
    assert collect_as_dict(
        train_risk_model(evaluations_df, output).read("risks"), "evaluation_id", "risk"
    ) == {1: 0.02, 2: 0.02}


def test_risk_model_is_independent_of_partitioning(spark, awkward_dir):
    train_df, _ = critical_risk.split_by_time(read_valid(spark, awkward_dir))
    assert sorted(critical_risk.fit(train_df).collect()) == sorted(
        critical_risk.fit(train_df.repartition(7)).collect()
    )
