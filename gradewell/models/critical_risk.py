"""Predict the probability that a contact has a critical error, using features available before grading.

The model starts from the smoothed error rate of the process, which is also the baseline it is evaluated against.
It multiplies the odds by one factor for the team and one for the contact kind (resolution time, and weekday or
weekend). Each factor is the ratio of observed to expected critical errors, shrunk towards 1 when few were
expected, so rare and unseen levels fall back to the baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    lit,
    log,
    log2,
    weekday,
    when,
)

from gradewell.functions import dates
from gradewell.operators.filters import filter_non_null
from gradewell.operators.skew import lookup_join
from gradewell.storage.scratch import checkpoint

SCORED_MONTHS = 3

# Smoothing prior: every process starts with pseudo-counts of one critical error in 50 contacts.
_PRIOR_CRITICAL, _PRIOR_CONTACTS = 1, 50
_PRIOR_RATE = _PRIOR_CRITICAL / _PRIOR_CONTACTS

# A factor is shrunk halfway to 1 at this many expected critical errors. This assumes factors vary by about 20%.
_PRIOR_EXPECTED = 25

_FACTORS = ("team", "contact_kind")


def split_by_time(
    evaluations: DataFrame, holdout_months: int = SCORED_MONTHS
) -> tuple[DataFrame, DataFrame]:
    """Split evaluations into a training set and a holdout set covering the latest calendar months."""
    dated = filter_non_null(evaluations, "evaluation_id", "eval_date")
    cutoff = dated.agg(
        add_months(dates.month_start(F.max("eval_date")), 1 - holdout_months)
    ).first()[0]
    return dated.filter(col("eval_date") < cutoff), dated.filter(
        col("eval_date") >= cutoff
    )


def fit(training: DataFrame) -> DataFrame:
    """Fit the model and return `factor`, `level` and `weight` (a rate for a process, otherwise an odds multiplier)."""
    counts = checkpoint(
        _with_features(training)
        .groupBy("process", *_FACTORS)
        .agg(
            count("*").alias("n_contacts"), count_if("is_critical").alias("n_critical")
        )
    )
    smoothed_rate = (F.sum("n_critical") + _PRIOR_CRITICAL) / (
        F.sum("n_contacts") + _PRIOR_CONTACTS
    )
    process_rates = checkpoint(
        counts.groupBy("process").agg(smoothed_rate.alias("rate"))
    )

    expected = F.sum(col("n_contacts") * col("rate"))
    # Round so that the weights do not depend on floating-point summation order.
    multiplier = F.round(
        (F.sum("n_critical") + _PRIOR_EXPECTED) / (expected + _PRIOR_EXPECTED), 6
    )
    multipliers = (
        lookup_join(counts, process_rates, ["process"])
        .unpivot(["n_contacts", "n_critical", "rate"], _FACTORS, "factor", "level")
        .groupBy("factor", "level")
        .agg(multiplier.alias("weight"))
    )
    return multipliers.union(process_rates.select(lit("process"), "process", "rate"))


def score(contacts: DataFrame, model: DataFrame) -> DataFrame:
    """Add `risk` and `baseline_risk` from a stored model. Only team, process, date and resolution time are used."""
    rows = contacts.withColumn("contact_kind", _contact_kind())
    for factor in ("process", *_FACTORS):
        weights = model.filter(col("factor") == factor)
        rows = lookup_join(
            rows,
            weights.select("level", "weight").toDF(factor, f"{factor}_weight"),
            [factor],
        )

    baseline = coalesce("process_weight", lit(_PRIOR_RATE))
    weighted_rate = baseline
    for factor in _FACTORS:
        weighted_rate *= coalesce(f"{factor}_weight", lit(1.0))
    risk = weighted_rate / (weighted_rate + (1 - baseline))
    return rows.select(
        *contacts.columns, risk.alias("risk"), baseline.alias("baseline_risk")
    )


def is_critical() -> Column:
    """Return the label column: whether the contact has a critical error."""
    return col("critical_error").eqNullSafe("Yes").alias("is_critical")


def log_losses(scored: DataFrame) -> DataFrame:
    """Return one row with the mean log loss of the model and the baseline. Requires `is_critical` and both risks."""

    def mean_log_loss(risk_column: str) -> Column:
        return -avg(
            log(
                when(col("is_critical"), col(risk_column)).otherwise(
                    1 - col(risk_column)
                )
            )
        )

    return scored.agg(
        count("*").alias("n_scored"),
        count_if("is_critical").alias("n_critical"),
        mean_log_loss("risk").alias("model_log_loss"),
        mean_log_loss("baseline_risk").alias("baseline_log_loss"),
    )


def _with_features(evaluations: DataFrame) -> DataFrame:
    return evaluations.select(
        "process", "team", _contact_kind().alias("contact_kind"), is_critical()
    )


def _contact_kind() -> Column:
    """Combine weekday or weekend with the log2 bucket of resolution time, e.g. 'weekend/3' for 8 to 16 minutes."""
    day_type = when(weekday("eval_date") >= 5, "weekend").otherwise("weekday")
    return concat_ws("/", day_type, floor(log2("resolution_time_min")))
