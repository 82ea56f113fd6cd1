"""Training and batch scoring jobs for the critical error model."""

import logging

from pyspark.sql import DataFrame

from gradewell.models import critical_risk
from gradewell.storage.releases import Release, current_release, publish

logger = logging.getLogger(__name__)


def train_risk_model(valid: DataFrame, output: str) -> Release:
    """Train with the latest three months held out, and publish the `model` and the holdout `risks` and `log_loss`."""
    training, holdout = critical_risk.split_by_time(valid)
    with publish(valid.sparkSession, output) as draft:
        model = draft.write("model", critical_risk.fit(training))
        scored = critical_risk.score(holdout, model).withColumn(
            "is_critical", critical_risk.is_critical()
        )
        risks = draft.write(
            "risks",
            scored.select("evaluation_id", "is_critical", "risk", "baseline_risk"),
        )
        losses = draft.write("log_loss", critical_risk.log_losses(risks)).first()
    logger.info(
        "log loss of the model %s, of the baseline %s",
        losses.model_log_loss,
        losses.baseline_log_loss,
    )
    return draft


def score_contacts(contacts: DataFrame, model_output: str, output: str) -> Release:
    """Score graded or ungraded contacts with the model saved by `train_risk_model` and publish their `risks`."""
    spark = contacts.sparkSession
    model = current_release(spark, model_output).read("model")
    with publish(spark, output) as draft:
        draft.write(
            "risks",
            critical_risk.score(contacts, model).select(
                "evaluation_id", "risk", "baseline_risk"
            ),
        )
    return draft
