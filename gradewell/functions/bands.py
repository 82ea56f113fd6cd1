"""Threshold bands, colours and target checks for quality indicators."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from gradewell import policy
from gradewell.functions.reuse import built_once

# Dashboard colour palette.
GREEN = "#2ecc71"
YELLOW = "#f39c12"
RED = "#e74c3c"
BLUE = "#3498db"
PURPLE = "#9b59b6"


@dataclass(frozen=True)
class Bands:
    """Labelled bands with inclusive lower bounds, highest first, and a default label for lower values."""

    floors: Mapping[str, float]
    lowest: str

    @property
    def labels(self) -> tuple[str, ...]:
        """All labels, from the highest band to the lowest."""
        return (*self.floors, self.lowest)

    def label(self, value: Column) -> Column:
        """Return the label of the highest band whose threshold `value` meets. Null maps to `lowest`."""
        (top_label, top_threshold), *lower_bands = self.floors.items()
        case_expr = when(value >= top_threshold, top_label)
        for label, threshold in lower_bands:
            case_expr = case_expr.when(value >= threshold, label)
        return case_expr.otherwise(self.lowest)


QA_CATEGORIES = Bands(
    {"Excellent": 95, "Good": 90, "Meets Target": policy.SCORE_TARGET}, "Below Target"
)
SCORE_BANDS = Bands({"green": 90, "yellow": policy.SCORE_TARGET}, "red")

TARGETS = {
    "avg_qa_score": policy.SCORE_TARGET,
    "pass_rate": policy.PASS_RATE_TARGET,
    "critical_error_rate": policy.CRITICAL_RATE_LIMIT,
    "avg_csat": policy.CSAT_TARGET,
}


def qa_category(score: Column) -> Column:
    """Return the performance category of a score, or 'Unknown' if the score is null."""
    return when(score.isNull(), "Unknown").otherwise(QA_CATEGORIES.label(score))


@built_once
def on_target(indicator: str) -> Column:
    """Check whether the `indicator` column meets its target in `TARGETS`. Null evaluates to false."""
    value = col(indicator)
    target = TARGETS[indicator]
    meets_target = (
        value < target if indicator == "critical_error_rate" else value >= target
    )
    return coalesce(meets_target, lit(False))


def trend_direction(change: Column) -> Column:
    """Classify a score change by its sign as 'improving', 'declining' or 'stable'. Null stays null."""
    return (
        when(change > 0, "improving")
        .when(change < 0, "declining")
        .when(change == 0, "stable")
    )
