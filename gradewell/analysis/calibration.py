"""Consistency of pass/fail verdicts across supervisors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sqrt, try_divide, when

from gradewell import policy
from gradewell.functions.measures import (
    build_measure_aggs,
    build_measure_aggs_from_totals,
)
from gradewell.operators.filters import filter_non_null
from gradewell.operators.skew import lookup_join
from gradewell.storage.scratch import checkpoint

Z_SCORE_THRESHOLD = 3


def compute_verdict_consistency(evaluations: DataFrame) -> DataFrame:
    """Compare each known supervisor's pass count with the count expected from comparable evaluations overall.

    Pass or fail is a judgement, not a function of the score. Evaluations are stratified by floored score and
    critical error flag. `z_score` is observed minus expected passes in standard deviations, or null if the
    variance is zero. `leaning` is 'lenient' for a z-score above 3 and 'strict' for one below -3.
    """
    strata_cols = ["points", "critical_error"]
    scored = filter_non_null(evaluations, "evaluation_score").withColumn(
        "points", floor("evaluation_score")
    )
    counts = checkpoint(
        scored.groupBy("supervisor", *strata_cols).agg(
            *build_measure_aggs("n_evaluations", "n_passed")
        )
    )
    pass_rates = checkpoint(
        counts.groupBy(*strata_cols).agg(
            (F.sum("n_passed") / F.sum("n_evaluations")).alias("chance")
        )
    )

    expected_passes = col("n_evaluations") * col("chance")
    z_score = try_divide(
        F.sum("n_passed") - F.sum(expected_passes),
        sqrt(F.sum(expected_passes * (1 - col("chance")))),
    )
    bias_label = when(z_score > Z_SCORE_THRESHOLD, "lenient").when(
        z_score < -Z_SCORE_THRESHOLD, "strict"
    )
    return (
        lookup_join(
            counts.filter(col("supervisor") != policy.UNKNOWN_SUPERVISOR),
            pass_rates,
            strata_cols,
        )
        .groupBy("supervisor")
        .agg(
            *build_measure_aggs_from_totals("n_evaluations", "n_passed"),
            F.sum(expected_passes).alias("expected_passed"),
            z_score.alias("z_score"),
            bias_label.otherwise("consistent").alias("leaning"),
        )
    )
