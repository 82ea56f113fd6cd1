"""Score adjustment for differences in process difficulty."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gradewell.functions.measures import (
    build_measure_aggs_from_totals,
    build_total_aggs,
)
from gradewell.operators.filters import filter_non_null
from gradewell.operators.skew import lookup_join
from gradewell.storage.scratch import checkpoint


def compute_mix_adjusted_scores(evaluations: DataFrame, group_col: str) -> DataFrame:
    """Compare each group's mean score with `expected_score`, the overall process means weighted by its process mix.

    `adjusted_score` is the group's mean minus `expected_score`, plus the overall mean. Values are not rounded.
    """
    measures = ("n_evaluations", "avg_qa_score")
    totals = checkpoint(
        filter_non_null(evaluations, "evaluation_score")
        .groupBy(group_col, "process")
        .agg(*build_total_aggs(*measures))
    )
    n_evaluations, mean_score = build_measure_aggs_from_totals(*measures)
    process_means = checkpoint(
        totals.groupBy("process").agg(mean_score.alias("process_mean"))
    )
    expected_score = F.sum(col("n_evaluations") * col("process_mean")) / F.sum(
        "n_evaluations"
    )
    return (
        lookup_join(totals, process_means, ["process"])
        .groupBy(group_col)
        .agg(
            n_evaluations,
            count("*").alias("n_processes"),
            mean_score,
            expected_score.alias("expected_score"),
        )
        .withColumn(
            "adjusted_score",
            col("avg_qa_score")
            - col("expected_score")
            + totals.agg(mean_score).scalar(),
        )
    )
