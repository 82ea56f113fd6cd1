"""Team performance, score trends and calibration alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, row_number, struct, weekday

from gradewell import policy
from gradewell.analysis.trends import (
    compare_first_and_last_month,
    compute_monthly_scores,
)
from gradewell.functions import exact
from gradewell.functions.bands import on_target
from gradewell.functions.measures import (
    HEADLINE_MEASURES,
    build_measure_aggs,
    build_measure_aggs_from_totals,
    resolve_measure_aggs,
    build_total_aggs,
)
from gradewell.operators.filters import filter_non_null
from gradewell.operators.skew import lookup_join
from gradewell.storage.scratch import checkpoint

LOW_WEEKS_FOR_REVIEW = 3

_TARGET_FLAGS = {
    "qa_on_target": "avg_qa_score",
    "pass_on_target": "pass_rate",
    "critical_on_target": "critical_error_rate",
    "csat_on_target": "avg_csat",
}


def team_performance(evaluations: DataFrame) -> DataFrame:
    """Compute each team's KPIs and flag which of the four targets the rounded values meet."""
    team_kpis = evaluations.groupBy("team").agg(
        *resolve_measure_aggs(evaluations, *HEADLINE_MEASURES, decimals=2)
    )
    return team_kpis.withColumns(
        {flag: on_target(measure) for flag, measure in _TARGET_FLAGS.items()}
    )


def compute_team_trend_direction(evaluations: DataFrame) -> DataFrame:
    """Compute the trend in each team's mean score between its first and last month."""
    return compare_first_and_last_month(
        compute_monthly_scores(evaluations, "team"), "team"
    )


def find_calibration_alerts(
    evaluations: DataFrame, min_weeks: int = LOW_WEEKS_FOR_REVIEW
) -> DataFrame:
    """Find streaks of at least `min_weeks` consecutive weeks with a team's rounded mean score below target.

    Weeks start on Monday, and a week without evaluations ends a streak. A streak is `ongoing` if it
    includes the latest week across all teams.
    """
    measure_names = ("n_evaluations", "avg_qa_score")
    week_start = date_sub("eval_date", weekday("eval_date")).alias("week")
    scored_df = filter_non_null(evaluations, "evaluation_score", "eval_date")
    weekly_totals = checkpoint(
        scored_df.groupBy("team", week_start).agg(*build_total_aggs(*measure_names))
    )
    low_weeks = weekly_totals.filter(
        exact.mean(col("score_micros"), col("score_count"), 2) < policy.SCORE_TARGET
    )

    # Gaps and islands: subtracting row_number weeks gives the same date for every week in a streak.
    streak_id = date_sub(
        "week", 7 * row_number().over(Window.partitionBy("team").orderBy("week"))
    )
    return (
        low_weeks.withColumn("run", streak_id)
        .groupBy("team", "run")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            count("*").alias("n_weeks"),
            *build_measure_aggs_from_totals(*measure_names, decimals=2),
        )
        .filter(col("n_weeks") >= min_weeks)
        .withColumn(
            "ongoing", col("last_week") == weekly_totals.agg(F.max("week")).scalar()
        )
        .drop("run")
    )


def compute_team_process_gaps(
    evaluations: DataFrame, min_evaluations: int = policy.MIN_EVALUATIONS
) -> DataFrame:
    """Compute each team's score gap to the best team on the same process, to identify coaching opportunities.

    A team needs at least `min_evaluations` scores on a process to be included. Ties for best are broken by
    team name, ascending.
    """
    score = col("avg_qa_score")
    team_scores = checkpoint(
        filter_non_null(evaluations, "evaluation_score")
        .groupBy("team", "process")
        .agg(*build_measure_aggs("n_evaluations", "avg_qa_score", decimals=2))
        .filter(col("n_evaluations") >= min_evaluations)
    )
    best_teams = team_scores.groupBy("process").agg(
        F.min(struct(-score, "team"))["team"].alias("best_team"),
        F.max(score).alias("best_score"),
    )
    return lookup_join(team_scores, checkpoint(best_teams), ["process"]).withColumn(
        "gap", F.round(col("best_score") - score, 2)
    )
