"""KPI trends. Window functions run on daily or monthly aggregates, never on individual evaluations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    format_string,
    lag,
    max_by,
    min_by,
    stddev_samp,
    unix_date,
    weekofyear,
    when,
    year,
)

from gradewell.analysis import rollups
from gradewell.analysis.process_mix import compute_mix_adjusted_scores
from gradewell.functions import dates
from gradewell.functions.bands import trend_direction
from gradewell.functions.measures import (
    HEADLINE_MEASURES,
    build_measure_aggs,
    resolve_measure_aggs,
)
from gradewell.operators.filters import filter_non_null

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7
ANOMALY_Z_THRESHOLD = 3

# Tolerance so that floating-point error in the standard deviation cannot flag a day exactly at the threshold.
_SCORE_EPSILON = 1e-10


def compute_daily_trend(evaluations: DataFrame) -> DataFrame:
    """Compute KPIs for each day with evaluations."""
    daily_kpis = (
        filter_non_null(evaluations, "eval_date")
        .groupBy("eval_date")
        .agg(*resolve_measure_aggs(evaluations, *HEADLINE_MEASURES, decimals=2))
    )
    return daily_kpis.orderBy("eval_date")


def compute_weekly_trend(evaluations: DataFrame) -> DataFrame:
    """Compute KPIs by calendar year and ISO week. As in the clean table, 2024-12-30 falls in 2024-W01."""
    week_keys = [
        year("eval_date").alias("eval_year"),
        weekofyear("eval_date").alias("eval_week"),
    ]
    weekly_kpis = (
        filter_non_null(evaluations, "eval_date")
        .groupBy(*week_keys)
        .agg(*resolve_measure_aggs(evaluations, *HEADLINE_MEASURES, decimals=2))
    )
    label = format_string("%d-W%02d", "eval_year", "eval_week").alias("week_label")
    return weekly_kpis.select(
        "eval_year", "eval_week", label, *HEADLINE_MEASURES
    ).orderBy("eval_year", "eval_week")


def compute_monthly_scores(evaluations: DataFrame, *keys: str) -> DataFrame:
    """Compute the count and rounded mean score of scored evaluations by `keys` and `period` (yyyy-MM)."""
    return (
        filter_non_null(rollups.filter_scored(evaluations), "eval_date")
        .groupBy(*keys, dates.month_start("eval_date").alias("period"))
        .agg(
            *resolve_measure_aggs(
                evaluations, "n_evaluations", "avg_qa_score", decimals=2
            )
        )
        .withColumn("period", dates.period("period"))
    )


def compare_first_and_last_month(monthly_scores: DataFrame, *keys: str) -> DataFrame:
    """Compare `avg_qa_score` between the first and last `period`. Change and trend are null for a single month."""
    change = when(
        col("n_months") > 1, F.round(col("last_score") - col("first_score"), 2)
    )
    return (
        monthly_scores.groupBy(*keys)
        .agg(
            count("*").alias("n_months"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            min_by("avg_qa_score", "period").alias("first_score"),
            max_by("avg_qa_score", "period").alias("last_score"),
        )
        .withColumns({"score_change": change, "trend": trend_direction(change)})
    )


def detect_anomalous_days(evaluations: DataFrame) -> DataFrame:
    """Find days when a process's mean score is more than three standard deviations below its rolling baseline.

    The baseline uses the daily means of the preceding 28 days. It requires at least seven days with
    evaluations and non-zero variance. Values are not rounded.
    """
    daily_scores = (
        filter_non_null(evaluations, "evaluation_score", "eval_date")
        .groupBy("process", "eval_date")
        .agg(*build_measure_aggs("n_evaluations", "avg_qa_score"))
    )
    score = col("avg_qa_score")
    baseline_window = (
        Window.partitionBy("process")
        .orderBy(unix_date("eval_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    scores_with_baseline = daily_scores.withColumns(
        {
            "baseline_days": count(score).over(baseline_window),
            "baseline_mean": avg(score).over(baseline_window),
            "baseline_stddev": stddev_samp(score).over(baseline_window),
            "baseline_varies": F.min(score).over(baseline_window)
            < F.max(score).over(baseline_window),
        }
    )
    has_baseline = (col("baseline_days") >= MIN_BASELINE_DAYS) & col("baseline_varies")
    lower_bound = col("baseline_mean") - ANOMALY_Z_THRESHOLD * col("baseline_stddev")
    return scores_with_baseline.filter(
        has_baseline & (score < lower_bound - _SCORE_EPSILON)
    ).drop("baseline_varies")


def decompose_score_change(evaluations: DataFrame) -> DataFrame:
    """Decompose each month's change in mean score into a process mix effect and a performance effect.

    `mix_score` is the monthly mean with each score replaced by its process's all-time mean. Its change from
    the previous month with data is the `mix_effect`; the residual is the `performance_effect`. Values are not rounded.
    """
    month = dates.month_start("eval_date")
    monthly_scores = compute_mix_adjusted_scores(
        filter_non_null(evaluations, "eval_date").withColumn("month", month), "month"
    )

    def diff_from_previous(column: str) -> Column:
        return col(column) - lag(column).over(Window.orderBy("month"))

    return monthly_scores.select(
        dates.period("month").alias("period"),
        "n_evaluations",
        "avg_qa_score",
        col("expected_score").alias("mix_score"),
        diff_from_previous("avg_qa_score").alias("score_change"),
        diff_from_previous("expected_score").alias("mix_effect"),
    ).withColumn("performance_effect", col("score_change") - col("mix_effect"))
