"""Analysis queries over the valid rows of the reporting table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gradewell.analysis import (
    agents,
    calibration,
    charts,
    coaching,
    correlation,
    kpis,
    resolution,
    teams,
    trends,
)
from gradewell.sources.tables import read_valid


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the eight headline KPIs with their targets."""
    return kpis.build_scorecard(read_valid(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of evaluations across the four performance categories."""
    return kpis.compute_category_distribution(read_valid(spark, data_dir))


def team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's KPIs and the targets it meets."""
    return teams.team_performance(read_valid(spark, data_dir))


def team_trend_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each team improved or declined between its first and last month."""
    return teams.compute_team_trend_direction(read_valid(spark, data_dir))


def calibration_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams that were below the score target for three or more consecutive weeks."""
    return teams.find_calibration_alerts(read_valid(spark, data_dir))


def team_process_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's gap to the best team on each process."""
    return teams.compute_team_process_gaps(read_valid(spark, data_dir))


def verdict_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supervisor's pass count with the count expected from comparable evaluations."""
    return calibration.compute_verdict_consistency(read_valid(spark, data_dir))


def agent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's KPIs, with ranking eligibility and below-target flags."""
    return agents.compute_agent_performance(read_valid(spark, data_dir))


def agent_eligibility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the agents eligible for ranking, and how many of them are below the score target."""
    return agents.summarize_eligibility(agent_performance(spark, data_dir))


def agent_leaderboard_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten agents on the leaderboard."""
    return agents.get_top_and_bottom_agents(
        agents.eligible_agents(read_valid(spark, data_dir))
    )


def process_mix_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's score with the expected score for their process mix."""
    return agents.compute_mix_adjusted_agent_scores(read_valid(spark, data_dir))


def agent_score_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 95% confidence interval of each agent's mean score with the target."""
    return agents.compute_score_confidence_intervals(read_valid(spark, data_dir))


def agent_rolling_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's cumulative and 30-evaluation rolling mean score at every evaluation."""
    return agents.compute_rolling_scores(read_valid(spark, data_dir))


def coaching_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank below-target agents by coaching priority, with a focus process and a mentor."""
    return coaching.rank_coaching_priorities(read_valid(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs."""
    return trends.compute_daily_trend(read_valid(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly KPIs."""
    return trends.compute_weekly_trend(read_valid(spark, data_dir))


def overall_trend_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the overall mean score rose or fell between the first and last month."""
    return trends.compare_first_and_last_month(
        trends.compute_monthly_scores(read_valid(spark, data_dir))
    )


def score_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's score change into process mix and performance effects."""
    return trends.decompose_score_change(read_valid(spark, data_dir))


def problem_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a process's score fell far below its recent baseline."""
    return trends.detect_anomalous_days(read_valid(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of score, CSAT, resolution time, errors and critical errors."""
    return correlation.correlation_matrix(read_valid(spark, data_dir))


def correlation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the strength and direction of the four key business correlations."""
    return correlation.summarize_correlations(read_valid(spark, data_dir))


def resolution_tile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each evaluation its exact resolution time quartile and decile."""
    return resolution.assign_quantile_buckets(read_valid(spark, data_dir))


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate resolution time percentiles overall, by process and by team."""
    return resolution.estimate_percentiles(read_valid(spark, data_dir))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count evaluations by number of errors."""
    return charts.build_error_histogram(read_valid(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 2,000 evaluations for the scatter plot of CSAT against score."""
    return charts.sample_for_scatter_plot(read_valid(spark, data_dir))
