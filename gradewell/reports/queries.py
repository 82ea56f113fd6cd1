"""Entry points that run each standard SQL report directly against the reporting table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gradewell.reports.movers import biggest_movers
from gradewell.reports.runner import run_report
from gradewell.sources.tables import read_evaluations


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, coverage, KPIs and the reporting period in a single row."""
    return run_report("kpi_overview", read_evaluations(spark, data_dir))


def team_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by score, with performance level, target status and colour band."""
    return run_report("team_dashboard", read_evaluations(spark, data_dir))


def process_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return errors, critical errors and risk level per process."""
    return run_report("process_risk", read_evaluations(spark, data_dir))


def agent_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank eligible agents overall and within their team, and compare them with the agent average."""
    return run_report("agent_ranking", read_evaluations(spark, data_dir))


def top_bottom_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten agents across supervisors."""
    return run_report("top_bottom_agents", read_evaluations(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs with month-over-month changes."""
    return run_report("monthly_trend", read_evaluations(spark, data_dir))


def agents_repeatedly_below_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agents who missed the score target in two or more months."""
    return run_report(
        "agents_repeatedly_below_target", read_evaluations(spark, data_dir)
    )


def supervisor_accountability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supervisor's span of control, KPIs and share of evaluations below target."""
    return run_report("supervisor_accountability", read_evaluations(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score distribution in six buckets."""
    return run_report("score_histogram", read_evaluations(spark, data_dir))


def critical_errors_by_team_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return critical errors by team and process."""
    return run_report(
        "critical_errors_by_team_process", read_evaluations(spark, data_dir)
    )


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics by day of the week."""
    return run_report("weekday_pattern", read_evaluations(spark, data_dir))


def resolution_time_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles and deciles of resolution time."""
    return run_report("resolution_time_tiles", read_evaluations(spark, data_dir))


def csat_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer satisfaction for each of five score bands."""
    return run_report("csat_by_score_band", read_evaluations(spark, data_dir))


def cumulative_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of evaluations and passes by month."""
    return run_report("cumulative_pass_rate", read_evaluations(spark, data_dir))


def agent_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's score change between consecutive active months."""
    return run_report("agent_monthly_change", read_evaluations(spark, data_dir))


def biggest_agent_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty largest absolute month-over-month changes in agent scores."""
    return biggest_movers(read_evaluations(spark, data_dir))
