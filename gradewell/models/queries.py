"""Queries that fit models to the valid rows of the reporting table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gradewell.models import effects, satisfaction
from gradewell.sources.tables import read_valid


def csat_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of customer satisfaction (CSAT) on the evaluation score."""
    return satisfaction.fit_trend_line(read_valid(spark, data_dir))


def csat_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple regression of CSAT on score, errors, resolution time and critical errors."""
    return satisfaction.fit_satisfaction_model(read_valid(spark, data_dir))


def agent_process_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate agent and process effects, separating agent skill from process difficulty."""
    return effects.fit_agent_and_process_effects(read_valid(spark, data_dir))
