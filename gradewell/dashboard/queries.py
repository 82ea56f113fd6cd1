"""Queries that build individual dashboard tables from the unfiltered reporting table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gradewell.dashboard import calendar, measures, slicers
from gradewell.sources.tables import read_evaluations, read_slicers


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all measures for every combination of month, team and process, with subtotals."""
    return measures.measure_cube(read_evaluations(spark, data_dir))


def dashboard_page_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all measures separately by month, team, process and score category."""
    return measures.compute_page_measures(read_evaluations(spark, data_dir))


def approx_agents_evaluated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct agents evaluated, by month and process."""
    return measures.estimate_agents_evaluated(read_evaluations(spark, data_dir))


def sliced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI cards and their status colours for each saved slicer."""
    return slicers.build_cards_by_slicer(
        read_evaluations(spark, data_dir), read_slicers(spark, data_dir)
    )


def sliced_top_bottom_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten agents for each saved slicer."""
    return slicers.get_top_and_bottom_by_slicer(
        read_evaluations(spark, data_dir), read_slicers(spark, data_dir)
    )


def sliced_dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart data for the overview and quality pages, with targets and colours, for each saved slicer."""
    return slicers.build_charts_by_slicer(
        read_evaluations(spark, data_dir), read_slicers(spark, data_dir)
    )


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous calendar dimension spanning the years with evaluations."""
    return calendar.build_calendar_dimension(read_evaluations(spark, data_dir))
