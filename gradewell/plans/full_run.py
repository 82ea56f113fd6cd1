"""End-to-end analysis pipeline, from CSV exports to the executive report."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gradewell.analysis import agents, charts, trends
from gradewell.cleaning.steps import clean_evaluations
from gradewell.models.satisfaction import fit_trend_line
from gradewell.operators.reshape import combine_single_rows
from gradewell.plans import intake
from gradewell.plans.summary import (
    QUALITY_TABLE,
    SUMMARY_TABLES,
    write_executive_report,
)
from gradewell.quality.profile import SCORE_METRIC
from gradewell.reports.views import Views
from gradewell.session import run_concurrently
from gradewell.storage.releases import Release, publish

logger = logging.getLogger(__name__)

# Additional tables built from the valid rows. The other chart tables are derived from the summary tables.
_DETAIL_TABLES: dict[str, Callable[[Views], DataFrame]] = {
    "daily_trend": lambda views: trends.compute_daily_trend(views["process_totals"]),
    "weekly_trend": lambda views: trends.compute_weekly_trend(views["process_totals"]),
    "chart_score_vs_csat_points": lambda views: charts.sample_for_scatter_plot(
        views.valid
    ),
    "chart_score_vs_csat_line": lambda views: fit_trend_line(views.valid),
    "chart_error_distribution": lambda views: charts.build_error_histogram(views.valid),
}

_RUN_SUMMARY_COLUMNS = (
    "raw_rows",
    "quality_score",
    "clean_rows",
    "valid_rows",
    "avg_qa_score",
    "pass_rate",
    "critical_error_rate",
    "avg_errors",
    "avg_csat",
    "avg_resolution_time",
    "n_teams",
    "n_processes",
    "n_agent_groups",
    "n_months",
)


def run_full_analysis(spark: SparkSession, exports: str, output: str) -> Release:
    """Read, profile, clean and analyse the CSV exports, and publish all outputs as one release.

    The release contains the parsed and rejected rows, the list of unread files, the quality report, the clean
    `evaluations` table, the eight summary tables, the daily and weekly trends, the `chart_*` tables, the executive
    report and `run_summary`. Each step reads the previous step's written output to avoid recomputation.
    """
    with publish(spark, output) as draft:
        logger.info("reading %s", exports)
        raw = intake.write_intake(draft, exports, seq_offset=0)

        logger.info("profiling and cleaning")
        quality_report, evaluations = run_concurrently(
            spark,
            lambda: intake.write_quality_report(draft, raw),
            lambda: draft.write("evaluations", clean_evaluations(raw)),
        )
        views = Views(evaluations, shared=True)

        logger.info("writing the summary tables")
        builders = {
            name: partial(build, views)
            for name, build in (SUMMARY_TABLES | _DETAIL_TABLES).items()
        }
        draft.write_all({**builders, QUALITY_TABLE: lambda: quality_report})

        logger.info("writing the chart tables and the executive report")
        run_concurrently(
            spark,
            lambda: draft.write_all(_summary_charts(draft)),
            lambda: write_executive_report(draft, views, draft.read),
        )
        draft.write("run_summary", _build_run_summary(draft))
    return draft


def _summary_charts(release: Release) -> dict[str, Callable[[], DataFrame]]:
    return {
        "chart_score_trend": lambda: charts.SCORE_TREND.rows(
            release.read("Monthly Trend")
        ),
        "chart_csat_trend": lambda: charts.CSAT_TREND.rows(
            release.read("Monthly Trend")
        ),
        "chart_score_by_team": lambda: charts.SCORE_BY_TEAM.rows(
            release.read("Team Analysis")
        ),
        "chart_critical_rate_by_process": lambda: charts.ERRORS_BY_PROCESS.rows(
            release.read("Process Analysis")
        ),
        "chart_top_and_bottom_agents": lambda: agents.get_top_and_bottom_agents(
            release.read("Agent Analysis").filter("eligible_for_ranking")
        ),
        "chart_category_distribution": lambda: release.read("QA Categories"),
    }


def _build_run_summary(release: Release) -> DataFrame:
    """Build a single row of audit metrics from the written tables."""

    def count_rows(table: str, alias: str) -> DataFrame:
        return release.read(table).agg(count("*").alias(alias))

    quality_score = release.read(QUALITY_TABLE).filter(col("metric") == SCORE_METRIC)
    return combine_single_rows(
        count_rows("evaluations_raw", "raw_rows"),
        quality_score.select(col("metric_value").cast("double").alias("quality_score")),
        count_rows("evaluations", "clean_rows"),
        release.read("executive_facts").withColumnRenamed(
            "n_evaluations", "valid_rows"
        ),
        count_rows("Team Analysis", "n_teams"),
        count_rows("Process Analysis", "n_processes"),
    ).select(*_RUN_SUMMARY_COLUMNS)
