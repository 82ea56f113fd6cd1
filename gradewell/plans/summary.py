"""Jobs that build the summary tables and the executive report from raw evaluations."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gradewell.analysis import agents, correlation, executive, kpis, teams
from gradewell.cleaning.steps import clean_evaluations
from gradewell.functions import exact
from gradewell.operators.reshape import union_all
from gradewell.quality.profile import quality_report, with_run_time
from gradewell.reports.runner import run_report
from gradewell.reports.views import Views
from gradewell.session import run_concurrently
from gradewell.storage.releases import Draft, Release, publish

QUALITY_TABLE = "Data Quality"

# Builders for the other seven summary workbook tables. Only the correlations need the unaggregated valid rows.
SUMMARY_TABLES: dict[str, Callable[[Views], DataFrame]] = {
    "KPIs": lambda views: kpis.build_scorecard(views["process_totals"]),
    "Team Analysis": lambda views: teams.team_performance(views["agent_totals"]),
    "Process Analysis": partial(run_report, "process_risk"),
    "Agent Analysis": lambda views: agents.compute_agent_performance(
        views["agent_totals"]
    ),
    "Monthly Trend": partial(run_report, "monthly_trend"),
    "Correlations": lambda views: correlation.summarize_correlations(views.valid),
    "QA Categories": lambda views: kpis.compute_category_distribution(
        views["process_totals"]
    ),
}


def export_summary(raw: DataFrame, output: str) -> Release:
    """Clean the raw evaluations and publish the eight summary workbook tables."""

    def write_analysis() -> None:
        views = Views(clean_evaluations(raw), shared=True)
        draft.write_all(
            {name: partial(build, views) for name, build in SUMMARY_TABLES.items()}
        )

    def write_quality() -> None:
        draft.write(QUALITY_TABLE, with_run_time(quality_report(raw)))

    with publish(raw.sparkSession, output) as draft:
        run_concurrently(raw.sparkSession, write_analysis, write_quality)
    return draft


def control_totals(release: Release) -> DataFrame:
    """Return each published summary table's row count and, if present, its `n_evaluations` and `avg_qa_score` sums."""

    def compute_totals(name: str) -> DataFrame:
        table = release.read(name)
        n_evaluations = (
            col("n_evaluations")
            if "n_evaluations" in table.columns
            else lit(None).cast("long")
        )
        score_micros = (
            exact.micros("avg_qa_score")
            if "avg_qa_score" in table.columns
            else lit(None).cast("double")
        )
        return table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.sum(n_evaluations).alias("evaluation_total"),
            (F.sum(score_micros) / exact.MICROS).alias("score_total"),
        )

    return union_all(map(compute_totals, [QUALITY_TABLE, *SUMMARY_TABLES]))


def write_executive_report(
    draft: Draft, views: Views, get_summary_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Write `executive_facts` and `executive_report.txt` from the summary tables, and return the facts."""
    facts = executive.executive_facts(
        headline=kpis.compute_headline_kpis(views["process_totals"]),
        teams=get_summary_table("Team Analysis"),
        processes=get_summary_table("Process Analysis"),
        agents=get_summary_table("Agent Analysis"),
        months=get_summary_table("Monthly Trend"),
        correlations=get_summary_table("Correlations"),
    )
    written_facts = draft.write("executive_facts", facts)
    draft.write_document(
        "executive_report.txt", executive.render_report(written_facts.first())
    )
    return written_facts


def report_to_executives(raw: DataFrame, output: str) -> Release:
    """Clean the raw evaluations and publish the executive report as a single-row table and as text."""
    views = Views(clean_evaluations(raw), shared=True)
    tables = run_concurrently(
        raw.sparkSession, *(partial(build, views) for build in SUMMARY_TABLES.values())
    )
    with publish(raw.sparkSession, output) as draft:
        write_executive_report(draft, views, dict(zip(SUMMARY_TABLES, tables)).get)
    return draft
