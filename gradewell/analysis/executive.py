"""Metrics and text rendering for the executive report."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    lit,
    struct,
    when,
)

from gradewell import policy
from gradewell.analysis.agents import summarize_eligibility
from gradewell.analysis.correlation import SCORE_VS_CSAT
from gradewell.analysis.trends import compare_first_and_last_month
from gradewell.functions.bands import TARGETS, on_target
from gradewell.operators.reshape import combine_single_rows

# Maps each headline KPI to its (risk name, display title), ordered from most to least severe.
_RISKS = {
    "critical_error_rate": ("critical_error_rate", "Critical error rate"),
    "avg_qa_score": ("qa_score", "Quality score"),
    "pass_rate": ("pass_rate", "Pass rate"),
    "avg_csat": ("csat", "Customer satisfaction"),
}

KEY_FACTS = (
    "n_evaluations",
    "avg_qa_score",
    "pass_rate",
    "critical_error_rate",
    "avg_csat",
    "best_team",
    "best_team_score",
    "worst_team",
    "worst_team_score",
    "riskiest_process",
    "riskiest_process_rate",
    "eligible_agents",
    "agents_below_target",
    "score_change",
    "trend",
    "score_csat_r",
    "main_risk",
)


def executive_facts(
    headline: DataFrame,
    teams: DataFrame,
    processes: DataFrame,
    agents: DataFrame,
    months: DataFrame,
    correlations: DataFrame,
) -> DataFrame:
    """Combine the summary tables into one row with the `KEY_FACTS` and the other fields the report needs.

    Comparisons use rounded values, to match what the summary tables show. Ties are broken by name.
    """
    score = col("avg_qa_score")
    error_rate = col("critical_error_rate")
    best, worst = (
        F.min(struct(sort_key, "team", "n_evaluations")) for sort_key in (-score, score)
    )
    best_and_worst_teams = teams.agg(
        best["team"].alias("best_team"),
        best["n_evaluations"].alias("best_team_evaluations"),
        F.max(score).alias("best_team_score"),
        worst["team"].alias("worst_team"),
        worst["n_evaluations"].alias("worst_team_evaluations"),
        F.min(score).alias("worst_team_score"),
    )
    riskiest_process = processes.agg(
        F.min(struct(-error_rate, "process"))["process"].alias("riskiest_process"),
        F.max(error_rate).alias("riskiest_process_rate"),
    )
    score_csat_corr = correlations.filter(col("relationship") == SCORE_VS_CSAT).select(
        col("pearson_r").alias("score_csat_r"),
        col("interpretation").alias("score_csat_finding"),
    )
    facts = combine_single_rows(
        headline,
        best_and_worst_teams,
        riskiest_process,
        summarize_eligibility(agents),
        compare_first_and_last_month(months),
        score_csat_corr,
    )
    missed_targets = array_compact(
        array(*(when(~on_target(kpi), risk) for kpi, (risk, _) in _RISKS.items()))
    )
    return facts.withColumns(
        {
            "risks": missed_targets,
            "main_risk": coalesce(get(missed_targets, 0), lit("none")),
        }
    )


def render_report(facts: Row) -> str:
    """Render the executive report as plain text from the row produced by `executive_facts`."""
    sections = {"Indicators": _format_kpi_lines(facts)}
    if facts.n_evaluations:
        sections |= {
            "Findings": _format_finding_lines(facts),
            "Next steps": _format_next_steps(facts),
        }
    risk_titles = dict(_RISKS.values())
    sections["Main risk"] = [
        (
            f"{risk_titles[facts.main_risk]}."
            if facts.risks
            else "None: all four targets are met."
        )
    ]

    lines = [
        "EXECUTIVE REPORT ON CONTACT QUALITY",
        f"Based on {facts.n_evaluations:,} valid evaluations.",
    ]
    for title, items in sections.items():
        lines += ["", title, "-" * len(title), *(f"* {item}" for item in items)]
    return "\n".join(lines) + "\n"


def _format_kpi_lines(facts: Row) -> list[str]:
    lines = []
    for kpi, (risk, title) in _RISKS.items():
        value = "not available" if facts[kpi] is None else f"{facts[kpi]:.2f}"
        status = "MISSES" if risk in facts.risks else "MEETS"
        comparison = "under" if kpi == "critical_error_rate" else "at least"
        lines.append(
            f"{title}: {value}. {status} the target of {comparison} {TARGETS[kpi]:g}."
        )
    return lines


def _format_finding_lines(facts: Row) -> list[str]:
    trend_line = "One month of data is too little to show a trend."
    if facts.trend:
        trend_line = (
            f"The score is {facts.trend}: {facts.first_score:.2f} in {facts.first_period}, "
            f"{facts.last_score:.2f} in {facts.last_period} ({facts.score_change:+.2f})."
        )
    return [
        f"Best team: {facts.best_team} ({facts.best_team_score:.2f}, n = {facts.best_team_evaluations:,}).",
        f"Weakest team: {facts.worst_team} ({facts.worst_team_score:.2f}, n = {facts.worst_team_evaluations:,}).",
        f"Riskiest process: {facts.riskiest_process} ({facts.riskiest_process_rate:.2f}% with a critical error).",
        f"{facts.agents_below_target:,} of the {facts.eligible_agents:,} agents with at least "
        f"{policy.MIN_EVALUATIONS} evaluations are under the score target.",
        trend_line,
        f"Score against satisfaction: {facts.score_csat_finding}. This does not show that one causes the other.",
    ]


def _format_next_steps(facts: Row) -> list[str]:
    steps = []
    if facts.riskiest_process_rate >= policy.CRITICAL_RATE_LIMIT:
        steps.append(
            f"Review the procedure and the grading guide of {facts.riskiest_process}."
        )
    if facts.agents_below_target:
        steps.append(
            "Coach in the order of coaching_priority_list, after checking process_mix_adjusted_scores."
        )
    if facts.best_team_score > facts.worst_team_score:
        steps.append(
            f"Find out what {facts.worst_team} can take over from {facts.best_team}."
        )
    return [
        *steps,
        "Follow weekly_trend and calibration_alerts to catch a decline early.",
    ]
