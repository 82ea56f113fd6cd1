"""Export job for the management workbook tables."""

from pyspark.sql import DataFrame

from gradewell.analysis import agents, kpis
from gradewell.operators.filters import valid_rows
from gradewell.reports.runner import run_report
from gradewell.storage.releases import Release, publish


def export_workbook(evaluations: DataFrame, output: str) -> Release:
    """Publish the four sheets over the valid evaluations: `indicators`, `teams`, `agents` and `months`."""
    valid = valid_rows(evaluations)
    with publish(evaluations.sparkSession, output) as draft:
        draft.write_all(
            {
                "indicators": lambda: kpis.build_workbook_kpis(valid),
                "teams": lambda: run_report("team_dashboard", valid),
                "agents": lambda: agents.get_top_and_bottom_agents(
                    agents.eligible_agents(valid)
                ),
                "months": lambda: run_report("monthly_trend", valid),
            }
        )
    return draft
