"""The largest month-over-month changes in agent scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.operators.ordering import top_n
from gradewell.reports.runner import run_report

DEFAULT_MOVER_COUNT = 20


def biggest_movers(
    evaluations: DataFrame, limit: int = DEFAULT_MOVER_COUNT
) -> DataFrame:
    """Return the top `limit` rows of the `agent_monthly_change` report by absolute change, ranked from 1."""
    changes_df = run_report("agent_monthly_change", evaluations)
    sort_keys = [F.abs("qa_change").desc(), "agent", "team", "period"]
    return top_n(changes_df, sort_keys, limit, "list_rank").select(
        "list_rank", *changes_df.columns
    )
