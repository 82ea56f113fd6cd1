"""Views over the valid evaluations that SQL reports can use beside `evaluations`.

Plain SQL can put a whole table in order only through a window that runs in one task, and it recomputes
a common table expression at each use. These views do that part with the distributed operators.
"""

import threading

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, when

from gradewell import policy
from gradewell.analysis import agents, rollups
from gradewell.analysis.trends import compute_monthly_scores
from gradewell.functions.bands import SCORE_BANDS, qa_category
from gradewell.functions.measures import (
    HEADLINE_MEASURES,
    build_measure_aggs,
    build_measure_aggs_from_totals,
)
from gradewell.operators.filters import filter_non_null, valid_rows
from gradewell.operators.ordering import (
    with_previous_row,
    with_row_numbers,
    with_running_totals,
)
from gradewell.storage.scratch import checkpoint


class Views:
    """Thread-safe registry of named views over one table. Each view is built once, on first access.

    With `shared=True`, the two rollups are materialized so that multiple reports can reuse them
    instead of each scanning the evaluations.
    """

    def __init__(self, evaluations: DataFrame, shared: bool = False):
        self.evaluations = evaluations
        self.valid = valid_rows(evaluations)
        self.shared = shared
        self._built: dict[str, DataFrame] = {}
        self._building = {name: threading.Lock() for name in VIEWS}

    def __getitem__(self, name: str) -> DataFrame:
        with self._building[name]:
            if name not in self._built:
                self._built[name] = VIEWS[name](self)
            return self._built[name]


def agent_totals(views: Views) -> DataFrame:
    """Return additive totals by agent, team, supervisor and month; see `rollups.rollup_by_agent`."""
    return rollups.rollup_by_agent(views.valid, reduced=views.shared)


def process_totals(views: Views) -> DataFrame:
    """Return additive totals by process, day and score band; see `rollups.rollup_by_process`."""
    return rollups.rollup_by_process(views.valid, reduced=views.shared)


def team_standings(views: Views) -> DataFrame:
    """Return each team's KPIs, unrounded `mean_score`, `score_band` and `team_rank` (highest score first)."""
    (mean_score,), kpi_aggs = build_measure_aggs_from_totals(
        "avg_qa_score"
    ), build_measure_aggs_from_totals(*HEADLINE_MEASURES, decimals=2)
    teams_df = (
        views["agent_totals"]
        .groupBy("team")
        .agg(*kpi_aggs, mean_score.alias("mean_score"))
    )
    ranked_df = with_row_numbers(
        teams_df, [desc_nulls_last("avg_qa_score"), "team"], "team_rank"
    )
    return ranked_df.withColumn("score_band", SCORE_BANDS.label(col("avg_qa_score")))


def eligible_agents(views: Views) -> DataFrame:
    """Return KPIs and `qa_category` for each (agent, team, supervisor) with enough evaluations to be ranked."""
    eligible_df = checkpoint(agents.eligible_agents(views["agent_totals"]))
    return eligible_df.withColumn("qa_category", qa_category(col("avg_qa_score")))


def agent_months(views: Views) -> DataFrame:
    """Return the mean score per (agent, month, team) with enough evaluations, and the agent's `prev_qa_score`."""
    monthly_df = compute_monthly_scores(views["agent_totals"], "agent", "team")
    active_df = monthly_df.filter(
        col("n_evaluations") >= policy.MIN_MONTHLY_EVALUATIONS
    )
    lagged_df = with_previous_row(
        active_df, ["agent", "period", "team"], ["agent", "avg_qa_score"], "before"
    )
    is_same_agent = col("before.agent").eqNullSafe(col("agent"))
    return lagged_df.withColumn(
        "prev_qa_score", when(is_same_agent, col("before.avg_qa_score"))
    ).drop("before")


def time_ranks(views: Views) -> DataFrame:
    """Return each distinct resolution time with `n_evaluations`, cumulative count `last_rank` and overall `n_total`."""
    time_col = "resolution_time_min"
    counts_df = (
        filter_non_null(views.valid, time_col)
        .groupBy(time_col)
        .agg(*build_measure_aggs("n_evaluations"))
    )
    return with_running_totals(
        counts_df,
        [time_col],
        {"last_rank": "n_evaluations"},
        overall={"n_total": "n_evaluations"},
    )


VIEWS = {
    view.__name__: view
    for view in (
        agent_totals,
        process_totals,
        team_standings,
        eligible_agents,
        agent_months,
        time_ranks,
    )
}
