"""Coaching priorities, with a focus process and a suggested mentor for each agent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from gradewell import policy
from gradewell.functions import exact
from gradewell.functions.measures import (
    build_measure_aggs_from_totals,
    build_total_aggs,
)
from gradewell.operators.filters import filter_non_null
from gradewell.operators.ordering import top_n_per_group, with_row_numbers
from gradewell.operators.skew import lookup_join
from gradewell.schema import AGENT_GROUP
from gradewell.storage.scratch import checkpoint


def rank_coaching_priorities(
    evaluations: DataFrame, min_evaluations: int = policy.MIN_EVALUATIONS
) -> DataFrame:
    """Rank eligible agents below the score target by their total shortfall across all evaluations.

    `focus_process` is the process with the agent's largest shortfall. `mentor` is the highest-scoring teammate
    who meets the target, if any. Ties are broken by name.
    """
    eligible = checkpoint(
        _aggregate_agents_with_focus_process(evaluations).filter(
            col("n_evaluations") >= min_evaluations
        )
    )
    is_below_target = col("avg_qa_score") < policy.SCORE_TARGET
    mentors = checkpoint(
        _get_top_two_agents_per_team(eligible.filter(~is_below_target))
    )

    shortfall_hundredths = F.round((policy.SCORE_TARGET - col("avg_qa_score")) * 100)
    mentor = when(col("best") == col("agent"), col("second_best")).otherwise(
        col("best")
    )
    agents_to_coach = lookup_join(
        eligible.filter(is_below_target), mentors, ["team"]
    ).withColumns(
        {
            "shortfall_points": shortfall_hundredths * col("n_evaluations") / 100,
            "mentor": mentor,
        }
    )
    return with_row_numbers(
        agents_to_coach, [desc("shortfall_points"), *AGENT_GROUP], "priority"
    ).select(
        *AGENT_GROUP,
        "n_evaluations",
        "avg_qa_score",
        "shortfall_points",
        "priority",
        "focus_process",
        "mentor"
    )


def _aggregate_agents_with_focus_process(evaluations: DataFrame) -> DataFrame:
    measures = ("n_evaluations", "avg_qa_score")
    process_totals = (
        filter_non_null(evaluations, "evaluation_score")
        .groupBy(*AGENT_GROUP, "process")
        .agg(*build_total_aggs(*measures))
    )
    surplus_micros = col("score_micros") - col("score_count") * (
        policy.SCORE_TARGET * exact.MICROS
    )
    focus_process = F.min(struct(surplus_micros, "process"))["process"]
    return process_totals.groupBy(*AGENT_GROUP).agg(
        *build_measure_aggs_from_totals(*measures, decimals=2),
        focus_process.alias("focus_process")
    )


def _get_top_two_agents_per_team(candidates: DataFrame) -> DataFrame:
    """Return each team's top two distinct agent names, so that no agent is assigned as their own mentor."""
    agent_scores = candidates.groupBy("team", "agent").agg(
        F.max("avg_qa_score").alias("score")
    )
    top_agents = top_n_per_group(
        agent_scores, ["team"], [desc("score"), "agent"], 2, "place"
    )
    return top_agents.groupBy("team").agg(
        F.max(when(col("place") == 1, col("agent"))).alias("best"),
        F.max(when(col("place") == 2, col("agent"))).alias("second_best"),
    )
