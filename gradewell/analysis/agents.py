"""Agent-level KPIs, rankings and rolling scores.

Agent cardinality grows with the data, so nothing here sorts or collects all agents in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    sqrt,
    stddev_samp,
    when,
)

from gradewell import policy
from gradewell.analysis import rollups
from gradewell.analysis.process_mix import compute_mix_adjusted_scores
from gradewell.functions import exact
from gradewell.functions.bands import SCORE_BANDS
from gradewell.functions.measures import (
    HEADLINE_MEASURES,
    build_measure_aggs,
    resolve_measure_aggs,
)
from gradewell.operators.filters import filter_non_null
from gradewell.operators.history import with_running_and_rolling_sums
from gradewell.operators.ordering import top_n
from gradewell.schema import AGENT_GROUP
from gradewell.storage.scratch import checkpoint

# Critical z value for a two-sided 95% confidence interval.
_Z_95 = 1.96


def compute_agent_performance(
    evaluations: DataFrame, min_evaluations: int = policy.MIN_EVALUATIONS
) -> DataFrame:
    """Compute KPIs per agent, team and supervisor, with ranking eligibility and below-target flags."""
    kpi_aggs = resolve_measure_aggs(
        evaluations,
        *HEADLINE_MEASURES,
        "total_errors",
        "avg_errors",
        "critical_errors",
        decimals=2,
    )
    flags = {
        "eligible_for_ranking": col("n_evaluations") >= min_evaluations,
        "qa_below_target": coalesce(
            col("avg_qa_score") < policy.SCORE_TARGET, lit(False)
        ),
    }
    return evaluations.groupBy(*AGENT_GROUP).agg(*kpi_aggs).withColumns(flags)


def summarize_eligibility(agents: DataFrame) -> DataFrame:
    """Count total, eligible, and eligible but below-target agents in the output of `compute_agent_performance`."""
    return agents.agg(
        count("*").alias("n_agent_groups"),
        count_if("eligible_for_ranking").alias("eligible_agents"),
        count_if(col("eligible_for_ranking") & col("qa_below_target")).alias(
            "agents_below_target"
        ),
    )


def eligible_agents(
    evaluations: DataFrame, min_evaluations: int = policy.MIN_EVALUATIONS
) -> DataFrame:
    """Compute KPIs over scored evaluations for agents who have at least `min_evaluations` of them."""
    agent_kpis = (
        rollups.filter_scored(evaluations)
        .groupBy(*AGENT_GROUP)
        .agg(*resolve_measure_aggs(evaluations, *HEADLINE_MEASURES, decimals=2))
    )
    return agent_kpis.filter(col("n_evaluations") >= min_evaluations)


def get_top_and_bottom_agents(
    eligible: DataFrame, n: int = policy.LIST_LENGTH
) -> DataFrame:
    """Return the 'top' and 'bottom' `n` eligible agents, ranked by rounded mean score and then by name.

    Bottom ranks are derived from the total agent count, which avoids a global sort.
    """
    leaderboard = checkpoint(eligible.select(*AGENT_GROUP, *HEADLINE_MEASURES))
    top = top_n(leaderboard, [desc("avg_qa_score"), *AGENT_GROUP], n, "place")
    bottom = top_n(leaderboard, ["avg_qa_score", *map(desc, AGENT_GROUP)], n, "place")
    bottom_global_rank = leaderboard.agg(count("*")).scalar() + 1 - col("place")
    return (
        top.select(
            lit("top").alias("list_name"),
            col("place").alias("global_rank"),
            *leaderboard.columns,
        )
        .union(bottom.select(lit("bottom"), bottom_global_rank, *leaderboard.columns))
        .withColumn("score_band", SCORE_BANDS.label(col("avg_qa_score")))
    )


def compute_mix_adjusted_agent_scores(
    evaluations: DataFrame, min_evaluations: int = policy.MIN_EVALUATIONS
) -> DataFrame:
    """Compute scores adjusted for process mix, for agents with at least `min_evaluations` across all teams."""
    return compute_mix_adjusted_scores(evaluations, "agent").filter(
        col("n_evaluations") >= min_evaluations
    )


def compute_score_confidence_intervals(
    evaluations: DataFrame, min_evaluations: int = policy.MIN_EVALUATIONS
) -> DataFrame:
    """Compute a 95% confidence interval for each eligible agent's mean score and compare it with the target.

    `standing` is 'below' or 'meets' only if the entire interval is on that side of the target, otherwise 'unclear'.
    The interval uses the normal approximation, which needs about 30 evaluations. Values are not rounded.
    """
    score = col("avg_qa_score")
    margin = col("margin")
    target = policy.SCORE_TARGET
    standard_error = stddev_samp("evaluation_score") / sqrt(count("*"))
    target_status = when(score + margin < target, "below").when(
        score - margin >= target, "meets"
    )
    return (
        filter_non_null(evaluations, "evaluation_score")
        .groupBy(*AGENT_GROUP)
        .agg(
            *build_measure_aggs("n_evaluations", "avg_qa_score"),
            (_Z_95 * standard_error).alias("margin"),
        )
        .filter(col("n_evaluations") >= min_evaluations)
        .withColumn("standing", target_status.otherwise("unclear"))
    )


def compute_rolling_scores(
    evaluations: DataFrame, window_size: int = policy.MIN_EVALUATIONS
) -> DataFrame:
    """Compute each agent's cumulative and rolling mean score at every evaluation.

    The rolling mean is null until the agent has `window_size` evaluations. An agent's evaluations are ordered
    by date and then id, across teams. Values are not rounded.
    """
    id_cols = ["evaluation_id", "agent", "eval_date"]
    scored = filter_non_null(
        evaluations, "evaluation_id", "evaluation_score", "eval_date"
    )
    scores = scored.select(
        *id_cols, exact.micros("evaluation_score").alias("score_micros")
    )
    row_number = col("place")
    return with_running_and_rolling_sums(
        scores, "agent", ["eval_date", "evaluation_id"], "score_micros", window_size
    ).select(
        *id_cols,
        row_number.alias("evaluation_no"),
        exact.mean(col("running_sum"), row_number).alias("score_to_date"),
        when(
            row_number >= window_size, exact.mean(col("rolling_sum"), lit(window_size))
        ).alias("rolling_score"),
    )
