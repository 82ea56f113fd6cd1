"""Per-agent metrics and watchlist status, updated incrementally as clean evaluations arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_date, when
from pyspark.sql.streaming import StreamingQuery

from gradewell import policy
from gradewell.functions.measures import build_measure_aggs
from gradewell.operators.filters import filter_non_null, valid_rows
from gradewell.storage.keyed import KeyedTable
from gradewell.storage.releases import Draft
from gradewell.streaming import runner

# State holds one row per agent, which would outgrow the default on-heap state store.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_agent_watchlist(
    evaluations: DataFrame,
    output: str,
    interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Maintain `agent_standings` with one row per agent; `changed_agents` holds the latest batch's updates.

    `partitions` sets the number of state partitions and table buckets. It defaults to
    `spark.sql.shuffle.partitions` and cannot change after the first run.
    """
    partitions = partitions or int(
        evaluations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    table = KeyedTable("agent_standings", "agent", buckets=partitions)

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        table.upsert(draft, draft.write("changed_agents", batch))

    settings = {**_ROCKSDB_SETTINGS, "spark.sql.shuffle.partitions": str(partitions)}
    standings = agent_standings(evaluations)
    return runner.start(
        standings,
        output,
        upsert_batch,
        output_mode="update",
        interval=interval,
        settings=settings,
    )


def agent_standings(evaluations: DataFrame) -> DataFrame:
    """Aggregate each agent's score, critical errors and latest team, and flag eligible agents below target."""
    current_team = F.min(struct(-unix_date("eval_date"), "team"))["team"]
    on_watchlist = (col("n_evaluations") >= policy.MIN_EVALUATIONS) & (
        col("avg_qa_score") < policy.SCORE_TARGET
    )
    return (
        filter_non_null(valid_rows(evaluations), "evaluation_score", "eval_date")
        .groupBy("agent")
        .agg(
            current_team.alias("current_team"),
            *build_measure_aggs(
                "n_evaluations", "avg_qa_score", "critical_errors", decimals=2
            ),
            F.max(when(col("critical_error") == "Yes", col("eval_date"))).alias(
                "last_critical_date"
            ),
            F.max("eval_date").alias("last_eval_date"),
        )
        .withColumn("on_watchlist", on_watchlist)
    )
