"""Streaming ingestion that stores one validated record per evaluation id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from gradewell.functions import rules
from gradewell.operators.dedup import keep_first
from gradewell.storage.keyed import KeyedTable
from gradewell.storage.releases import Draft
from gradewell.streaming import runner

RECORDS_TABLE = KeyedTable("validated_records", "evaluation_id")


def start_validated_ingest(
    raw: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `validated_records` with each id's first row by `ingest_seq`, even if rows arrive out of order.

    Rows are deduplicated against the stored table, so no state store has to hold every id.
    """
    return runner.start(raw, output, apply_batch, interval=interval)


def apply_batch(draft: Draft, raw: DataFrame) -> None:
    """Merge a batch of raw rows into the stored records."""
    RECORDS_TABLE.merge(draft, deduplicate_and_validate(raw), is_earlier_than)


def deduplicate_and_validate(raw: DataFrame) -> DataFrame:
    """Return the first row per id, values unchanged, with a `row_state` of 'valid', 'needs_csat' or 'invalid'.

    Imputing satisfaction requires medians over all rows, so it is left to the batch cleaning job.
    """
    csat = "customer_satisfaction"
    state = (
        when(~rules.is_valid(may_lack=csat), "invalid")
        .when(isnull(csat), "needs_csat")
        .otherwise("valid")
    )
    records = keep_first(
        raw.drop("batch_id", "received_at"), "evaluation_id", "ingest_seq"
    )
    return records.withColumn("row_state", state)


def is_earlier_than(stored: Column) -> Column:
    """Return whether a row precedes the stored row in export order (`ingest_seq`)."""
    return col("ingest_seq") < stored["ingest_seq"]
