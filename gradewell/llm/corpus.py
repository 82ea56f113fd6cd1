"""Read corpus tables and join results back to their source rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from gradewell.sources.tables import table_paths
from gradewell.storage import files

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Composite key that identifies a document even if `doc_id` is null or not unique. Only duplicate rows share a key.
DOCUMENT_KEY = ["doc_id", "text_hash"]

ROW_STRUCT = "row"

_SINGLE_SPLIT_BYTES = 128 * 2**20


def read(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(*table_paths(spark, location, name))


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read documents, repartitioning small inputs across all cores, as text processing costs far more than a shuffle."""
    df = read(spark, location, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    paths = table_paths(spark, location, "documents")
    if (
        len(df.inputFiles()) < parallelism
        and sum(files.size(spark, path) for path in paths) < _SINGLE_SPLIT_BYTES
    ):
        return df.repartition(parallelism)
    return df


def get_sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def get_document_key_columns() -> list[Column]:
    """Return the column expressions for `DOCUMENT_KEY`."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def join_documents(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two DataFrames on `DOCUMENT_KEY` using null-safe equality."""
    right = right.withColumnsRenamed({name: f"other_{name}" for name in DOCUMENT_KEY})
    join_conditions = [
        col(name).eqNullSafe(col(f"other_{name}")) for name in DOCUMENT_KEY
    ]
    return left.join(right, join_conditions, how).drop(
        *(f"other_{name}" for name in DOCUMENT_KEY)
    )


def nest_columns(df: DataFrame, *working_cols: Column) -> DataFrame:
    """Nest all input columns under `ROW_STRUCT` to avoid name collisions with `working_cols`."""
    return df.select(struct("*").alias(ROW_STRUCT), *working_cols)


def unnest_columns(
    nested_df: DataFrame, new_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by `nest_columns` and append `new_cols`, which replace any of the same name."""
    new_cols = new_cols or {}
    original_cols = {
        name: col(ROW_STRUCT)[name]
        for name in nested_df.schema[ROW_STRUCT].dataType.names
        if name.lower() not in new_cols
    }
    return nested_df.select(
        *(column.alias(name) for name, column in {**original_cols, **new_cols}.items())
    )
