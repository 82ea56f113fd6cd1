"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`. Its output is written as Parquet under `spark.checkpoint.dir`
and read back by the next stage, so losing an executor only recomputes part of one stage. Every stage except the
last returns a subset of its input rows with all input columns. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from gradewell.llm import corpus, queries
from gradewell.llm.decontamination import drop_contaminated
from gradewell.llm.language import filter_by_language_score, train_language_model
from gradewell.llm.personal_data import redact_personal_data
from gradewell.llm.simhash import drop_near_duplicates
from gradewell.storage.scratch import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on rows labelled with `lang` and keep the documents it classifies confidently.

    Texts that are null or contain no letters are dropped. A null `lang` does not exclude a row, unless all rows
    are unlabelled.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate cluster and one copy of duplicate rows."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the `benchmark` table. Null texts are kept."""
    return drop_contaminated(docs, corpus.read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and null texts stay null."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows, treating null text as empty, and return each chunk with its ids and position.

    `assemble_sequences` turns the result into one row per training sequence.
    """
    return queries.training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the output of the final stage."""
    docs = corpus.read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
