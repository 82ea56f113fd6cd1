"""Predefined queries that run the corpus operators on a data directory with production settings.

They return digests instead of texts and token ids, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from gradewell.llm import chat
from gradewell.llm.corpus import read, read_documents
from gradewell.llm.decontamination import flag_contamination
from gradewell.llm.language import identify_languages, train_language_model
from gradewell.llm.packing import pack_documents, resolve_tokenizer_path
from gradewell.llm.personal_data import RECOGNIZERS, find_personal_data
from gradewell.llm.quality import score_quality
from gradewell.llm.repeated_spans import remove_repeated_spans
from gradewell.llm.sharding import assign_shards
from gradewell.llm.simhash import near_duplicate_groups
from gradewell.llm.toxicity import score_toxicity, train_toxicity
from gradewell.llm.words import WHITESPACE_CHARS

SHARDS = 8
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
REPEATED_WORDS = 35


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards of equal row counts, and report each document's size in bytes and checksum."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return assign_shards(read(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations, then hash the turns and loss-span text parsed back from the output.

    SHA-256 digests cannot be combined across segments, so each conversation is formatted as a single row.
    """
    formatted_df = chat.format_conversations(
        chat.with_text_parts(turns), turns_per_segment=None
    )
    parsed_df = formatted_df.select(
        "conv_id",
        chat.parse_turns(col("text")).alias("turns"),
        concat_ws(
            "", chat.extract_loss_span_texts(col("text"), col("loss_spans"))
        ).alias("trained"),
        length("text").cast("long").alias("formatted_chars"),
    )
    serialized_turns = transform(
        "turns",
        lambda turn: concat(turn["role"], lit("\n"), turn["content"], lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", serialized_turns), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return each piece's position, token `ids` and their checksum."""
    pieces_df = pack_documents(
        documents, resolve_tokenizer_path(TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece in the packed training sequences."""
    return training_pieces(read_documents(spark, data_dir)).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics, its quality probability and whether it passes the filter."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = score_quality(read_documents(spark, data_dir))
    return scored_df.select("doc_id", *stat_columns, "base_failed", "kept", "quality")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item, its coverage and the number of tiles."""
    flagged_df = flag_contamination(
        read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return flagged_df.withColumn("n_tiles", size("tiles")).drop("tiles")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest for the `definite` kinds."""

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ).alias(kind)

    kinds = [recognizer.kind for recognizer in RECOGNIZERS]
    definite_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.definite
    ]
    spans_df = find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id", *map(format_spans, kinds)
    )
    return spans_df.select(
        "doc_id",
        *(size(kind).cast("long").alias(f"n_{kind}") for kind in definite_kinds),
        sha2(concat_ws(",", *definite_kinds), 256).alias("base_sha256"),
        concat_ws(",", *kinds).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. A fifth of the labels are held out from training."""
    is_held_out = _in_fold(0, of=5)
    model = train_toxicity(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(~is_held_out),
    )
    scored_df = score_toxicity(read_documents(spark, data_dir), model).withColumn(
        "held_out", is_held_out
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language and language span count. A quarter of the documents are held out from training."""
    documents = read_documents(spark, data_dir).withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions_df = identify_languages(
        documents, train_language_model(documents.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", size("lang_spans").alias("n_spans")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in long repeated spans, and a digest of the remaining words."""
    cleaned_df = remove_repeated_spans(read_documents(spark, data_dir), REPEATED_WORDS)
    normalized_text = trim(
        regexp_replace("text", rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to the given fold, where `of` is the fold count. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
