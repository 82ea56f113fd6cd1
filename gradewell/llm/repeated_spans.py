"""Exact substring deduplication of long passages, using a compacted De Bruijn graph of the corpus.

Every window of `window` words is an edge of the graph, and every document is a walk along those edges.

1. Candidate filtering. Consecutive windows share an anchor (minimizer): their short n-gram with the smallest hash.
   Windows with a unique anchor cannot be duplicates, which prunes most of the corpus using a tenth of the rows.
2. Junction detection. The remaining edges are grouped by hash. An edge is a junction if its occurrences differ in
   the preceding or following word.
3. Compaction. The junctions are joined back to split the walks into non-branching paths. Such a path occurs in full
   wherever one of its edges does, so a passage of any length reduces to a few rows.
4. Verification. Each path is read from the text at its offsets, and is a duplicate only if another path has the
   same SHA-256. A collision between 64-bit edge hashes only causes an unnecessary split.

All counts use partial aggregation, so a passage can occur in any fraction of the documents. Lists are only collected
per document. Positions are word offsets, and `first` and `end` delimit the start offsets of a run of windows.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    collect_list,
    count,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from gradewell.llm import batches, corpus
from gradewell.llm.words import (
    Words,
    coverage_mask,
    mix64,
    rolling_hashes,
    split_on_whitespace,
)
from gradewell.operators.skew import filter_by_keys
from gradewell.session import overridden
from gradewell.storage.scratch import checkpoint, stage

# Marks the end of a document's last run of windows, regardless of document length.
_END_SENTINEL = 2**31 - 1

# Spark keeps shuffle files until their plan is garbage-collected. They can be deleted once the result is materialized.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_RUNS_SCHEMA = "array<struct<first: int, end: int>>"


def remove_repeated_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Return one row per document with `doc_id`, the remaining `text`, `n_words`, `n_removed` and the `removed` spans.

    A word is removed if it is part of a sequence of `window` words that also occurs at another position, in the same
    document or another. All occurrences are removed, and duplicates are detected on the original input. Words are
    compared exactly, ignoring the whitespace between them, and are removed along with their trailing whitespace.
    Spans are end-exclusive word offsets.

    Null texts become empty strings, and texts shorter than the window are unchanged. Ids do not affect matching and
    may be null or duplicated; duplicate rows count as repeats, so words are removed from both. Extra columns are
    ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    with overridden(documents.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
        regions_df = stage(
            _find_candidate_regions(documents, window).withColumn(
                "walk", monotonically_increasing_id()
            )
        )
    candidates_df = regions_df.filter("size(regions) > 0")

    walks_df = candidates_df.select("walk", "text", "regions")
    edges_df = batches.flat_map_rows(
        walks_df,
        partial(_hash_windows_with_context, window=window),
        ["walk"],
        "place int, edge long, context long",
    )
    branch_flags_df = edges_df.groupBy("edge").agg(
        (F.min("context") != F.max("context")).alias("branches")
    )
    junctions_df = checkpoint(branch_flags_df.filter("branches").select("edge"))
    junction_positions_df = filter_by_keys(edges_df.drop("context"), junctions_df)
    walks_with_splits_df = walks_df.join(
        junction_positions_df.groupBy("walk").agg(collect_list("place").alias("cuts")),
        "walk",
        "left",
    )

    paths_df = batches.flat_map_rows(
        walks_with_splits_df,
        partial(_find_paths_and_junctions, window=window),
        ["walk"],
        "first int, end int, digest binary",
    )
    verified_df = candidates_df.join(
        _find_unique_runs(paths_df, "digest", ["walk"]), "walk", "left"
    )

    combined_df = verified_df.unionByName(
        regions_df.filter("size(regions) = 0"), allowMissingColumns=True
    )
    output_schema = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    return batches.flat_map_rows(
        combined_df.drop("walk"),
        partial(_remove_repeated_windows, window=window),
        ["doc_id"],
        output_schema,
    )


def _find_candidate_regions(documents: DataFrame, window: int) -> DataFrame:
    """Return each document with its candidate `regions`: the runs of windows whose anchors are not unique."""
    texts_df = documents.select(
        *corpus.get_document_key_columns(), corpus.get_sanitized_text().alias("text")
    )
    runs_df = batches.flat_map_rows(
        texts_df,
        partial(_find_anchor_runs, window=window),
        corpus.DOCUMENT_KEY,
        "first int, end int, anchor long",
    )
    joined_df = corpus.join_documents(
        texts_df, _find_unique_runs(runs_df, "anchor", corpus.DOCUMENT_KEY), "left"
    )
    unique_runs = coalesce("once", array().cast(_RUNS_SCHEMA))
    gaps = arrays_zip(
        array_prepend(unique_runs["end"], 0),
        array_append(unique_runs["first"], _END_SENTINEL),
    ).cast(_RUNS_SCHEMA)
    return joined_df.select(
        "doc_id",
        "text",
        F.filter(gaps, lambda gap: gap["first"] < gap["end"]).alias("regions"),
    )


def _find_unique_runs(
    runs_df: DataFrame, key: str, doc_key_columns: list[str]
) -> DataFrame:
    """Collect each document's runs with a globally unique `key` into the sorted array column `once`.

    For a unique key, the aggregation itself yields the run's location, so hot keys are never joined.
    """
    location_aggs = [
        F.min(name).alias(name) for name in (*doc_key_columns, "first", "end")
    ]
    unique_df = (
        runs_df.groupBy(key)
        .agg(count("*").alias("uses"), *location_aggs)
        .filter("uses = 1")
    )
    return unique_df.groupBy(*doc_key_columns).agg(
        sort_array(collect_list(struct("first", "end"))).alias("once")
    )


def _find_anchor_runs(batch: pa.RecordBatch, window: int) -> tuple:
    """Return the runs of windows that share an anchor occurrence. Ties within a window go to the leftmost n-gram."""
    words = split_on_whitespace(batch["text"])
    ngram_size = (window + 2) // 3
    min_hashes = ngram_hashes = rolling_hashes(words.hashes(), ngram_size)
    width = 1
    ngrams_per_window = window - ngram_size + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    starts, doc_indices = words.windows(window)
    anchors = min_hashes[starts]
    positions = starts - words.bounds[doc_indices]
    prev_anchors = np.roll(anchors, 1)
    run_starts = np.flatnonzero(
        (positions == 0)
        | (anchors != prev_anchors)
        | (ngram_hashes[starts - 1] == prev_anchors)
    )
    ends = np.roll(positions[run_starts], -1)
    return (
        doc_indices[run_starts],
        positions[run_starts],
        np.where(ends == 0, _END_SENTINEL, ends),
        anchors[run_starts].view(np.int64),
    )


def _hash_windows_with_context(batch: pa.RecordBatch, window: int) -> tuple:
    """Return each candidate window's position, its hash and a hash of the adjacent words, if any."""
    words = split_on_whitespace(batch["text"])
    word_hashes = words.hashes()
    starts = np.flatnonzero(_window_start_mask(words, batch["regions"], window))
    doc_indices = batches.offsets_to_segment_ids(words.bounds)[starts]
    prev_hashes = word_hashes[starts - 1] * (starts > words.bounds[doc_indices])
    next_hashes = word_hashes.take(starts + window, mode="clip") * (
        starts + window < words.bounds[doc_indices + 1]
    )
    edge_hashes = rolling_hashes(word_hashes, window)[starts]
    return (
        doc_indices,
        starts - words.bounds[doc_indices],
        edge_hashes.view(np.int64),
        (mix64(prev_hashes) + next_hashes).view(np.int64),
    )


def _find_paths_and_junctions(batch: pa.RecordBatch, window: int) -> tuple:
    """Split the candidate regions into junctions and the paths between them, and return each with its digest."""
    words = split_on_whitespace(batch["text"])
    junctions = (
        words.bounds[_list_parent_indices(batch["cuts"])]
        + batch["cuts"].flatten().to_numpy()
    )
    starts, ends = _find_runs(
        _window_start_mask(words, batch["regions"], window),
        np.append(junctions, junctions + 1),
    )
    doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    digests = [
        hashlib.sha256(passage).digest()
        for passage in words.joined(starts, ends + window - 1)
    ]
    return (
        doc_indices,
        starts - words.bounds[doc_indices],
        ends - words.bounds[doc_indices],
        pa.array(digests, pa.binary()),
    )


def _remove_repeated_windows(batch: pa.RecordBatch, window: int) -> tuple:
    """Remove the words of every window that is in a candidate region but not on a unique path."""
    words = split_on_whitespace(batch["text"])
    is_candidate, is_unique = (
        _window_start_mask(words, batch[column], window)
        for column in ("regions", "once")
    )
    duplicate_starts = np.flatnonzero(is_candidate & ~is_unique)
    starts, ends = _find_runs(
        coverage_mask(len(is_candidate), duplicate_starts, duplicate_starts + window),
        words.bounds,
    )
    span_offsets = np.searchsorted(starts, words.bounds)
    doc_indices = batches.offsets_to_segment_ids(span_offsets)

    text_bytes, byte_offsets = batches.to_utf8_buffers(batch["text"])
    byte_starts = words.sources[starts] - doc_indices
    byte_ends = np.where(
        ends < words.bounds[doc_indices + 1],
        words.sources.take(ends, mode="clip") - doc_indices,
        byte_offsets[doc_indices + 1],
    )
    remaining_bytes = np.delete(
        text_bytes, batches.concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    texts = batches.from_utf8_buffers(
        remaining_bytes,
        byte_offsets
        - batches.lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    spans = batches.to_struct_array(
        start=starts - words.bounds[doc_indices], end=ends - words.bounds[doc_indices]
    )
    n_removed = batches.sum_segments(ends - starts, span_offsets)
    return (
        np.arange(len(batch)),
        texts,
        words.counts,
        n_removed,
        batches.to_list_array(spans, span_offsets),
    )


def _find_runs(
    mask: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the runs of true values in `mask`, splitting before each split point."""
    mask = np.append(mask, False)
    is_boundary = np.diff(mask, prepend=False)
    is_boundary[split_points] = True
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(mask[boundaries])
    return boundaries[start_indices], boundaries[start_indices + 1]


def _window_start_mask(words: Words, runs: pa.Array, window: int) -> np.ndarray:
    """Return a mask of the words that start a window in one of their document's `runs`."""
    doc_indices = _list_parent_indices(runs)
    n_windows = np.maximum(words.counts - window + 1, 0)[doc_indices]
    starts, ends = (
        words.bounds[doc_indices] + np.minimum(field.to_numpy(), n_windows)
        for field in runs.flatten().flatten()
    )
    return coverage_mask(words.bounds[-1], starts, ends)


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    return batches.offsets_to_segment_ids(
        batches.lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    )
