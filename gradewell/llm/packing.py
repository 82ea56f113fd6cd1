"""Pack tokenized documents into fixed-length training sequences with few splits and little padding.

Texts are tokenized once and staged as pieces. Bin packing is planned on the histogram of piece lengths (see
`bin_plan`), and each piece is assigned a slot in the plan by its rank among pieces of the same length.
"""

import os
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gradewell.errors import ConfigurationError
from gradewell.llm import batches, corpus
from gradewell.llm.bin_plan import Bins, plan_bins
from gradewell.llm.tokenizing import Encoder, is_plain_byte_level_bpe
from gradewell.operators.skew import lookup_join
from gradewell.storage.scratch import checkpoint, stage

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "rank_in_task": pa.int64(),
    }
)
_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory) / name)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    The output columns are `doc_id`, `piece`, `start` (within the document), `length`, `ids`, `sequence_id` and `offset`.

    Each document is encoded as its token ids followed by `end_id`, stored in `ids` as little-endian uint32. Only
    documents longer than `capacity` are split: the first piece holds the remainder and all others are full. Sequence
    ids start at 0, and offsets are contiguous. Pieces of equal length are interchangeable and are assigned in input
    order. The tokenizer file is read only on the driver.

    A null or empty text is encoded as just `end_id`. Rows with null or duplicate ids are packed as separate
    documents. Extra columns are ignored, and empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = documents.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenize = partial(
        _tokenize_and_split,
        spark.sparkContext.broadcast(definition),
        is_plain_byte_level_bpe(definition),
        end_id,
        capacity,
    )
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        corpus.get_sanitized_text().alias("text"),
    )
    tokenized_df = batches.map_batches(
        texts, tokenize, from_arrow_schema(_PIECES_SCHEMA)
    )
    pieces = stage(tokenized_df.withColumn("task", spark_partition_id()))

    # Pieces are already ranked within each task, so even for a skewed length the window sums only one row per task.
    length_window = Window.partitionBy("length").orderBy("task")
    counts = pieces.groupBy("length", "task").count()
    counts = checkpoint(
        counts.withColumn("before", F.sum("count").over(length_window) - col("count"))
    )
    histogram = dict(counts.groupBy("length").sum("count").collect())
    placements = spark.createDataFrame(
        _build_placement_table(plan_bins(histogram, capacity))
    )

    # Full pieces hold most of the tokens but need just one count per task, which can nearly always be broadcast.
    full_pieces, short_pieces = (
        lookup_join(
            pieces.where(predicate),
            counts.where(predicate).drop("count"),
            ["length", "task"],
            "inner",
        )
        for predicate in (col("length") == capacity, col("length") < capacity)
    )
    ranked_df = full_pieces.unionByName(short_pieces).withColumn(
        "rank", col("before") + col("rank_in_task")
    )
    assigned_df = ranked_df.join(broadcast(placements), "length").where(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned_df.selectExpr(
        *_PIECES_SCHEMA.names[:-1],
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Group `pack_documents` output into one row per sequence: `ids`, `length`, and per-piece `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "length",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _tokenize_and_split(
    definition: Broadcast,
    by_fragment: bool,
    end_id: int,
    capacity: int,
    documents: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = Encoder(definition.value, by_fragment)
    running_counts = np.zeros(capacity + 1, np.int64)
    for batch in map(
        pa.concat_batches, batches.group_batches(documents, batches.VOCABULARY_BYTES)
    ):
        row_slices = batches.slice_by_bytes(batch["text"])
        for row_slice, (ids, offsets) in zip(
            row_slices,
            encoder.encode([batch["text"][row_slice] for row_slice in row_slices]),
        ):
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            n_full = np.diff(offsets) // capacity
            first_length = np.diff(offsets) % capacity + 1
            doc_indices = batches.offsets_to_segment_ids(
                batches.lengths_to_offsets(n_full + 1)
            )
            piece_indices = batches.concat_ranges(np.zeros_like(n_full), n_full + 1)
            length = np.where(piece_indices == 0, first_length[doc_indices], capacity)
            start = first_length[doc_indices] + piece_indices * capacity - length
            packed_ids = batches.from_utf8_buffers(
                ids.view(np.uint8), batches.lengths_to_offsets(length) * 4
            ).view(pa.binary())
            columns = [
                batch["doc_id"][row_slice].take(doc_indices),
                piece_indices,
                start,
                length,
                packed_ids,
                _assign_ranks_by_length(length, running_counts),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=_PIECES_SCHEMA)


def _assign_ranks_by_length(
    lengths: np.ndarray, running_counts: np.ndarray
) -> np.ndarray:
    """Rank pieces within each length, continuing from `running_counts`, which is updated in place."""
    counts = np.bincount(lengths, minlength=len(running_counts))
    ranks = np.empty_like(lengths)
    ranks[np.argsort(lengths, kind="stable")] = batches.concat_ranges(
        running_counts, counts
    )
    running_counts += counts
    return ranks


def _build_placement_table(bins: Bins) -> pa.Table:
    """Convert the packing plan to rank ranges per length. The table size depends on capacity, not on piece count."""
    rows, ranks, sequence_id = [], Counter(), 0
    for piece_lengths, count in sorted(bins.items(), reverse=True):
        offset = 0
        for length, group in groupby(piece_lengths):
            per_sequence = len(list(group))
            first_rank = ranks[length]
            ranks[length] += count * per_sequence
            rows.append(
                (length, first_rank, ranks[length], per_sequence, sequence_id, offset)
            )
            offset += length * per_sequence
        sequence_id += count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )
