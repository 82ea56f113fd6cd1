"""Near-duplicate detection using the Hamming distance between SimHash fingerprints, with pigeonring filtering.

The 64 bits form a ring of `max_distance + 1` segments. If two fingerprints are within `max_distance`, there is a
start segment from which every chain of `n` consecutive segments differs in at most `n - 1` bits (Qin and Xiao,
2018). The bucket keys enforce this bound for the first segments of the chain, and the remaining segments are checked
on each candidate pair before its full distance. The filter has no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
)

from gradewell.functions.sizing import broadcast_if_small
from gradewell.llm import batches, corpus
from gradewell.llm.components import find_connected_components
from gradewell.llm.words import split_on_whitespace
from gradewell.operators.reshape import stack_rows
from gradewell.operators.skew import lookup_join
from gradewell.storage.scratch import checkpoint, stage

HASH_SEED = 42

# Buckets with more fingerprints than this are split into blocks. Each comparison covers at most two blocks.
BLOCK_FINGERPRINTS = 4096


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id`, `group_size` and `is_first` for each document.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. `component_id` is the
    smallest `doc_id` in the connected component, and is null only if all its ids are null. `is_first` marks the
    group's representative, ordering by `doc_id` (nulls last) and then `text_hash`. Duplicate rows are preserved
    and each counts towards `group_size`. Null, empty and blank texts have fingerprint 0 and form one group.
    Extra columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 6:
        raise ValueError(
            "shingles need at least one word, and the distance must be from 0 to 6 bits"
        )
    fingerprint = batches.map_texts(
        partial(fingerprints, shingle_words=shingle_words),
        corpus.get_sanitized_text(),
        "long",
    )
    fingerprinted = stage(
        documents.select(
            *corpus.get_document_key_columns(), fingerprint.alias("fingerprint")
        )
    )
    roots = find_connected_components(
        close_fingerprints(fingerprinted, max_distance)
    ).toDF("fingerprint", "root")
    grouped = lookup_join(fingerprinted, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )

    sort_key = struct(isnull("doc_id").alias("has_no_id"), *corpus.DOCUMENT_KEY)
    groups = grouped.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    first_key_columns = [
        col("first")[name].alias(f"first_{name}") for name in corpus.DOCUMENT_KEY
    ]
    duplicate_groups = checkpoint(
        groups.filter("group_size > 1").select("root", "group_size", *first_key_columns)
    )
    return lookup_join(grouped, duplicate_groups, ["root"]).select(
        *corpus.DOCUMENT_KEY,
        "fingerprint",
        coalesce("first_doc_id", "doc_id").alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        expr(
            "first_text_hash IS NULL OR doc_id <=> first_doc_id AND text_hash = first_text_hash"
        ).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one copy of the first document in each of the `near_duplicate_groups`, with all its columns."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    duplicate_keys = checkpoint(
        groups.groupBy(*corpus.DOCUMENT_KEY, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    rows = corpus.nest_columns(documents, *corpus.get_document_key_columns())
    deduplicated = corpus.join_documents(
        rows,
        broadcast_if_small(duplicate_keys.select(*corpus.DOCUMENT_KEY)),
        "left_anti",
    )

    repeated_first_keys = duplicate_keys.filter("is_first").select(*corpus.DOCUMENT_KEY)
    if not repeated_first_keys.isEmpty():
        copies = corpus.join_documents(
            rows, broadcast_if_small(repeated_first_keys), "left_semi"
        )
        representatives = copies.groupBy(*corpus.DOCUMENT_KEY).agg(
            min_by(corpus.ROW_STRUCT, to_json(corpus.ROW_STRUCT)).alias(
                corpus.ROW_STRUCT
            )
        )
        deduplicated = deduplicated.unionByName(representatives)
    return corpus.unnest_columns(deduplicated)


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: a bit is set if it is set in the XXH64 of more than half of the shingles.

    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingle_starts = batches.concat_ranges(words.bounds[:-1], shingle_counts)
    shingles = words.joined(
        shingle_starts, shingle_starts + np.repeat(widths, shingle_counts)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(shingle_starts),
    )

    non_empty = np.flatnonzero(shingle_counts)
    offsets = batches.lengths_to_offsets(shingle_counts)[non_empty]
    result = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, offsets)
        result[non_empty[2 * votes > shingle_counts[non_empty]]] |= np.uint64(1 << bit)
    return pa.array(result.view(np.int64))


def close_fingerprints(
    fingerprinted: DataFrame, max_distance: int, n_key_segments: int | None = None
) -> DataFrame:
    """Return edges that give the same connected components as all `fingerprint` pairs within `max_distance`.

    Fingerprints are deduplicated first, and a cluster yields an edge per member rather than per pair.
    `n_key_segments` is the number of chain segments in the bucket keys. It only affects performance, and defaults
    to the smallest value at which unrelated fingerprints rarely share a key.
    """
    distinct = checkpoint(fingerprinted.select("fingerprint").distinct())
    key_masks = chain_keys(
        max_distance,
        n_key_segments or _choose_key_segment_count(max_distance, distinct.count()),
    )
    literals = [
        (start, expr(f"{np.uint64(mask).view(np.int64)}L")) for start, mask in key_masks
    ]
    bucketed = distinct.select(
        "fingerprint", stack_rows(["start", "bits"], literals)
    ).selectExpr(
        "fingerprint", "start", "xxhash64(start, bits, fingerprint & bits) AS bucket"
    )

    block_counts = bucketed.groupBy("bucket").agg(
        _block_count(F.count("*")).alias("blocks")
    )
    skewed_buckets = checkpoint(block_counts.filter("blocks > 1"))
    if skewed_buckets.isEmpty():
        return _find_links_within_cells(bucketed, col("bucket"), max_distance)

    with_block_counts = lookup_join(bucketed, skewed_buckets, ["bucket"]).fillna(
        {"blocks": 1}
    )
    block_key = expr("xxhash64(bucket, pmod(xxhash64(bucket, fingerprint), blocks))")
    components = find_connected_components(
        _find_links_within_cells(with_block_counts, block_key, max_distance)
    ).toDF("fingerprint", "root")
    members = lookup_join(
        with_block_counts.filter("blocks > 1").drop("blocks"),
        components,
        ["fingerprint"],
    )
    members = checkpoint(members.withColumn("root", coalesce("root", "fingerprint")))
    return _find_links_within_cells(
        assign_block_pairs(members), col("cell"), max_distance
    ).union(components)


def assign_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate the members of skewed buckets into one `cell` per pair of blocks that could still add an edge.

    `root` identifies each member's component so far. Skew comes from a cluster of near-duplicates, so nearly all
    members of a bucket already belong to its largest component (`core`). Only members outside the core need to be
    compared with the rest, so the cost is the bucket size times `stray_blocks` rather than the total block count.
    """
    component_sizes = members.groupBy("bucket", "root").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "root"))["root"].alias("core"),
        _block_count(F.max("count")).alias("core_blocks"),
        _block_count(F.sum("count") - F.max("count")).alias("stray_blocks"),
    )
    block_pairs = lookup_join(
        members, checkpoint(buckets.filter("stray_blocks > 0")), ["bucket"], "inner"
    ).selectExpr(
        "*",
        "if(root = core, stray_blocks + pmod(hash(fingerprint), core_blocks), pmod(hash(fingerprint), stray_blocks))"
        " AS own",
        "explode(sequence(0, stray_blocks + if(root = core, 0, core_blocks) - 1)) AS met",
    )
    return block_pairs.selectExpr(
        "xxhash64(bucket, least(own, met), greatest(own, met)) AS cell",
        "start",
        "fingerprint",
    )


def _block_count(n_fingerprints: Column) -> Column:
    return ceil(n_fingerprints / BLOCK_FINGERPRINTS)


def _find_links_within_cells(
    bucketed: DataFrame, cell: Column, max_distance: int
) -> DataFrame:
    """Return edges between near-duplicate fingerprints in the same `cell`."""
    cells = bucketed.select(cell.alias("cell"), "start", "fingerprint")
    partitioned = cells.repartition("cell").sortWithinPartitions("cell", "fingerprint")
    return partitioned.mapInArrow(
        partial(_link_cells, chains=_chain_masks(max_distance)),
        "member long, root long",
    )


def chain_keys(max_distance: int, n_key_segments: int) -> list[tuple[int, int]]:
    """Return the `(start segment, bit mask)` pairs that define the bucket keys.

    Fingerprints with a valid chain from a start segment are equal under at least one of its masks. A chain's `n`-th
    differing bit cannot occur before segment `n` (zero-based), so each mask excludes `n_key_segments - 1` half
    segments that satisfy this constraint and covers the rest of the chain.
    """
    half_masks = _half_segment_masks(max_distance)
    chain = range(2 * n_key_segments)
    return [
        (
            start,
            sum(
                half_masks[(2 * start + half) % len(half_masks)]
                for half in chain
                if half not in excluded
            ),
        )
        for start in range(max_distance + 1)
        for excluded in combinations(chain, n_key_segments - 1)
        if all(half // 2 >= nth for nth, half in enumerate(excluded, start=1))
    ]


def _half_segment_masks(max_distance: int) -> list[int]:
    count = 2 * (max_distance + 1)
    return [
        2 ** (64 * (half + 1) // count) - 2 ** (64 * half // count)
        for half in range(count)
    ]


def _choose_key_segment_count(max_distance: int, n_fingerprints: int) -> int:
    n_segments = max_distance + 1
    candidates = (
        count
        for count in range(1, n_segments)
        if 2 ** (32 * (count + 1) / n_segments) >= n_fingerprints
    )
    return next(candidates, n_segments)


def _chain_masks(max_distance: int) -> np.ndarray:
    """Return the bit mask of each chain, indexed by its allowed number of differing bits and its start segment."""
    segment_masks = (
        np.array(_half_segment_masks(max_distance), np.uint64)
        .reshape(-1, 2)
        .sum(axis=1)
    )
    return np.cumsum(
        [np.roll(segment_masks, -shift) for shift in range(len(segment_masks))], axis=0
    )


def _link_cells(
    sorted_batches: Iterator[pa.RecordBatch], chains: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each cell, buffering a batch's last cell because it may continue in the next batch."""
    buffer = np.empty((3, 0), np.int64)
    for batch in sorted_batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_cell_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield _link_by_bfs(*buffer[:, :last_cell_start], chains)
        buffer = buffer[:, last_cell_start:]
    yield _link_by_bfs(*buffer, chains)


def _link_by_bfs(
    cells: np.ndarray, starts: np.ndarray, unvisited: np.ndarray, chains: np.ndarray
) -> pa.RecordBatch:
    """Run a breadth-first search vectorized over all cells, linking each fingerprint to its search root.

    In each iteration, every cell compares one pivot with its unvisited members. These run out quickly in a cluster
    of near-duplicates, so this is far cheaper than comparing all pairs. A cell is identified by the index of its
    first row, which is also the offset of its pivot queue.
    """
    cells = np.searchsorted(cells, cells)
    queue, pivots, roots = (np.zeros_like(unvisited) for _ in range(3))
    heads = np.arange(len(cells))
    tails = np.arange(len(cells))
    edges = [np.empty((2, 0), np.int64)]
    while len(cells):
        cell_offsets = np.flatnonzero(np.diff(cells, prepend=-1))
        active_cells = cells[cell_offsets]
        has_queued = heads[active_cells] < tails[active_cells]
        pivots[active_cells] = np.where(
            has_queued, queue[heads[active_cells]], unvisited[cell_offsets]
        )
        roots[active_cells[~has_queued]] = unvisited[cell_offsets[~has_queued]]
        heads[active_cells[has_queued]] += 1

        matches = _filter_by_chain_distance(
            (unvisited ^ pivots[cells]).view(np.uint64), starts, chains
        )
        neighbors = matches[unvisited[matches] != roots[cells[matches]]]
        neighbor_cells = cells[neighbors]
        queue[
            tails[neighbor_cells]
            + np.arange(len(neighbor_cells))
            - np.searchsorted(neighbor_cells, neighbor_cells)
        ] = unvisited[neighbors]
        np.add.at(tails, neighbor_cells, 1)
        edges.append([unvisited[neighbors], roots[neighbor_cells]])
        cells, starts, unvisited = (
            np.delete(column, matches) for column in (cells, starts, unvisited)
        )
    return pa.record_batch(list(np.hstack(edges)), names=["member", "root"])


def _filter_by_chain_distance(
    diff_bits: np.ndarray, starts: np.ndarray, chains: np.ndarray
) -> np.ndarray:
    """Return the indexes of pairs that pass every chain filter. The last, longest chain is the full Hamming check."""
    candidates = np.arange(len(diff_bits))
    for max_bits, masks in enumerate(chains):
        candidates = candidates[
            np.bitwise_count(diff_bits[candidates] & masks[starts[candidates]])
            <= max_bits
        ]
    return candidates
