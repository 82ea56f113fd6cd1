"""Detect benchmark items in a corpus, even if their sentences were reordered, reformatted or interleaved.

Tokens are lowercase alphanumeric runs, and a seed is an n-gram of `min_match` tokens. A single corpus scan keeps
only the passages whose seeds pass a Bloom filter of the benchmark seeds. Those seeds are joined with the items,
and pairs that share enough seeds are compared by greedy string tiling (see `tiling`). An item has leaked into a
document if the tiles cover at least `min_coverage` of its tokens. The prefilters only discard candidates that
cannot reach that coverage.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from gradewell.functions.sizing import broadcast_if_small
from gradewell.llm import batches, corpus
from gradewell.llm.tiling import UNMATCHABLE, greedy_string_tiling
from gradewell.llm.words import coverage_mask, rolling_hashes, split_normalised
from gradewell.operators.skew import lookup_join
from gradewell.storage.scratch import checkpoint, stage

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# The Bloom filter uses one 64-bit word per seed, up to 32 MB. Beyond that, the join removes the extra false positives.
MAX_FILTER_WORDS = 2**22
_MIN_FILTER_WORDS = 2**16
_FILTER_SHIFTS = (40, 46, 52, 58)

_TILES_SCHEMA = "array<struct<item_start: int, doc_start: int, length: int>>"


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return one row per document with `doc_id`, a `contaminated` flag and `n_items`, the number of leaked items.

    The leaked item with the highest coverage is reported as `item_id`, with its `coverage` and its `tiles` in token
    positions. Ties are broken by smallest id. Clean documents have a null item, a coverage of 0 and no tiles.

    Null and empty texts are clean, and items with fewer than `min_match` tokens never match. Null ids are passed
    through. Duplicate documents are preserved, while duplicate items count once. Extra columns are ignored. An
    empty benchmark leaves all documents clean, and an empty corpus returns an empty result.
    """
    passages, leaks = _find_leaks(documents, benchmark, min_match, min_coverage)
    sort_key = struct(
        -col("coverage"), isnull("item_id"), "item_id", "coverage", "tiles"
    )
    leak_summary = leaks.groupBy(*corpus.DOCUMENT_KEY).agg(
        count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    return corpus.join_documents(
        passages.select(*corpus.DOCUMENT_KEY), leak_summary, "left"
    ).select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("best.tiles", array().cast(_TILES_SCHEMA)).alias("tiles"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving all input columns."""
    _, leaks = _find_leaks(documents, benchmark, min_match, min_coverage)
    contaminated_keys = broadcast_if_small(
        checkpoint(leaks.select(*corpus.DOCUMENT_KEY))
    )
    return corpus.unnest_columns(
        corpus.join_documents(
            corpus.nest_columns(documents, *corpus.get_document_key_columns()),
            contaminated_keys,
            "left_anti",
        )
    )


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return candidate passages (one narrow row per document) and leaks (one row per document and leaked item)."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a match needs at least one token, and the coverage must be over 0 and at most 1"
        )
    items = _tokenize_benchmark(benchmark, min_match)
    seed_index = checkpoint(_build_seed_index(items, min_match, min_coverage))

    find_passages = partial(
        _find_candidate_passages, bloom=_build_bloom_filter(items), min_match=min_match
    )
    passages_col = batches.map_texts(
        find_passages,
        corpus.get_sanitized_text(),
        "seeds array<long>, tokens array<long>, places array<int>",
    )
    passages = stage(
        documents.select(
            *corpus.get_document_key_columns(), passages_col.alias("found")
        ).select(*corpus.DOCUMENT_KEY, "found.*")
    )
    candidates = passages.filter("size(seeds) > 0").dropDuplicates(corpus.DOCUMENT_KEY)

    seed_matches = lookup_join(
        candidates.select(*corpus.DOCUMENT_KEY, explode("seeds").alias("seed")),
        seed_index,
        ["seed"],
        "inner",
    )
    pairs = (
        seed_matches.groupBy(*corpus.DOCUMENT_KEY, "item", "needed")
        .count()
        .filter("count >= needed")
    )
    pairs = corpus.join_documents(
        pairs.select(*corpus.DOCUMENT_KEY, "item"), candidates.drop("seeds"), "inner"
    )
    pairs = lookup_join(
        pairs,
        items.select("item", "item_id", col("tokens").alias("item_tokens")),
        ["item"],
        "inner",
    )

    @arrow_udf(_TILES_SCHEMA)
    def compute_tiles(
        item_tokens: pa.Array, tokens: pa.Array, places: pa.Array
    ) -> pa.Array:
        return _tile_pairs(item_tokens, tokens, places, min_match)

    # Mark the UDF nondeterministic to block predicate pushdown, which would evaluate it twice per pair.
    tiled_df = pairs.withColumn(
        "tiles", compute_tiles.asNondeterministic()("item_tokens", "tokens", "places")
    )
    coverage = expr(
        "aggregate(tiles.length, 0, (total, length) -> total + length) / size(item_tokens)"
    )
    leaks = tiled_df.select(
        *corpus.DOCUMENT_KEY, "item_id", coverage.alias("coverage"), "tiles"
    )
    return passages, leaks.filter(col("coverage") >= min_coverage)


def _tokenize_benchmark(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize(texts: pa.Array) -> pa.Array:
        words = split_normalised(texts)
        tokens, (seed_starts, _) = words.hashes(), words.windows(min_match)
        seeds = rolling_hashes(tokens, min_match)[seed_starts]
        return batches.to_struct_array(
            tokens=batches.to_list_array(tokens.view(np.int64), words.bounds),
            seeds=batches.to_list_array(
                seeds.view(np.int64), np.searchsorted(seed_starts, words.bounds)
            ),
        )

    distinct_items = benchmark.select(
        col("item_id").cast("long"), corpus.get_sanitized_text().alias("text")
    ).distinct()
    tokenized_col = batches.map_texts(
        tokenize, col("text"), "tokens array<long>, seeds array<long>"
    )
    items = distinct_items.select(
        "item_id",
        tokenized_col.alias("split"),
        monotonically_increasing_id().alias("item"),
    )
    return checkpoint(items.select("item", "item_id", "split.*")).filter(
        "size(seeds) > 0"
    )


def _build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Build an inverted index from `seed` to `item`, where `needed` is the minimum number of seed matches for a leak.

    A common phrase such as "which of the following" would join every document containing it to thousands of items.
    Each item's most frequent seeds are therefore pruned, as long as they cannot reach `min_coverage` on their own.
    """
    seeds = items.select(
        "item",
        size("tokens").alias("n_tokens"),
        posexplode("seeds").alias("at", "seed"),
    )
    repeated_seeds = checkpoint(
        seeds.groupBy("seed").agg(count("*").alias("uses")).filter("uses > 1")
    )
    seeds_with_counts = lookup_join(seeds, repeated_seeds, ["seed"]).fillna({"uses": 1})
    sorted_seeds = sort_array(collect_list(struct("at", "seed", "uses")))
    seeds_by_item = seeds_with_counts.groupBy("item", "n_tokens").agg(
        sorted_seeds.alias("seeds")
    )

    def get_max_seed_frequency(token_pos: Column) -> Column:
        first_seed = greatest(token_pos - min_match + 1, lit(1))
        return array_max(
            F.slice("seeds", first_seed, token_pos - first_seed + 1)["uses"]
        )

    required_tokens = greatest(
        ceil(col("n_tokens") * min_coverage - 1e-9), lit(1)
    ).cast("int")
    max_frequencies = sort_array(
        transform(sequence(lit(1), "n_tokens"), get_max_seed_frequency), asc=False
    )
    threshold_df = seeds_by_item.withColumn(
        "max_uses", explode(F.slice(max_frequencies, required_tokens, 1))
    )
    pruned_df = threshold_df.withColumn(
        "kept", expr("filter(seeds, found -> found.uses <= max_uses).seed")
    )
    required_seeds = ceil(required_tokens / min_match) - (size("seeds") - size("kept"))
    return pruned_df.select("item", required_seeds.alias("needed"), "kept").select(
        "item", "needed", explode("kept").alias("seed")
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter where each seed sets bits in one word. Collects at most `MAX_FILTER_WORDS` rows."""
    seeds = items.select(explode("seeds").alias("seed"))
    n_words = min(
        max(1 << seeds.count().bit_length(), _MIN_FILTER_WORDS), MAX_FILTER_WORDS
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    nonzero_words = (
        seeds.groupBy(col("seed").bitwiseAND(n_words - 1))
        .agg(expr(f"bit_or({bitmask_sql})"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words.column(0).to_numpy()] = nonzero_words.column(1).to_numpy()
    return words


def _find_candidate_passages(
    texts: pa.Array, bloom: np.ndarray, min_match: int
) -> pa.Array:
    """Return each text's distinct `seeds` that pass the Bloom filter, their `tokens` and token positions (`places`)."""
    words = split_normalised(texts)
    tokens, (seed_starts, text_indices) = words.hashes(), words.windows(min_match)
    seeds = rolling_hashes(tokens, min_match)[seed_starts].view(np.int64)
    for shift in _FILTER_SHIFTS:
        hits = np.flatnonzero(
            (bloom[seeds & (len(bloom) - 1)] >> ((seeds >> shift) & 63)) & 1
        )
        seed_starts = seed_starts[hits]
        text_indices = text_indices[hits]
        seeds = seeds[hits]

    # Keep the token after each passage as a separator so that no tile spans two passages.
    in_passage = coverage_mask(len(tokens), seed_starts, seed_starts + min_match)
    token_indices = np.flatnonzero(in_passage | np.roll(in_passage, 1))
    offsets = np.searchsorted(token_indices, words.bounds)
    text_indices, seeds = np.unique([text_indices, seeds], axis=1)
    return batches.to_struct_array(
        seeds=batches.to_list_array(
            seeds, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        ),
        tokens=batches.to_list_array(
            np.where(
                in_passage[token_indices],
                tokens[token_indices].view(np.int64),
                UNMATCHABLE,
            ),
            offsets,
        ),
        places=batches.to_list_array(
            (
                token_indices - words.bounds[batches.offsets_to_segment_ids(offsets)]
            ).astype(np.int32),
            offsets,
        ),
    )


def _tile_pairs(
    items: pa.Array, passages: pa.Array, places: pa.Array, min_match: int
) -> pa.Array:
    def tile_pair(*columns: pa.ListScalar) -> list[tuple[int, int, int]]:
        item, passage, positions = (column.values.to_numpy() for column in columns)
        return [
            (item_start, int(positions[passage_start]), length)
            for item_start, passage_start, length in greedy_string_tiling(
                item, passage, min_match
            )
        ]

    tiles_type = pa.list_(
        pa.struct(dict.fromkeys(["item_start", "doc_start", "length"], pa.int32()))
    )
    return pa.array(list(map(tile_pair, items, passages, places)), tiles_type)
