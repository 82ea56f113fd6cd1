"""Test contamination detection against brute-force tiling of all document-item pairs. Benchmark items are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewell.llm import decontamination
from gradewell.llm.tiling import greedy_string_tiling
from gradewell.llm.words import rolling_hashes, split_normalised
from tests.llm.corpora import EDGE_CASE_ROWS, value_counts, documents, generate_text

LETTER_LISTS = st.lists(st.sampled_from("abc"), max_size=25)


def reference_tiles(item, document, min_match):
    item, document, tiles = [*item, 1], [*document, 2], []

    def match_length(starts):
        return next(
            offset
            for offset in range(len(item))
            if item[starts[0] + offset] != document[starts[1] + offset]
        )

    while True:
        item_start, doc_start = best = max(
            product(range(len(item)), range(len(document))), key=match_length
        )
        if (length := match_length(best)) < min_match:
            return tiles
        (
            item[item_start : item_start + length],
            document[doc_start : doc_start + length],
        ) = [1] * length, [2] * length
        tiles.append((item_start, doc_start, length))


@settings(deadline=None)
@given(LETTER_LISTS, LETTER_LISTS, st.integers(1, 4))
def test_tiling_matches_brute_force(item, document, min_match):
    hashes = [
        split_normalised(pa.array([" ".join(tokens)])).hashes()
        for tokens in (item, document)
    ]
    assert greedy_string_tiling(*hashes, min_match) == reference_tiles(
        item, document, min_match
    )


def test_tiling_compares_tokens_on_rolling_hash_collision():
    # A Thue-Morse sequence and its complement have the same polynomial hash modulo 2^64, regardless of the base.
    texts = [
        " ".join(letters[i.bit_count() % 2] for i in range(2048))
        for letters in ("ab", "ba")
    ]
    item, document = (split_normalised(pa.array([text])).hashes() for text in texts)
    assert rolling_hashes(item, 2048) == rolling_hashes(document, 2048)
    assert greedy_string_tiling(item, document, 4) == [(0, 1024, 1024), (1024, 0, 1024)]


def test_detects_reordered_and_reformatted_items(spark):
    item = generate_text("item", 30).split()
    reordered = " and so ".join(
        " ".join(item[start : start + 6]) for start in (24, 6, 18, 0, 12)
    )
    contaminated = [
        (1, f"{generate_text(1, 30_000)} {' '.join(item)}"),
        (2, reordered),
        (3, ",\n".join(item).upper()),
        (4, " ".join(item[:15])),
        *[(None, " ".join(item))] * 2,
    ]
    clean = [
        *EDGE_CASE_ROWS,
        (5, " ".join(item[:14])),
        (4, " ".join(item[:8] * 9)),
        (6, " ".join(item[::-1])),
    ]
    items = [
        (8, " ".join(item)),
        (8, " ".join(item)),
        (None, " ".join(item)),
        (9, None),
        (10, ""),
        (11, "One"),
    ]
    input_df = documents(spark, contaminated + clean)
    benchmark_df = documents(spark, items, key="item_id")

    flagged_rows = decontamination.flag_contamination(input_df, benchmark_df).collect()
    actual = Counter(
        (row.doc_id, row.n_items, row.item_id, row.coverage, len(row.tiles))
        for row in flagged_rows
    )
    expected = [
        (1, 2, 8, 1.0, 1),
        (2, 2, 8, 1.0, 5),
        (3, 2, 8, 1.0, 1),
        (4, 2, 8, 0.5, 1),
        *[(None, 2, 8, 1.0, 1)] * 2,
    ]
    assert actual == Counter(
        [*expected, *((doc_id, 0, None, 0.0, 0) for doc_id, _ in clean)]
    )
    clean_df = decontamination.drop_contaminated(input_df, benchmark_df)
    assert (clean_df.columns, value_counts(clean_df, "doc_id", "text")) == (
        input_df.columns,
        Counter(clean),
    )


def test_prefilters_have_no_false_negatives_with_common_phrases(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 8)
    rng = random.Random(0)
    phrases = [generate_text(seed, rng.randint(1, 7)) for seed in range(25)]

    def sample_phrases(count):
        return " ".join(
            rng.choices(phrases, [1 / rank for rank in range(1, 26)], k=count)
        )

    items = [(i, sample_phrases(4)) for i in range(25)]
    rows = [(i, sample_phrases(i % 7)) for i in range(70)]
    expected = {}
    for doc_id, text in rows:
        candidates = [
            (item_id, item.split(), re.findall(r"\w+", text)) for item_id, item in items
        ]
        candidates = [
            (item_id, len(item), reference_tiles(item, tokens, 4))
            for item_id, item, tokens in candidates
        ]
        ranked = sorted(
            (-sum(tile[2] for tile in tiles) / size, item_id, tiles)
            for item_id, size, tiles in candidates
        )
        matches = [entry[1:] for entry in ranked if entry[0] <= -0.5]
        expected[doc_id] = (len(matches), *(matches[0] if matches else (None, [])))
    flagged_df = decontamination.flag_contamination(
        documents(spark, rows), documents(spark, items, key="item_id")
    )
    assert {
        row.doc_id: (row.n_items, row.item_id, row.tiles)
        for row in flagged_df.collect()
    } == expected
    assert 10 < sum(count > 0 for count, _, _ in expected.values()) < 60


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = decontamination.flag_contamination(
        documents(spark, EDGE_CASE_ROWS), documents(spark, [], key="item_id")
    )
    assert value_counts(flagged_df, "contaminated") == {(False,): len(EDGE_CASE_ROWS)}


def test_empty_input_returns_no_rows(spark):
    benchmark_df = documents(spark, [(1, generate_text(1, 20))], key="item_id")
    assert (
        decontamination.flag_contamination(documents(spark, []), benchmark_df).collect()
        == []
    )
