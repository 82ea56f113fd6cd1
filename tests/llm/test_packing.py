"""Test tokenization and sequence packing against the reference tokenizer and best-fit bin packing."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gradewell.llm import tokenizing
from gradewell.llm.bin_plan import plan_bins
from gradewell.llm.packing import (
    assemble_sequences,
    pack_documents,
    resolve_tokenizer_path,
)
from gradewell.llm.queries import TOKENIZER
from gradewell.llm.tokenizing import Encoder, is_plain_byte_level_bpe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import lowered_size_limits

SNIPPETS = [
    *" " * 8,
    *"\n\t\r\x0b\x1c\x00\x85   　.,'1aZsé中😀—",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def reference_token_ids(name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "by_fragment"), [(TOKENIZER, True), ("word_bpe_49k.json", False)]
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, by_fragment):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_FRAGMENTS", 1000)
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    assert is_plain_byte_level_bpe(tokenizer_json) == by_fragment
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(SNIPPETS, k=rng.randint(0, 14))) for _ in range(20_000)
    ]
    encoder = Encoder(tokenizer_json, by_fragment)
    for batches in (
        [[""]],
        [texts[:200]],
        [texts[50:150]],
        [texts[:100], ["", ""], texts[100:]],
        [texts[:300]],
    ):
        for batch, (ids, offsets) in zip(
            batches, encoder.encode(list(map(pa.array, batches))), strict=True
        ):
            assert [
                token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
            ] == reference_token_ids(name, batch)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)),
    st.integers(1, 12),
)
def test_plan_packs_each_item_once_within_bin_capacity(histogram, num_groups):
    packed_counts = Counter()
    for bin_config, count in plan_bins(histogram, 40, num_groups).items():
        assert count > 0 and 0 < sum(bin_config) <= 40
        for length in bin_config:
            packed_counts[length] += count
    assert packed_counts == histogram


def test_bin_configurations_find_optimum_missed_by_best_fit():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert plan_bins(histogram, 100, small_share=1).total() == 11_000
    assert plan_bins(histogram, 100, small_share=0.2).total() == 9000


def test_packing_is_near_optimal_for_typical_lengths():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 100_000).astype(int) % 1024 + 1
    assert (
        plan_bins(Counter(lengths.tolist()), 1024).total()
        < 1.003 * lengths.sum() / 1024
    )


def assert_packed(spark, rows, capacity):
    pieces_df = pack_documents(
        documents(spark, rows), resolve_tokenizer_path(TOKENIZER), 2, capacity
    )
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(TOKENIZER, [text for _, text in rows])
    ):
        ids_with_eos = np.array([*ids, 2], "<u4")
        ends = range(len(ids) % capacity + 1, len(ids) + 2, capacity)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id, piece, start, end - start, ids_with_eos[start:end].tobytes()
            ] += 1
    actual = pieces_df.collect()
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, row.length, bytes(row.ids))
            for row in actual
        )
        == expected
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(len(ids) <= 4 * capacity for ids in sequences.values())
    assert len({(row.sequence_id, row.offset) for row in actual}) == len(actual)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_packing_preserves_all_tokens(spark):
    boundary_rows = [(count, " the" * count) for count in (1022, 1023, 1024, 2047)]
    assert_packed(
        spark,
        [
            *EDGE_CASE_ROWS,
            *boundary_rows,
            *((size, generate_text(size, size)) for size in range(0, 600, 7)),
        ],
        1024,
    )


def test_packing_handles_skewed_piece_lengths(spark):
    with lowered_size_limits(spark):
        assert_packed(
            spark,
            [
                (doc_id, generate_text(0, 3 if doc_id % 4 else doc_id))
                for doc_id in range(200)
            ],
            32,
        )


def test_empty_input_returns_no_rows(spark):
    assert_packed(spark, [], 1024)
