"""Test repeated span removal against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from gradewell.llm import repeated_spans
from gradewell.llm.repeated_spans import remove_repeated_spans
from gradewell.llm.words import rolling_hashes
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words


def assert_matches_brute_force(spark, rows, window):
    doc_tokens = [words(text) for _, text in rows]
    doc_ngrams = [
        [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in doc_tokens
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    expected = Counter()
    for (doc_id, _), tokens, ngrams in zip(rows, doc_tokens, doc_ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(tokens) if i not in removed
        )
        expected[doc_id, len(tokens), len(removed), remaining_words] += 1
    result = remove_repeated_spans(documents(spark, rows), window).collect()
    assert (
        Counter(
            (row.doc_id, row.n_words, row.n_removed, tuple(words(row.text)))
            for row in result
        )
        == expected
    )
    assert all(
        sum(end - start for start, end in row.removed) == row.n_removed
        for row in result
    )


def make_small_vocabulary_texts(count):
    """Generate rows from a two-word vocabulary so that their n-gram graph has many branches and cycles."""
    rng = random.Random(count)
    return [(size, " ".join(rng.choices("ab", k=size))) for size in range(count)]


def test_handles_shared_passages_duplicates_and_periodic_texts(spark):
    passage = generate_text("shared", 120).split()
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_text(n, n % 50)} {' '.join(passage[rng.randint(0, 60) :][: 30 + n])}",
        )
        for n in range(60)
    ]
    for size in (34, 35, 36):
        rows += [
            (size, f"{side} {generate_text(f'exactly {size}', size)} {side}")
            for side in ("left", "right")
        ]
        rows += [
            (size, f"word{size} " * size),
            (size, f"{generate_text(f'period {size}', 7)} " * (size - 29)),
        ]
    assert_matches_brute_force(spark, rows + EDGE_CASE_ROWS, 35)


@pytest.mark.parametrize("window", [1, 12])
def test_handles_graph_with_branches_and_cycles(spark, as_if_large, window):
    assert_matches_brute_force(
        spark, [*make_small_vocabulary_texts(70), (100, "alone")], window
    )


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        repeated_spans,
        "rolling_hashes",
        lambda hashes, width: rolling_hashes(hashes, width) >> 56,
    )
    assert_matches_brute_force(
        spark,
        [
            *make_small_vocabulary_texts(40),
            *((n, generate_text(n % 30, 40)) for n in range(35)),
        ],
        10,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    input_df = documents(
        spark, [(1, " é\ta b\nc  two\n"), (2, "a b c three\r\na  b c ")]
    )
    actual = {
        row.doc_id: (row.text, row.removed)
        for row in remove_repeated_spans(input_df, 3).collect()
    }
    assert actual == {1: (" é\ttwo\n", [(1, 4)]), 2: ("three\r\n", [(0, 3), (4, 7)])}


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 35)
