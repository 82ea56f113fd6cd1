"""Test text statistics against a Python reference and the vote model against known accuracies. Junk text is synthetic."""

import random
import re
from collections import Counter

import pytest

from gradewell.llm import corpus, queries
from gradewell.llm.quality import ABSTAIN, BAD, GOOD, fit_vote_model, score_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    value_counts,
    documents,
    generate_text,
    words,
)


def compute_quality_stats(text):
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", " \n", "#é\t"], k=size))
        for size in range(120)
    ]
    boundary_text = "a b c d e " + generate_text(0, 40) + " a b c d e"
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*random_texts, "a " * 5, "a " * 6, "a " * 30_000, boundary_text]),
    ]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    scored_df = score_quality(documents(spark, rows))
    assert value_counts(scored_df, "doc_id", *columns) == Counter(
        (doc_id, *compute_quality_stats(text)) for doc_id, text in rows
    )
    assert scored_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_vote_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.55)
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[
            tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)
        ] += 1
    assert fit_vote_model(pattern_counts.items(), 5).parameters == pytest.approx(
        (0.7, *accuracies, *accuracies), abs=0.02
    )


def test_single_unreliable_bad_vote_does_not_drop_document(spark):
    clean = [
        (doc_id, generate_text(doc_id, 80) + ("." if doc_id % 5 else ""))
        for doc_id in range(100)
    ]
    junk = [
        (-i, generate_text(-i, 80).upper().replace(" ", "$$$!! ")) for i in range(1, 20)
    ]
    for rows in (clean, clean + junk):
        scored_rows = score_quality(documents(spark, rows)).collect()
        assert {row.doc_id for row in scored_rows if row.kept} == set(range(100))
        assert any(row.kept and BAD in row.votes for row in scored_rows)


def test_predictions_agree_with_sample_labels(spark, sample_dir):
    labels_df = corpus.read(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    scored_df = (
        queries.quality_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion = value_counts(scored_df, "is_good", "kept")
    assert confusion[True, False] <= 0.01 * confusion[True, True]
    assert confusion[False, True] <= 0.1 * confusion[False, False]


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, [])).collect() == []
