"""Test language spans against a reference Viterbi search and check predictions on held-out documents."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from gradewell.llm import corpus, queries
from gradewell.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from gradewell.llm.viterbi import decode_spans
from tests.llm.corpora import EDGE_CASE_ROWS, value_counts, documents, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(["en", "en", "de", "fr", "ru"] * 10)
    ]
    return train_language_model(
        documents(spark, [*rows, *EDGE_CASE_ROWS, (1, None, "de")])
    )


@pytest.mark.parametrize("penalty", [0, 5, 30, 500])
def test_path_score_matches_reference_viterbi(penalty):
    scores = np.random.default_rng(penalty).integers(-9, 1, (3, 1500), np.int32)
    doc_starts = np.array([0, 1, 2, 128, 300, 1499])
    span_starts, labels = decode_spans(scores, doc_starts, penalty)
    path = np.repeat(labels, np.diff(span_starts, append=1500))
    for start, end in pairwise([*doc_starts, 1500]):
        best = np.zeros(3)
        for step in range(start, end):
            best = np.maximum(best, best.max() - penalty) + scores[:, step]
        doc_path = path[start:end]
        assert (
            scores[doc_path, np.arange(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(doc_path))
            == best.max()
        )


def test_foreign_sentence_starts_new_span_but_loanword_does_not(spark, model):
    parts = [
        (generate_text(1, 60, "de") + " eauçoi " + generate_text(2, 30, "de"), "de"),
        (generate_text(3, 15, "fr"), "fr"),
        ("СТНО", "ru"),
    ]
    text = "😀 " + ". 42 ".join(part for part, _ in parts)
    [row] = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert [(text[start:end], lang) for start, end, lang in row.lang_spans] == parts
    assert row.lang_pred == "de" and 0.7 < row.score < 0.95


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    input_df = documents(spark, [*EDGE_CASE_ROWS, (1, "你好 世界")])
    predictions = identify_languages(input_df, model).collect()
    undetermined = [row for row in predictions if row.lang_pred == "und"]
    assert Counter(row.doc_id for row in undetermined) == Counter(
        [900, 901, 902, 905, None]
    )
    assert all(
        (row.score, row.lang_spans, row.found) == (0, [], "extra")
        for row in undetermined
    )
    assert [(row.lang_pred, row.score) for row in predictions if row.doc_id == 1] == [
        ("en", 0)
    ]

    filtered_df = filter_by_language_score(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert value_counts(filtered_df, "doc_id", "score") == Counter(
        (row.doc_id, "extra") for row in predictions if row.score >= 0.4
    )


def test_model_without_languages_predicts_undetermined(spark):
    input_df = documents(spark, EDGE_CASE_ROWS)
    assert value_counts(
        identify_languages(input_df, train_language_model(input_df)),
        "lang_pred",
        "score",
    ) == {("und", 0): len(EDGE_CASE_ROWS)}


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    confusion = value_counts(
        predictions_df.join(corpus.read(spark, sample_dir, "documents"), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert (
        sum(
            count for (lang, predicted), count in confusion.items() if lang == predicted
        )
        >= 0.97 * confusion.total()
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, train_language_model(empty_df)).collect() == []
