"""Identify the language of each document and of each span in mixed-language documents.

A word's script determines its candidate languages, which are scored by character unigram and trigram frequencies.
Viterbi decoding over those scores penalizes every language switch, so a foreign sentence starts a new span but a
loanword does not.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, lit

from gradewell.llm import batches, corpus
from gradewell.llm.scripts import N_SCRIPTS, Letters, build_script_table
from gradewell.llm.viterbi import decode_spans

UNDETERMINED = "und"

# Minimum fraction of a language's letters that must be in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.01

_FEATURE_BITS = 16
_N_FEATURES = 2**_FEATURE_BITS
_UNITS_PER_NAT = 32
_POOLED_SHARE = 0.02
_MAX_WORD_NATS = 8

_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Holds `languages` in descending frequency order, with a script mask (`writes`) and feature `weights` for each."""

    languages: tuple[str, ...]
    writes: np.ndarray
    weights: np.ndarray


def train_language_model(
    documents: DataFrame, max_languages: int = 200
) -> LanguageModel:
    """Train on all rows labelled with the `max_languages` most frequent `lang` values, breaking ties by name.

    Tasks count hashed features, so the model and the data collected to the driver have a fixed size per language.
    Rows with a null `lang` are ignored, and the input is not deduplicated.
    """
    labelled_df = documents.select(
        col("lang").cast("string"), corpus.get_sanitized_text().alias("text")
    ).filter("lang IS NOT NULL")
    top_languages = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
    )
    languages = [row.lang for row in top_languages.collect()]
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    examples = labelled_df.select(language_index.alias("language"), "text").filter(
        "language >= 0"
    )
    count_features = partial(
        _count_features, n_languages=len(languages), table=build_script_table()
    )
    sparse_counts = (
        batches.map_batches(examples, count_features, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )

    counts = np.zeros((max(len(languages), 1), _N_FEATURES + N_SCRIPTS))
    counts.flat[sparse_counts.column(0).to_numpy()] = sparse_counts.column(1).to_numpy()
    feature_freqs, script_freqs = (
        _normalize_counts(part) for part in np.hsplit(counts, [_N_FEATURES])
    )
    pooled_freqs = feature_freqs.mean(axis=0) + 1e-9
    # Each letter contributes two features (unigram and trigram), so each feature gets half the weight.
    log_ratios = (
        np.log((1 - _POOLED_SHARE) * feature_freqs / pooled_freqs + _POOLED_SHARE) / 2
    )
    weights = np.rint((log_ratios - log_ratios.max(axis=0)) * _UNITS_PER_NAT).astype(
        np.int16
    )
    return LanguageModel(
        tuple(languages) or (UNDETERMINED,), script_freqs >= MIN_SCRIPT_SHARE, weights
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty_nats: float = 12.0
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and `lang_spans` with `start`, `end` (code points) and `lang`.

    The prediction is the language whose spans contain the most letters, weighting each span by its probability. The
    score is that language's share of all letters. Ties go to the language that was more frequent in training.
    Letters in a script that no language uses count toward none, so a text with only such letters scores 0.

    Null texts and texts without letters are labelled `und`, with a score of 0 and no spans. A model trained on no
    languages predicts `und` for every text. Only `text` is read, so identical texts get identical results. Input
    columns named like the three output columns are replaced, and empty input returns an empty result.
    """
    predict = partial(
        _predict_languages,
        model=model,
        table=build_script_table(),
        penalty=round(switch_penalty_nats * _UNITS_PER_NAT),
    )
    predictions = corpus.nest_columns(
        documents,
        batches.map_texts(predict, corpus.get_sanitized_text(), _RESULT_SCHEMA).alias(
            "found"
        ),
    )
    return corpus.unnest_columns(
        predictions,
        {name: col("found")[name] for name in ("lang_pred", "score", "lang_spans")},
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows where `identify_languages` detects a language scoring at least `min_score`, preserving all columns."""
    predictions = identify_languages(corpus.nest_columns(documents, col("text")), model)
    return corpus.unnest_columns(
        predictions.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        )
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize each row by its sum. Column 0 counts non-letters and is zeroed in place to exclude them."""
    counts[:, 0] = 0
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _hash_char_ngrams(codes: np.ndarray) -> list[np.ndarray]:
    """Return the unigram and centred trigram hashes for each letter. Non-letters hash to 0."""
    trigrams = (np.roll(codes, 1) * np.uint32(1_000_003) + codes) * np.uint32(
        1_000_003
    ) + np.roll(codes, -1)
    hashes = (
        (values * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS)
        for values in (codes, trigrams * (codes > 0))
    )
    return [hashed.astype(np.intp) for hashed in hashes]


def _count_features(
    examples: Iterator[pa.RecordBatch], n_languages: int, table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((n_languages, _N_FEATURES + N_SCRIPTS), np.int64)
    for batch in examples:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            texts = batch["text"].filter(languages == language)
            for row_slice in batches.slice_by_bytes(texts):
                letters = Letters.of(texts[row_slice], table)
                counts[language, _N_FEATURES:] += np.bincount(
                    letters.scripts, minlength=N_SCRIPTS
                )
                for features in _hash_char_ngrams(letters.codes):
                    counts[language, :_N_FEATURES] += np.bincount(
                        features, minlength=_N_FEATURES
                    )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "count": counts.flat[nonzero_indices]}
    )


def _score_words(
    letters: Letters, starts: np.ndarray, model: LanguageModel, penalty: int
) -> np.ndarray:
    """Score each language per word, relative to the best one. A script mismatch costs more than two switch penalties."""
    unigrams, trigrams = _hash_char_ngrams(letters.codes)
    scores = np.array(
        [
            np.add.reduceat(
                weights[unigrams] + weights[trigrams], starts, dtype=np.int64
            )
            for weights in model.weights
        ]
    )
    is_candidate = model.writes.take(letters.scripts[starts], axis=1)
    best_scores = np.where(is_candidate, scores, scores.min(axis=0)).max(axis=0)
    clip_limit = _MAX_WORD_NATS * _UNITS_PER_NAT
    return np.where(
        is_candidate,
        np.maximum(scores - best_scores, -clip_limit),
        -clip_limit - 2 * penalty - 1,
    ).astype(np.int32)


def _predict_languages(
    texts: pa.Array, model: LanguageModel, table: np.ndarray, penalty: int
) -> pa.Array:
    letters = Letters.of(texts, table)
    starts, ends = letters.words()
    word_offsets = np.searchsorted(starts, letters.bounds)
    scores = _score_words(letters, starts, model, penalty)
    first_words, labels = decode_spans(scores, np.unique(word_offsets)[:-1], penalty)
    span_word_offsets = np.append(first_words, len(starts))
    span_offsets = np.searchsorted(first_words, word_offsets)
    text_indices = batches.offsets_to_segment_ids(span_offsets)

    span_logits = (
        np.add.reduceat(scores, first_words, axis=1, dtype=np.int64) / _UNITS_PER_NAT
    )
    span_probs = np.exp(
        span_logits[labels, np.arange(len(labels))]
        - np.logaddexp.reduce(span_logits, axis=0)
    )
    known_letters = (ends - starts) * model.writes.any(axis=0)[letters.scripts[starts]]
    weighted_counts = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        weighted_counts,
        (text_indices, labels),
        span_probs * batches.sum_segments(known_letters, span_word_offsets),
    )

    n_letters = batches.sum_segments(ends - starts, word_offsets)
    lang_names = pa.array([*model.languages, UNDETERMINED])
    text_starts = letters.bounds[text_indices]
    last_words = span_word_offsets[1:] - 1
    spans = batches.to_struct_array(
        start=starts[first_words] - text_starts,
        end=ends[last_words] - text_starts,
        lang=lang_names.take(labels),
    )
    return batches.to_struct_array(
        lang_pred=lang_names.take(
            np.where(
                n_letters > 0, weighted_counts.argmax(axis=1), len(model.languages)
            )
        ),
        score=np.minimum(weighted_counts.max(axis=1) / np.maximum(n_letters, 1), 1.0),
        lang_spans=batches.to_list_array(spans, span_offsets),
    )
