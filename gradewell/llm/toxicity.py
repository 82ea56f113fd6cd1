"""Toxicity scoring by compression distance, comparing compressed lengths under two Zstandard dictionaries.

A toxic document is mostly ordinary text with a few insults in it. Dictionaries trained on whole documents therefore
differ only by noise, and in a long window that noise outweighs the bytes saved on one insult. So the toxic dictionary
is trained on the words that discriminate toxic documents, and a window is one word between two separators. A window
is suspect if its compressed length under the toxic dictionary is small, and smaller than under the ordinary one.
Two tiers of these thresholds are calibrated on the labelled examples, because a known insult compresses better than
an unseen variant. The mapping from suspect window counts to a score is fitted on the same examples.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from types import ModuleType

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    substring,
    xxhash64,
)

from gradewell.llm import batches, corpus
from gradewell.llm.words import rolling_hashes, split_normalised
from gradewell.storage.scratch import checkpoint, stage

DICTIONARY_BYTES = 16_384
WORDS_PER_DICTIONARY = 2_000

# A task clears its window cache when it exceeds this size.
MAX_KNOWN_BYTES = 8 * 2**20

# A word or stem is discriminative if its lift in toxic documents exceeds this and is statistically significant.
MIN_LIFT = 15
_STEM_LENGTHS = (5, 6, 7)

# Zstandard stores very short inputs uncompressed. Padding forces compression, so the length is informative.
_PADDING = bytes(24)

# Long enough to match on its own, so a word costs one match if the dictionary contains it in full, and two otherwise.
_SEPARATOR = "<|> "

# Threshold search grid: (maximum compressed length, minimum bytes saved) under the toxic dictionary.
_THRESHOLDS = tuple(product(range(10), range(8, 0, -1)))
_N_TIERS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, `(max length, min saving)` thresholds for suspect windows, and logistic regression weights."""

    ordinary: bytes
    toxic: bytes
    thresholds: tuple[tuple[int, int], ...]
    weights: tuple[float, ...]


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> ToxicityModel:
    """Train a model on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    At most `max_examples` labels are sampled by id hash. Labels containing a null are ignored, and an id with
    conflicting labels is toxic. Duplicates and near-duplicates count once. If only one class is present, every
    text scores about the toxic base rate. With no examples at all, every text scores below 0.5.
    """
    examples = _sample_training_examples(documents, labels, max_examples)
    ordinary_dict, toxic_dict = map(_train_dictionary, _select_training_words(examples))

    window_counts = examples.select(
        "toxic",
        _count_windows(col("text"), ordinary_dict, toxic_dict, _THRESHOLDS).alias(
            "counts"
        ),
    )
    rows = np.array(
        [[row.toxic, *row.counts] for row in window_counts.collect()], np.int64
    ).reshape(-1, len(_THRESHOLDS) + 2)
    is_toxic = rows[:, 0]
    suspect_counts = rows[:, 2:].T

    def fit_tiers(tiers: list[int]) -> tuple[float, np.ndarray]:
        samples = np.vstack([is_toxic, suspect_counts[tiers]])
        sample_keys = np.ravel_multi_index(samples, samples.max(axis=1, initial=0) + 1)
        _, unique_indexes, sample_weights = np.unique(
            sample_keys, return_index=True, return_counts=True
        )
        return _fit_logistic(
            np.column_stack(_build_features(samples[1:, unique_indexes], np)),
            is_toxic[unique_indexes],
            sample_weights,
        )

    tiers = []
    for _ in range(_N_TIERS):
        tiers.append(
            min(range(len(_THRESHOLDS)), key=lambda tier: fit_tiers([*tiers, tier])[0])
        )
    return ToxicityModel(
        ordinary_dict,
        toxic_dict,
        tuple(_THRESHOLDS[tier] for tier in tiers),
        tuple(fit_tiers(tiers)[1].tolist()),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `n_windows`, `n_suspect_windows`, and `score`, the probability that `text` is toxic.

    The score depends only on the text. Null and empty texts have no windows and score the same as a text with no
    suspect windows. Existing columns with these names are replaced, and empty input gives an empty result.
    """
    counts = _count_windows(
        corpus.get_sanitized_text(), model.ordinary, model.toxic, model.thresholds
    )
    n_windows, *suspect_counts = (
        col("counts")[i] for i in range(len(model.thresholds) + 1)
    )
    intercept, *weights = model.weights
    log_odds = sum(
        (
            weight * feature
            for weight, feature in zip(weights, _build_features(suspect_counts, F))
        ),
        intercept,
    )
    score_columns = {
        "n_windows": n_windows,
        "n_suspect_windows": suspect_counts[0],
        "score": 1 / (1 + exp(-log_odds)),
    }
    return corpus.unnest_columns(
        corpus.nest_columns(documents, counts.alias("counts")), score_columns
    )


def _build_features[T](suspect_counts: Sequence[T], backend: ModuleType) -> list[T]:
    """Build an indicator and a log count of suspect windows per tier. `backend` is NumPy or Spark's `functions`.

    Text length is deliberately excluded, so that harmless text cannot dilute an insult.
    """
    return [
        transform(count)
        for count in suspect_counts
        for transform in (backend.sign, backend.log1p)
    ]


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` rows of `text` and `toxic`, deduplicated per class by minimum shingle hash."""

    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        words = split_normalised(texts)
        hashes, (window_starts, text_ids) = words.hashes(), words.windows(5)
        min_hashes = batches.sum_segments(hashes.view(np.int64), words.bounds)
        np.minimum.at(
            min_hashes,
            text_ids,
            rolling_hashes(hashes, 5)[window_starts].view(np.int64),
        )
        return pa.array(min_hashes)

    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    shuffled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
    )
    texts = documents.select("doc_id", corpus.get_sanitized_text().alias("text"))
    labelled = texts.join(broadcast(shuffled_labels.limit(max_examples)), "doc_id")
    deduplicated = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    with_min_hash = deduplicated.withColumn(
        "family", batches.map_texts(compute_min_hashes, col("text"), "long")
    )
    return stage(
        with_min_hash.groupBy("family", "toxic")
        .agg(F.max("text").alias("text"))
        .drop("family")
    )


def _select_training_words(examples: DataFrame) -> list[list[str]]:
    """Return the top ordinary words and the top discriminative toxic words, ranked by document frequency."""

    def count_documents(batch: pa.RecordBatch) -> tuple:
        words = split_normalised(batch["text"])
        vocabulary, (word_ids,) = batches.dictionary_encode(
            [batches.from_utf8_buffers(words.data, words.starts)]
        )
        text_ids, word_ids = np.divmod(
            np.unique(
                batches.offsets_to_segment_ids(words.bounds) * len(vocabulary)
                + word_ids
            ),
            max(len(vocabulary), 1),
        )
        is_toxic = batch["toxic"].to_numpy()[text_ids] == 1
        counts = (
            np.bincount(word_ids[class_mask], minlength=len(vocabulary))
            for class_mask in (~is_toxic, is_toxic)
        )
        return np.zeros(len(vocabulary), np.int64), vocabulary, *counts

    totals = [F.sum(name).alias(name) for name in ("in_ordinary", "in_toxic")]
    partial_counts = batches.flat_map_rows(
        examples, count_documents, [], "word string, in_ordinary long, in_toxic long"
    )
    word_counts = checkpoint(partial_counts.groupBy("word").agg(*totals))
    n_ordinary, n_toxic, n_words = word_counts.agg(*totals, F.count("*")).first()
    if not (n_ordinary and n_toxic):
        return [[], []]

    def llr_term(count_column: str, share: float) -> Column:
        expected = (col("in_toxic") + col("in_ordinary")) * share
        return coalesce(col(count_column) * log(col(count_column) / expected), lit(0.0))

    # Log-likelihood ratio (LLR) test, with a threshold that no word in the vocabulary is likely to reach by chance.
    toxic_share = n_toxic / (n_ordinary + n_toxic)
    is_significant = llr_term("in_toxic", toxic_share) + llr_term(
        "in_ordinary", 1 - toxic_share
    ) > math.log(n_words)
    has_high_lift = (
        col("in_toxic") / n_toxic > MIN_LIFT * col("in_ordinary") / n_ordinary
    )
    candidate_stems = array_distinct(
        array("word", *(substring("word", 1, length) for length in _STEM_LENGTHS))
    )
    stemmed = word_counts.withColumn("stem", explode(candidate_stems))
    toxic_stems = (
        stemmed.groupBy("stem")
        .agg(*totals)
        .filter(has_high_lift & is_significant)
        .select("stem")
    )
    toxic_words = (
        stemmed.filter(has_high_lift)
        .join(toxic_stems, "stem")
        .select("word", "in_toxic")
        .distinct()
    )
    return [
        [
            row.word
            for row in candidates.orderBy(desc(count_column), "word")
            .limit(WORDS_PER_DICTIONARY)
            .collect()
        ]
        for candidates, count_column in (
            (word_counts.filter("in_ordinary > 0"), "in_ordinary"),
            (toxic_words, "in_toxic"),
        )
    ]


def _train_dictionary(words: Sequence[str]) -> bytes:
    """Train a dictionary on permutations of space-terminated words. With too few words, fall back to raw content."""
    rng = np.random.default_rng(0)
    samples = [
        _serialize_words(*rng.permutation(np.array(words, object))) for _ in range(16)
    ]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=DICTIONARY_BYTES // 4, d=6, split_point=1.0
        )
    except zstandard.ZstdError:
        return samples[0]
    return dictionary.as_bytes()


def _count_windows(
    text: Column,
    ordinary_dict: bytes,
    toxic_dict: bytes,
    thresholds: Sequence[tuple[int, int]],
) -> Column:
    return batches.map_texts(
        WindowCounter(ordinary_dict, toxic_dict, thresholds),
        text,
        "array<long>",
        batches.VOCABULARY_BYTES,
    )


class WindowCounter:
    """Computes each text's total window count, followed by its suspect window count for each threshold pair.

    Compressed lengths are cached per task. Words repeat so often that this saves most of the work.
    """

    def __init__(
        self,
        ordinary_dict: bytes,
        toxic_dict: bytes,
        thresholds: Sequence[tuple[int, int]],
    ):
        self._ordinary = ordinary_dict
        self._toxic = toxic_dict
        self._max_lengths, self._min_savings = np.array(thresholds).T
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        word_chunks = (
            split_normalised(texts[chunk]) for chunk in batches.slice_by_bytes(texts)
        )
        windows, offsets = zip(
            *(
                (batches.from_utf8_buffers(words.data, words.starts), words.bounds)
                for words in word_chunks
            )
        )
        counts = np.vstack(list(map(self._count, self._learn(windows), offsets)))
        return batches.to_list_array(
            counts.ravel(), np.arange(len(counts) + 1) * counts.shape[1]
        )

    def _count(self, index: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self._savings[index] >= self._min_savings.min())
        lengths = self._lengths[index[candidates]]
        savings = self._savings[index[candidates]]
        suspect_masks = (lengths <= self._max_lengths[:, None]) & (
            savings >= self._min_savings[:, None]
        )
        candidate_offsets = np.searchsorted(candidates, offsets)
        return np.column_stack(
            [
                np.diff(offsets),
                *(
                    batches.sum_segments(mask, candidate_offsets)
                    for mask in suspect_masks
                ),
            ]
        )

    def _learn(self, windows: Sequence[pa.Array]) -> list[np.ndarray]:
        """Cache the compressed lengths and savings of new windows, then return the cache index of every input window.

        Windows that exceed every length threshold under the toxic dictionary skip compression with the ordinary one.
        """
        if self._known.nbytes > MAX_KNOWN_BYTES:
            self._forget()
        distinct, (_, *indexes) = batches.dictionary_encode([self._known, *windows])
        uncached = distinct[len(self._known) :]
        lengths = compressed_lengths(uncached, self._toxic)
        candidates = np.flatnonzero(lengths <= self._max_lengths.max())
        savings = np.zeros_like(lengths)
        savings[candidates] = (
            compressed_lengths(uncached.take(candidates), self._ordinary)
            - lengths[candidates]
        )
        self._known = distinct
        self._lengths, self._savings = np.append(self._lengths, lengths), np.append(
            self._savings, savings
        )
        return indexes

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._lengths = self._savings = np.empty(0, np.int64)


def compressed_lengths(windows: pa.Array, dictionary: bytes) -> np.ndarray:
    """Return the number of bytes each window adds to a frame compressed with `dictionary`.

    Every dictionary word follows the same separator, so the match search must extend past it and be deep.
    With a `window_log` over 14, Zstandard would try at most 64 candidates and miss the other words.
    """
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=14,
        hash_log=15,
        chain_log=14,
        search_log=11,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    payloads = (
        _serialize_words(window)
        for chunk in batches.slice_by_bytes(windows)
        for window in windows[chunk].to_pylist()
    )
    return np.fromiter(map(len, map(compress, payloads)), np.int64, len(windows)) - len(
        compress(_serialize_words())
    )


def _serialize_words(*words: str) -> bytes:
    return _SEPARATOR.join([" ", *words, ""]).encode() + _PADDING


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression by Newton's method and return the loss and weights, intercept first.

    `sample_weights` is the number of identical examples that each row represents.
    """
    design = np.column_stack([np.ones(len(labels)), features])
    prior_mean = np.array([-1.0] + [0.0] * features.shape[1])
    weights = np.zeros_like(prior_mean)
    for _ in range(50):
        log_odds = np.einsum("nf,f->n", design, weights)
        probs = np.exp(-np.logaddexp(0, -log_odds))
        gradient = (
            np.einsum("nf,n->f", design, sample_weights * (labels - probs))
            - (weights - prior_mean) / 4
        )
        hessian = np.einsum(
            "nf,ng,n->fg", design, design, sample_weights * probs * (1 - probs)
        )
        step = np.linalg.solve(hessian + np.eye(len(weights)) / 4, gradient)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return (
        sample_weights * np.logaddexp(0, (1 - 2 * labels) * log_odds)
    ).sum(), weights
