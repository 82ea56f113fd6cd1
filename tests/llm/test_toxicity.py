"""Test the compression-based toxicity classifier on held-out documents. The insults are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from gradewell.llm import corpus, queries, toxicity
from gradewell.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    value_counts,
    documents,
    generate_text,
    with_clashing_columns,
)

INSULTS = ["blorpface", "numbskuzz", "gribblefop", "klutz", "oaf"]


def labels(spark, rows):
    labels_df = spark.createDataFrame(rows, "doc_id long, label int")
    return with_clashing_columns(labels_df).withColumn("toxic", labels_df["label"])


def test_detects_single_insult_at_any_position(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {rng.choice(INSULTS) * (n % 4 == 0)} {generate_text(-n, 60)}",
        )
        for n in range(1, 401)
    ]
    label_rows = [
        *((n, int(n % 4 == 0)) for n, _ in rows),
        (4, 0),
        (None, 1),
        (5, None),
        (900, 0),
        (908, 0),
    ]
    model = train_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS),
        labels(spark, label_rows),
        max_examples=350,
    )

    held_out = [
        (1, generate_text("a", 30_000) + " Numbskuzz!"),
        (2, "you KLUTZ, " + generate_text("b", 50)),
        (3, generate_text("c", 500)),
    ]
    held_out.append((4, generate_text("d", 80) + " oaf"))
    scored_rows = score_toxicity(
        documents(spark, held_out + EDGE_CASE_ROWS), model
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in held_out + EDGE_CASE_ROWS
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == {1, 2, 4}
    assert all(0 < row.score < 1 and row.counts == "extra" for row in scored_rows)


def test_dictionary_words_compress_better_than_unseen_words():
    rng = random.Random(1)
    words = [
        "blorp" + "".join(rng.choices("abcdefghijklmnop", k=6)) + " "
        for _ in range(400)
    ]
    lengths = toxicity.compressed_lengths(
        pa.array(words), toxicity._train_dictionary(words[:200])
    )
    assert lengths[:200].max() < lengths[200:].min()


@pytest.mark.parametrize("known_bytes", [0, 2**20])
def test_cached_window_counts_match_uncached_reference(monkeypatch, known_bytes):
    monkeypatch.setattr(toxicity, "MAX_KNOWN_BYTES", known_bytes)
    vocabularies = generate_text("ordinary", 300).split(), INSULTS
    benign_dict, toxic_dict = (
        toxicity._train_dictionary([f"{word} " for word in words])
        for words in vocabularies
    )
    thresholds = [(2, 4), (6, 1), (9, -2)]

    def reference_counts(text):
        windows = pa.array([f"{word} " for word in text.split()], pa.string())
        benign_sizes, toxic_sizes = (
            toxicity.compressed_lengths(windows, dictionary)
            for dictionary in (benign_dict, toxic_dict)
        )
        masks = [
            (toxic_sizes <= max_size) & (benign_sizes - toxic_sizes >= min_saving)
            for max_size, min_saving in thresholds
        ]
        return [len(windows), *map(sum, masks)]

    window_counter = toxicity.WindowCounter(benign_dict, toxic_dict, thresholds)
    toxic_batches = [
        [
            generate_text(insult, 80),
            "",
            f"{insult} {generate_text(1, 40)} {insult}s oaf",
        ]
        for insult in INSULTS
    ]
    for texts in [[""], *toxic_batches, [" "], toxic_batches[0]]:
        assert window_counter(pa.array(texts)).to_pylist() == list(
            map(reference_counts, texts)
        )
    assert all(reference_counts(toxic_batches[0][-1]))


@pytest.mark.parametrize(
    ("known", "is_toxic"),
    [([], False), ([(903, 0)], False), ([(903, 1), (908, 1)], True)],
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, known, is_toxic):
    input_df = documents(spark, EDGE_CASE_ROWS)
    [(score,)] = value_counts(
        score_toxicity(input_df, train_toxicity(input_df, labels(spark, known))),
        "score",
    )
    assert (score >= 0.5) == is_toxic


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    confusion = value_counts(
        scored_df.join(corpus.read(spark, sample_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion[0, 0] + confusion[1, 1] >= 0.97 * confusion.total()
    assert confusion[1, 1] > confusion[1, 0] + confusion[0, 1]


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        score_toxicity(
            empty_df, train_toxicity(empty_df, labels(spark, [(1, 1)]))
        ).collect()
        == []
    )
