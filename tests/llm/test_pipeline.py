"""Integration tests for the corpus pipeline stages and predefined queries. The injected texts are synthetic."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gradewell.llm import corpus, quality, queries
from gradewell.llm.packing import assemble_sequences, resolve_tokenizer_path
from gradewell.storage.scratch import stage
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words

BENCHMARK_ITEM = generate_text("item", 25)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 80, lang), lang)
    for doc_id, lang in enumerate(["en", "de", "fr"] * 8)
]


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_each_stage_processes_previous_stage_output(spark, folder):
    injected_rows = [
        (50, CLEAN_ROWS[0][1].upper()),
        (51, f"{generate_text(51, 40)} {BENCHMARK_ITEM}"),
        (52, f"{generate_text(52, 40)} ann@example.org"),
    ]
    docs_df = input_df = documents(
        spark,
        [
            *CLEAN_ROWS,
            *injected_rows,
            *(row for row in EDGE_CASE_ROWS if row[0] not in (903, 904, 907)),
        ],
    )
    ids = Counter(row.doc_id for row in input_df.collect())
    dropped = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, str(folder)))
        assert docs_df.dtypes == input_df.dtypes
        previous_ids = ids
        ids = Counter(row.doc_id for row in docs_df.collect())
        dropped.append(previous_ids - ids)
    assert dropped == [
        Counter([900, 901, 902, 905, None]),
        Counter([50, 908]),
        Counter([51]),
        Counter(),
    ]
    assert docs_df.where("doc_id = 52").first().text.endswith(" [EMAIL]")
    pieces_df = stage(corpus_pipeline.pack(spark, docs_df, str(folder)))
    assert Counter(row.doc_id for row in pieces_df.where("piece = 0").collect()) == ids
    [sequence] = (
        assemble_sequences(pieces_df).where("array_contains(doc_ids, 52)").collect()
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    assert f"{generate_text(52, 40)} [EMAIL]" in tokenizer.decode(
        np.frombuffer(sequence.ids, "<u4").tolist()
    )


def test_pipeline_handles_empty_input(spark, folder):
    spark.createDataFrame([], corpus.SCHEMAS["documents"]).write.parquet(
        str(folder / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(folder))
    assert result_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    ]
    assert result_df.collect() == []


def test_shard_sizes_and_checksums_match_source_texts(spark, sample_dir, texts):
    actual = {
        row.doc_id: (row.size, row.text_crc32)
        for row in queries.document_shards(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }


def test_unchanged_document_digests_match_source_words(spark, sample_dir, texts):
    unchanged = (
        queries.repeated_passages(spark, sample_dir).where("n_removed = 0").collect()
    )
    assert len(texts) / 2 < len(unchanged) < len(texts)
    assert all(
        row.kept_sha256
        == sha256(" ".join(words(texts[row.doc_id])).encode()).hexdigest()
        for row in unchanged
    )


def test_native_operator_plans_contain_no_python_execution(spark, sample_dir, capsys):
    queries.conversation_digests(
        corpus.read(spark, sample_dir, "conversations")
    ).explain()
    quality.compute_text_statistics(
        corpus.read(spark, sample_dir, "documents")
    ).explain()
    queries.personal_data_spans(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("FileScan") == 3
    assert not any(keyword in plans for keyword in ("Python", "Arrow", "Pandas", "RDD"))
