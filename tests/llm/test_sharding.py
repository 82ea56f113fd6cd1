"""Tests for shard assignment using a Feistel permutation."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from gradewell.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, value_counts, documents
from tests.support import lowered_size_limits

ROWS = [*EDGE_CASE_ROWS, *((doc_id, "the same text") for doc_id in range(85))]


@pytest.mark.parametrize("total", [0, 1, 2, 3, 4, 5, 17, 255, 256, 257, 10_000])
def test_permute_is_bijective(total):
    assert sorted(permute(np.arange(total), total, seed=7)) == list(range(total))


def test_permutation_is_uncorrelated_with_input_and_across_seeds():
    indices = np.arange(10_000)
    permuted_a, permuted_b = (permute(indices, len(indices), seed) for seed in (0, 1))
    assert (
        np.abs(np.corrcoef([indices, permuted_a, permuted_b]) - np.eye(3)).max() < 0.05
    )
    assert len(set(permute(indices * 10**9, 10**13, -1))) == len(indices)


def test_shards_are_balanced_and_derived_from_row_number(spark):
    rows = assign_shards(documents(spark, ROWS), 8, seed=3).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS)
    assert sorted(row.slot * 8 + row.shard for row in rows) == list(range(len(ROWS)))
    positions = permute(np.array([row.row_number for row in rows]), len(ROWS), 3)
    assert [divmod(position, 8) for position in positions] == [
        (row.slot, row.shard) for row in rows
    ]
    assert {(row["range"], row["hash"], row["row"]) for row in rows} == {("extra",) * 3}


def test_assignment_is_independent_of_input_order_and_partitioning(spark, configure):
    expected = value_counts(
        assign_shards(documents(spark, ROWS), 5), "doc_id", "text", "shard", "slot"
    )
    configure({"spark.sql.shuffle.partitions": "37"})
    assert (
        value_counts(
            assign_shards(documents(spark, ROWS[::-1]), 5),
            "doc_id",
            "text",
            "shard",
            "slot",
        )
        == expected
    )


def test_skewed_duplicates_are_spread_across_partitions_with_same_slots(spark):
    input_df = documents(
        spark,
        [*ROWS, *[(7, "again")] * 600, *[(None, None, "en"), (None, None, "de")] * 300],
    )
    columns = ["doc_id", "text", "lang", "row_number", "shard", "slot"]
    expected = value_counts(assign_shards(input_df, 8), *columns)
    with lowered_size_limits(spark):
        actual = (
            assign_shards(input_df, 8)
            .selectExpr(*columns, "spark_partition_id() AS task")
            .collect()
        )
    assert Counter(row[:-1] for row in actual) == expected
    assert max(Counter(row.task for row in actual).values()) < 300


def test_shard_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ROWS), 2),
        str(tmp_path / "shards"),
        rows_per_block=30,
    )
    [file] = (tmp_path / "shards/shard=1/block=1").glob("*.parquet")
    assert pq.ParquetFile(file).read()["slot"].to_pylist() == list(range(30, 50))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
