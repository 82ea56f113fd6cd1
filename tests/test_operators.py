"""Test the skew-safe operators against plain Python, using data where a third of the rows share one key."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from gradewell.operators import ordering, skew
from gradewell.operators.dedup import keep_first, keep_latest
from gradewell.operators.history import with_running_and_rolling_sums
from gradewell.operators.medians import compute_medians

N_ROWS = 3000


@pytest.fixture(scope="module")
def records():
    rng = random.Random(3)
    keys = ["hot"] * 150 + [None] * 50 + [f"key {n}" for n in range(250)]
    ids = rng.sample(range(10**6), N_ROWS)
    return [
        {
            "id": row_id,
            "key": rng.choice(keys),
            "amount": rng.choice([5, rng.randrange(99)]),
        }
        for row_id in ids
    ]


@pytest.fixture
def rows(spark, records):
    return spark.createDataFrame(pa.Table.from_pylist(records))


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def get_largest_partition_share(df):
    sizes = Counter(
        partition_id
        for partition_id, *_ in df.select(spark_partition_id(), "*").collect()
    )
    return max(sizes.values()) / sum(sizes.values())


def sort_by_amount_desc(records):
    return sorted(records, key=lambda record: (-record["amount"], record["id"]))


def group_records(records):
    groups = defaultdict(list)
    for record in sorted(records, key=lambda record: record["id"]):
        groups[record["key"]].append(record)
    return groups


@pytest.mark.usefixtures("at_any_size")
def test_row_numbers(rows, records):
    numbered_df = ordering.with_row_numbers(
        rows, [desc("amount"), "id"], "place", total_as="total"
    )
    expected = {
        record["id"]: (row_num, N_ROWS)
        for row_num, record in enumerate(sort_by_amount_desc(records), start=1)
    }
    assert {row.id: (row.place, row.total) for row in numbered_df.collect()} == expected


@pytest.mark.usefixtures("at_any_size")
def test_running_totals(rows, records):
    totals_df = ordering.with_running_totals(
        rows, [desc("amount"), "id"], {"so_far": "amount"}, {"total": "amount"}
    )
    sums = list(accumulate(record["amount"] for record in sort_by_amount_desc(records)))
    expected = {
        record["id"]: (cumsum, sums[-1])
        for record, cumsum in zip(sort_by_amount_desc(records), sums)
    }
    assert {row.id: (row.so_far, row.total) for row in totals_df.collect()} == expected


@pytest.mark.usefixtures("at_any_size")
def test_previous_row(rows, records):
    lagged_df = ordering.with_previous_row(
        rows, [desc("amount"), "id"], ["id"], "before"
    )
    ids = [record["id"] for record in sort_by_amount_desc(records)]
    assert dict(lagged_df.select("id", "before.id").collect()) == dict(
        zip(ids, [None, *ids])
    )


def test_top_n_per_group_applies_limit_before_shuffle(rows, records, capsys):
    top_df = ordering.top_n_per_group(rows, ["key"], ["id"], 2, "place")
    assert {row.id for row in top_df.collect()} == {
        r["id"] for group in group_records(records).values() for r in group[:2]
    }
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("length", [1, 30, 700])
def test_running_and_rolling_sums(rows, records, length):
    expected = {}
    for group in group_records(records).values():
        amounts = [record["amount"] for record in group]
        for row_num, record in enumerate(group, start=1):
            expected[record["id"]] = (
                row_num,
                sum(amounts[:row_num]),
                sum(amounts[:row_num][-length:]),
            )

    actual = with_running_and_rolling_sums(
        rows, "key", ["id"], "amount", length
    ).collect()
    assert len(actual) == N_ROWS
    assert {
        row.id: (row.place, row.running_sum, row.rolling_sum) for row in actual
    } == expected


@pytest.mark.usefixtures("at_any_size")
def test_medians_skip_nulls(rows, records):
    groups = {(key, False): group for key, group in group_records(records).items()} | {
        (None, True): records
    }
    expected = {}
    for key, group in groups.items():
        values = [record["amount"] for record in group if record["amount"] > 60]
        expected[key] = (
            len(values),
            len(group) - len(values),
            statistics.median(values) if values else None,
        )

    with_nulls_df = rows.withColumn(
        "amount", when(col("amount") > 60, col("amount").cast("double"))
    )
    actual = compute_medians(with_nulls_df, ["key"], "amount").collect()
    assert {
        (row.key, row.is_overall): (row.n_values, row.n_missing, row.median)
        for row in actual
    } == expected


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_null_keys_without_duplicating_rows(
    spark, rows, records, how
):
    labels = {"hot": "a", None: "b", "key 7": "c", "absent": "d"}
    lookup_df = spark.createDataFrame(
        pa.table({"key": list(labels), "label": list(labels.values())})
    )
    expected = [
        (r["id"], labels.get(r["key"]))
        for r in records
        if how == "left" or r["key"] in labels
    ]
    assert sorted(
        skew.lookup_join(rows, lookup_df, ["key"], how).select("id", "label").collect()
    ) == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_split_across_partitions(rows, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    assert (
        get_largest_partition_share(
            skew.lookup_join(rows, rows.groupBy("key").count(), ["key"])
        )
        < 0.15
    )
    assert (
        get_largest_partition_share(
            with_running_and_rolling_sums(rows, "key", ["id"], "amount", 5)
        )
        < 0.15
    )
    assert (
        get_largest_partition_share(
            ordering.with_row_numbers(rows, ["amount", "id"], "place")
        )
        < 0.15
    )


def test_keep_first_and_keep_latest_preserve_whole_rows(rows, records):
    groups = group_records(records)
    first_by_key = {
        row.key: row.asDict()
        for row in keep_first(rows, "key", "id", dropped_as="dropped").collect()
    }
    assert first_by_key == {
        key: group[0] | {"dropped": len(group) - 1} for key, group in groups.items()
    }

    latest_by_key = {
        row.key: row.asDict()
        for row in keep_latest(rows, "key", ["amount", "id"]).collect()
    }
    assert latest_by_key == {
        key: max(group, key=lambda r: (r["amount"], r["id"]))
        for key, group in groups.items()
    }
