"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from gradewell.llm import simhash
from gradewell.llm.components import find_connected_components
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words


def fingerprint(text):
    tokens = [word.encode().lower() for word in words(text)]
    shingles = (
        [b" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_components(fingerprints, max_distance=4):
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return components(fingerprints, edges)


def make_near_duplicate_rows():
    rows = []
    for seed in range(6):
        tokens = generate_text(seed, 400).split()
        for edit in range(12):
            tokens[edit * 30] = "edited"
            rows.append(
                (
                    500 - len(rows),
                    " ".join(tokens).upper() if edit % 2 else "\n".join(tokens),
                )
            )
    return [
        *rows,
        (None, rows[0][1]),
        *((doc_id, generate_text("copied", 30)) for doc_id in range(40)),
        *EDGE_CASE_ROWS,
    ]


def test_groups_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = brute_force_components(fingerprints)
    min_id_by_root = {}
    for doc_id, value in sorted(
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ):
        min_id_by_root.setdefault(roots[value], doc_id)
    actual = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert len(set(roots.values())) < len(set(fingerprints)) - 20
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(
        (row[0], value, min_id_by_root.get(roots[value]))
        for row, value in zip(rows, fingerprints)
    )


def test_deduplication_keeps_one_document_per_group(spark, as_if_large):
    input_df = documents(
        spark, [*EDGE_CASE_ROWS, (2, "a copy"), (1, "A COPY"), (1, "a  copy")]
    )
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [1, 900, 903, 904, 905, 906, 907, 908, 909, 909, None, None, -(2**63)]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


@pytest.mark.parametrize("keyed_segments", range(1, 6))
def test_keys_and_chain_filter_detect_all_four_bit_differences(keyed_segments):
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(0, 64, 2), 4)],
        np.uint64,
    )
    detected = np.zeros(len(differences), bool)
    for start, mask in simhash.chain_keys(4, keyed_segments):
        candidates = np.flatnonzero(differences & np.uint64(mask) == 0)
        detected[
            candidates[
                simhash._filter_by_chain_distance(
                    differences[candidates],
                    np.full(len(candidates), start),
                    simhash._chain_masks(4),
                )
            ]
        ] = True
    assert detected.all()


@pytest.mark.parametrize(("distance", "keyed_segments"), [(4, 2), (3, 4), (0, None)])
def test_splitting_skewed_buckets_preserves_components(
    spark, monkeypatch, configure, distance, keyed_segments
):
    monkeypatch.setattr(simhash, "BLOCK_FINGERPRINTS", 40)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(1)
    fingerprints = [
        -1 - sum(1 << bit for bit in rng.sample(range(0, 63, 2), rng.randint(2, 7)))
        for _ in range(400)
    ]
    input_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = simhash.close_fingerprints(input_df, distance, keyed_segments).collect()
    assert components(fingerprints, edges) == brute_force_components(
        fingerprints, distance
    )


def test_large_component_is_paired_only_with_other_components(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(simhash, "BLOCK_FINGERPRINTS", 50)
    members_df = spark.range(4000).selectExpr(
        "id AS fingerprint", "0 AS start", "id % 2 AS bucket"
    )
    block_pairs_df = simhash.assign_block_pairs(
        members_df.selectExpr("*", "if(fingerprint IN (1, 3), fingerprint, 0) AS root")
    )
    replica_counts = Counter(row.fingerprint for row in block_pairs_df.collect())
    assert replica_counts == dict.fromkeys(range(5, 4000, 2), 1) | {1: 41, 3: 41}


def test_connected_components_of_long_path_and_large_star_graphs(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 300)), (50, 50)]
    actual = dict(
        find_connected_components(
            spark.createDataFrame(edges, "one long, other long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 300), 999], 100
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
