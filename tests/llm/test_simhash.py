"""Tests for SimHash fingerprints and Hamming search against brute-force references."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripflow.llm import pigeonhole
from tripflow.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tripflow.operators.graphs import find_component_roots
from tripflow.scratch import materialize


def brute_force_components(values, max_distance):
    adjacency = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    return find_component_roots(*np.nonzero(adjacency), len(values))


def generate_clustered_values(crowd=1500):
    """Generate chains with steps near the Hamming threshold and a dense cluster sharing 40 bits."""
    rng, values = np.random.default_rng(3), []
    for value in rng.integers(0, 2**64, 150, np.uint64).tolist():
        for num_flips in rng.integers(1, 7, 8):
            value ^= sum(
                1 << bit for bit in rng.choice(64, num_flips, replace=False).tolist()
            )
            values.append(value)
    values += (rng.integers(0, 2**24, crowd) + (0x5A5A5A5A5A << 24)).tolist()
    return np.unique(np.array(values, np.uint64).view(np.int64))


@pytest.mark.parametrize(
    "text, shingles",
    [
        (
            "A b\tC  d\nÉ a b c d",
            "a b c d,b c d É,c d É a,d É a b,É a b c,a b c d".split(","),
        ),
        (" Two words ", ["two words"]),
        (" \n", []),
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark, text, shingles):
    hashes = (
        spark.range(1)
        .select(F.array(*(F.xxhash64(F.lit(s)) for s in shingles)))
        .first()[0]
    )
    bits = (2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64))
    assert fingerprint(text.encode(), 4) % 2**64 == sum(
        is_set << bit for bit, is_set in enumerate(bits)
    )


@pytest.mark.parametrize(
    "distance, parts, tile_rows", [(4, 4, 100), (4, 2, 2048), (0, 1, 2048)]
)
def test_hamming_edge_components_match_brute_force(
    spark, monkeypatch, distance, parts, tile_rows
):
    monkeypatch.setattr(pigeonhole, "part_count", lambda *_: parts)
    values = generate_clustered_values()
    values_df = spark.createDataFrame(pa.table({"value": values}))
    edges = pigeonhole.find_hamming_edges(
        values_df, distance, tile_rows, materialize
    ).toArrow()
    endpoints = (np.searchsorted(values, column.to_numpy()) for column in edges.columns)
    assert (
        find_component_roots(*endpoints, len(values))
        == brute_force_components(values, distance)
    ).all()


def test_threshold_allocation_minimizes_cost_under_sum_constraint():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    feasible = [
        choice for choice in product(range(-1, 4), repeat=3) if sum(choice) == 3 - 3 + 1
    ]
    for index, allocation in enumerate(pigeonhole.allocate_thresholds(costs).T):
        optimal = min(
            feasible, key=lambda choice: costs[range(3), np.add(choice, 1), index].sum()
        )
        assert tuple(allocation) == optimal


def test_plan_groups_correlated_bits_and_lowers_their_thresholds_for_dense_cluster(
    spark,
):
    # Verifying a cluster this large costs more than the 137 probes needed to avoid it.
    values = generate_clustered_values(crowd=30_000)
    values_df = spark.createDataFrame(pa.table({"value": values}))
    plan = pigeonhole.plan_search(values_df, len(values), 4)
    skewed_parts = [index for index, part in enumerate(plan.parts) if min(part) >= 24]
    thresholds = plan.thresholds(values[values >> 24 == 0x5A5A5A5A5A])
    assert sorted(bit for part in plan.parts for bit in part) == list(range(64))
    assert len(skewed_parts) == 2 and (thresholds.sum(axis=0) == 4 - 4 + 1).all()
    assert thresholds[skewed_parts].max() < thresholds.max(axis=0).min()


def test_part_count_decreases_with_corpus_size():
    assert [pigeonhole.part_count(10**power, 4) for power in (5, 8, 11)] == [4, 3, 2]


def test_lowest_doc_id_labels_each_group_and_survives_deduplication(spark):
    original = generate_text("original", 2000)
    rows = [(n, f"{original} {n}") for n in range(5, 25)] + make_edge_case_rows()
    rows += [(30, original.upper()), (None, original), (31, generate_text("other"))]
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    fingerprints = np.array([fingerprint((row[1] or "").encode(), 4) for row in rows])
    component_ids = [rows[root][0] for root in brute_force_components(fingerprints, 4)]

    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = zip((row[0] for row in rows), fingerprints.tolist(), component_ids)
    assert sorted(
        map(str, collect_sorted_rows(near_duplicate_groups(docs_df)))
    ) == sorted(map(str, expected))
    deduped_df = materialize(drop_near_duplicates(docs_df))
    assert (
        deduped_df.columns == docs_df.columns
        and deduped_df.exceptAll(docs_df).isEmpty()
    )
    expected_ids = [None, -8, -7, -6, -6, -5, -4, -3, 5, 31, 2**62]
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")
    ] == expected_ids
