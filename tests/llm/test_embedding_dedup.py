"""Tests that near-duplicate embedding detection matches a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from folioforge.llm import embedding_dedup, queries
from folioforge.llm.stable_hashing import HashFamily, unit_rows
from folioforge.sources.scratch import materialize
from tests.llm.embeddings import (
    make_embedding_table,
    is_finite,
    read_embeddings,
    make_invalid_rows,
    write_embeddings,
)


def brute_force_dedup(rows):
    valid_rows = [
        row for row in rows if is_finite(row[1]) and any(row[1]) and row[2] is not None
    ]
    ids, vectors, labels = map(np.array, zip(*valid_rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = ids
    while (
        (next_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        != component_ids
    ).any():
        component_ids = next_ids
    results = {
        x: (x, n - 1, root, x == root)
        for x, n, root in zip(ids, adjacency.sum(axis=1), component_ids)
    }
    return sorted(results.get(row[0], (row[0], 0, row[0], True)) for row in rows)


def generate_near_duplicate_rows():
    """Generate random vectors, tight to loose clusters, exact and scaled copies, a chain and edge cases."""
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((300, 32)))
    for centroid, noise in zip(vectors[:4], (0.05, 0.18, 0.27, 0.35)):
        vectors += list(centroid + noise * rng.standard_normal((150, 32)))
    vectors += [vectors[0]] * 90 + [vectors[9] * 3, vectors[9] / 7, -vectors[9]] * 2
    vectors += [
        [np.cos(angle), np.sin(angle), *[0] * 30] for angle in np.arange(30) * 0.15
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (x, vector, index % 2) for index, (x, vector) in enumerate(zip(ids, vectors))
    ]
    edge_cases = [
        (-1, vectors[0], None),
        (-2, vectors[0], None),
        (-3, [0] * 32, 0),
        (-4, [0] * 32, 0),
    ]
    return rows + edge_cases + make_invalid_rows(32, 5000)


def test_query_matches_brute_force(spark, tmp_path):
    data_dir = write_embeddings(tmp_path, generate_near_duplicate_rows())
    result = queries.embedding_components(spark, data_dir)
    assert sorted(result.collect()) == brute_force_dedup(read_embeddings(data_dir))


def test_small_tiles_count_each_edge_once(spark):
    vectors = spark.createDataFrame(
        make_embedding_table(generate_near_duplicate_rows(), pa.float64())
    )
    result = embedding_dedup.find_near_duplicates(
        vectors, within="label", tile_size=7, seed=5
    )
    assert sorted(result.collect()) == brute_force_dedup(generate_near_duplicate_rows())


def test_skewed_buckets_keep_all_pairs_and_self_join_reuses_exchange(spark):
    vectors = 1 + 0.6 * np.random.default_rng(3).standard_normal((600, 16))
    table = make_embedding_table(
        ((x, row, 0) for x, row in enumerate(vectors)), pa.float64()
    )
    members = spark.createDataFrame(table).selectExpr(
        "vec_id AS cell", "label AS scope", "embedding", "vec_id % 5 > 0 AS is_alone"
    )
    members = materialize(members)
    family = HashFamily(
        width=1.5, n_projections=2, n_tables=2, max_differing_bits=24, seed=0
    )
    skewed_buckets = materialize(
        embedding_dedup._find_skewed_buckets(members, family, tile_size=40)
    )
    entries = embedding_dedup._build_cell_entries(members, family, range(2))
    candidate_pairs = embedding_dedup._find_candidate_cell_pairs(
        entries, skewed_buckets, family, tile_size=40
    )

    unit_vectors = unit_rows(vectors)
    buckets = np.column_stack(
        [family.buckets(unit_vectors, table) for table in range(2)]
    )
    sketches = family.sketches(unit_vectors).view(np.uint64)
    is_similar = np.bitwise_count(sketches[:, None] ^ sketches).sum(axis=2) <= 24
    expected = np.argwhere(
        np.triu((buckets[:, None] == buckets).any(axis=2) & is_similar, 1)
    )
    assert sorted(map(list, candidate_pairs.collect())) == expected.tolist()
    assert len(expected) > 1_000 and not skewed_buckets.isEmpty()
    plan = candidate_pairs._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange [tile" in plan


def test_tight_cluster_is_connected_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        embedding_dedup, "_check_tiles", lambda tiles, min_cosine: iter(())
    )
    cluster = 1 + 0.01 * np.random.default_rng(1).standard_normal((3000, 16))
    vectors = spark.createDataFrame(
        make_embedding_table((x, row, 0) for x, row in enumerate(cluster))
    )
    result = embedding_dedup.find_near_duplicates(vectors)
    assert sorted(result.collect()) == [(x, 2999, 0, x == 0) for x in range(3000)]


def test_handles_duplicate_ids_null_ids_and_extreme_norms(spark):
    rows = [
        (5, [1e200, 0], 0),
        (5, [1e200, 0], 1),
        (None, [1e-200, 0], 2),
        (5, [0, 1], 3),
    ]
    rows += [(3, [0, 2], None), (None, [-1, 0], 0), (1, [1, 0, 0], 0), (2, [], 0)]
    vectors = spark.createDataFrame(make_embedding_table(rows, pa.float64()))
    result = embedding_dedup.find_near_duplicates(vectors)
    expected = [(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (5, 1, 3, False)]
    expected += [
        (3, 1, 3, True),
        (None, 0, None, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
    ]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.embedding_components(spark, write_embeddings(tmp_path, [])).collect()
        == []
    )


@pytest.mark.parametrize("n_vectors", [100, 10**7])
def test_recall_at_threshold_meets_target(n_vectors):
    family = HashFamily.for_search(0.93, n_vectors, miss=0.02, seed=0)
    anchors, random_vectors = map(
        unit_rows, np.random.default_rng(2).standard_normal((2, 20_000, 64))
    )
    orthogonal = unit_rows(
        random_vectors - anchors * (anchors * random_vectors).sum(axis=1, keepdims=True)
    )
    neighbors = 0.93 * anchors + np.sqrt(1 - 0.93**2) * orthogonal

    def count_collisions(vectors):
        tables = range(family.n_tables)
        return sum(
            family.buckets(anchors, table) == family.buckets(vectors, table)
            for table in tables
        )

    differing_bits = np.bitwise_count(
        (family.sketches(anchors) ^ family.sketches(neighbors)).view(np.uint64)
    )
    is_candidate = (count_collisions(neighbors) > 0) & (
        differing_bits.sum(axis=1) <= family.max_differing_bits
    )
    assert is_candidate.mean() >= 0.98
    assert count_collisions(orthogonal).mean() / family.n_tables * n_vectors < 200
