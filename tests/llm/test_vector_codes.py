"""Test product quantization and cover trees against brute-force nearest-centroid assignment."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from folioforge.llm import queries, vector_codes
from folioforge.llm.batches import lengths_to_offsets
from folioforge.llm.cover_tree import BASE, CoverTree
from tests.llm.embeddings import (
    make_embedding_table,
    is_finite,
    read_embeddings,
    make_invalid_rows,
    write_embeddings,
)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_product_quantization(rows):
    rows = sorted(row for row in rows if is_finite(row[1]))
    fixed_point_vectors = np.floor(1024 * np.array([row[1] for row in rows])).astype(
        int
    )
    codes, errors, codebook_values = [], 0, []
    for subvectors in np.split(fixed_point_vectors, 4, axis=1):
        codebook = subvectors[:256].copy()
        for _ in range(4):
            nearest = squared_distances(subvectors, codebook).argmin(axis=1)
            for cluster_id in set(nearest):
                codebook[cluster_id] = (
                    subvectors[nearest == cluster_id].sum(axis=0)
                    // (nearest == cluster_id).sum()
                )
        codes.append(squared_distances(subvectors, codebook).argmin(axis=1))
        errors += squared_distances(subvectors, codebook).min(axis=1)
        codebook_values += codebook.ravel().tolist()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    return [
        (row[0], bytes(code).hex(), error, error_by_label[row[2]], digest)
        for row, code, error in zip(rows, zip(*codes), errors)
    ]


def generate_clustered_points(rng, n_points):
    centroids = rng.integers(-1000, 1000, (20, 8))
    noise = rng.integers(-9, 9, (n_points, 8))
    return centroids, centroids[rng.integers(20, size=n_points)] + noise


def test_query_matches_reference_kmeans_on_sample(spark, sample_dir):
    result = queries.compressed_embeddings(spark, sample_dir)
    assert sorted(result.collect()) == reference_product_quantization(
        read_embeddings(sample_dir)
    )


@pytest.mark.parametrize("n_rows", [5, 1500])
def test_query_matches_reference_kmeans_on_ties_and_duplicates(spark, tmp_path, n_rows):
    vectors = np.random.default_rng(0).integers(-7, 7, (n_rows, 12)) / 1000
    vectors[::3] = vectors[0]
    rows = [(900 - i, vector, i % 3 or None) for i, vector in enumerate(vectors)]
    data_dir = write_embeddings(tmp_path, rows + make_invalid_rows(12, -5000))
    result = queries.compressed_embeddings(spark, data_dir)
    assert sorted(result.collect()) == reference_product_quantization(
        read_embeddings(data_dir)
    )


@pytest.mark.parametrize("spread, length", [(2, 3), (200, 16), (200, 90), (2**52, 4)])
def test_cover_tree_codes_and_totals_match_brute_force(spread, length):
    rng = np.random.default_rng(1)
    points, centroids = (rng.integers(-spread, spread, (n, length)) for n in (700, 30))
    tree = CoverTree.from_bytes(CoverTree.build(points).to_bytes())
    exact_points = points.astype(object)
    nearest = squared_distances(exact_points, centroids).argmin(axis=1)
    assert (tree.codes(centroids) == nearest).all()
    expected = [
        [*exact_points[nearest == n].sum(axis=0), (nearest == n).sum()]
        for n in range(30)
    ]
    assert tree.totals(centroids).tolist() == expected


def test_node_radii_cover_their_points_and_shrink_with_depth():
    tree = CoverTree.build(generate_clustered_points(np.random.default_rng(2), 3000)[1])
    child_offsets = 1 + lengths_to_offsets(tree.n_children)
    for node, (start, size) in enumerate(zip(tree.starts, tree.sizes)):
        distances = np.linalg.norm(
            tree.points[start : start + size] - tree.points[start], axis=1
        )
        assert distances.max() == pytest.approx(tree.radii[node])
        if children := range(child_offsets[node], child_offsets[node + 1]):
            assert (tree.starts[children[0]], tree.sizes[children].sum()) == (
                start,
                size,
            )
            assert tree.radii[children].max() <= tree.radii[node] / BASE


def test_clusters_are_assigned_as_whole_subtrees():
    centroids, points = generate_clustered_points(np.random.default_rng(3), 10_000)
    _, sizes, _ = CoverTree.build(points).assign(centroids)
    assert sizes.sum() == 10_000 and len(sizes) < 100


def test_reported_error_matches_reconstruction_error(spark):
    vectors = np.random.default_rng(4).integers(-50, 50, (60, 7)).tolist()
    rows = [
        (i // 2 or None, vector, 0) for i, vector in enumerate(vectors + vectors[:3])
    ]
    embeddings = spark.createDataFrame(
        make_embedding_table([*rows, (99, [1, 2], 0)], pa.int64())
    )
    codebooks = vector_codes.fit(embeddings, n_parts=2, n_entries=8, rounds=1)
    encoded = vector_codes.encode(embeddings, codebooks)
    actual = encoded.withColumn(
        "decoded", vector_codes.decode("code", codebooks)
    ).collect()
    assert [(row.vec_id, row.embedding, row.label) for row in actual] == rows
    for row in actual:
        assert row.error == np.square(np.subtract(row.embedding, row.decoded)).sum()
        assert (len(row.code), row.cell) == (2, "own")


def test_error_is_null_on_int64_overflow(spark):
    embeddings = spark.createDataFrame(
        make_embedding_table([(1, [3], 0), (2, [2**40], 0)], pa.int64())
    )
    encoded = vector_codes.encode(
        embeddings, vector_codes.fit(embeddings, n_parts=1, n_entries=1, rounds=0)
    )
    assert [row.error for row in encoded.collect()] == [0, None]


@pytest.mark.parametrize("rows", [[], make_invalid_rows(4, 0)])
def test_input_without_valid_vectors_returns_no_rows(spark, tmp_path, rows):
    assert (
        queries.compressed_embeddings(spark, write_embeddings(tmp_path, rows)).collect()
        == []
    )
