"""Tests for PCA whitening against a dense eigendecomposition, including low rank and ties."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from folioforge.llm import queries, whitening
from tests.llm.embeddings import (
    make_embedding_table,
    is_finite,
    read_embeddings,
    make_invalid_rows,
    write_embeddings,
)


def compute_top_components_locally(matrix, n_components):
    centred, passes = matrix - matrix.mean(axis=0), []

    def multiply(right):
        passes.append(left := centred @ right)
        return left.T @ left, centred.T @ left

    total_scatter = np.square(centred).sum()
    return *whitening._top_singular_vectors(
        multiply, matrix.shape[1], total_scatter, n_components, seed=0
    ), len(passes)


def test_query_matches_dense_eigendecomposition(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(0.3, np.linspace(1, 0.2, 12), (200, 12))
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in enumerate([*vectors, *[vectors[0]] * 100])
    ]
    data_dir = write_embeddings(tmp_path, rows + make_invalid_rows(12, 1000))
    finite_rows = sorted(
        row[:2] for row in read_embeddings(data_dir) if is_finite(row[1])
    )
    quantized = np.floor(256 * np.array([vector for _, vector in finite_rows])).astype(
        int
    )
    distinct = np.unique(quantized, axis=0)
    eigvals, eigvecs = (
        x[..., ::-1] for x in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    expected = (
        (quantized - distinct.mean(axis=0)) @ eigvecs[:, :4] / np.sqrt(eigvals[:4])
    )

    result_df = queries.whitened_embeddings(spark, data_dir)
    dtypes = [dtype for _, dtype in result_df.dtypes]
    assert dtypes == ["bigint", "int", "bigint", "bigint", "double", "double", "double"]
    table = result_df.orderBy("vec_id", "component").toArrow()
    actual = {
        name: table[name].to_numpy().reshape(300, 4) for name in table.column_names
    }
    assert (actual["vec_id"].T == np.arange(300)).all()
    assert (actual["component"] == [1, 2, 3, 4]).all()
    assert (actual["n"] == 200).all()
    assert (
        actual["deviation"].T
        == np.square(200 * quantized - distinct.sum(axis=0)).sum(axis=1)
    ).all()
    signs = np.sign(actual["whitened"][0] * expected[0])
    np.testing.assert_allclose(actual["whitened"] * signs, expected, atol=1e-11)
    np.testing.assert_allclose(
        actual["explained"][7], eigvals[:4] / eigvals.sum(), rtol=1e-12
    )
    assert actual["identity_error"].max() < 1e-12


@pytest.mark.parametrize(
    "case", ["flat", "constant entries", "low rank", "tied", "steep"]
)
def test_components_are_eigenvectors_to_double_precision(case):
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((900, 64))
    half_block = rng.standard_normal((300, 32)) * 0.7 ** np.arange(32)
    matrix = {
        "flat": noise,
        "constant entries": noise * (np.arange(64) % 9 > 0),
        "low rank": noise[:, :20] @ rng.standard_normal((20, 64)),
        "tied": np.kron(np.eye(2), np.vstack([half_block, -half_block])),
        "steep": noise * 0.1 ** np.arange(64),
    }[case]
    components, eigvals, _ = compute_top_components_locally(matrix, 4)
    scatter = np.cov(matrix.T, bias=True) * len(matrix)
    np.testing.assert_allclose(eigvals, np.linalg.eigvalsh(scatter)[:-5:-1], rtol=1e-9)
    np.testing.assert_allclose(components @ components.T, np.eye(4), atol=1e-13)
    assert (
        np.abs(scatter @ components.T - components.T * eigvals).max()
        < 1e-13 * eigvals[0]
    )


def test_high_dimensional_vectors_converge_in_few_passes():
    matrix = np.random.default_rng(2).standard_normal((2000, 768)) / np.sqrt(
        np.arange(1, 769)
    )
    assert compute_top_components_locally(matrix, 4)[2] < 30


def test_fit_drops_zero_variance_components(spark):
    collinear_rows = [
        (1, [1, 2, 5], 0),
        (1, [1, 2, 5], 0),
        (None, [4, 6, 5], 0),
        (None, [4, 6, 5], None),
    ]
    invalid_rows = [(7, [1, 2], 0), (8, [], 0), *make_invalid_rows(3, 10)]
    vectors_df = spark.createDataFrame(
        make_embedding_table(collinear_rows + invalid_rows)
    )
    model = whitening.fit(vectors_df, 4)
    np.testing.assert_allclose(model.components, [[0.6, 0.8, 0]], atol=1e-14)
    assert (model.n_rows, *model.variances) == (4, pytest.approx(6.25))
    whitened = [
        (row.vec_id, *row.whitened)
        for row in whitening.whiten(vectors_df, model).collect()
    ]
    assert whitened == [(1, pytest.approx(-1))] * 2 + [(None, pytest.approx(1))] * 2


def test_identical_rows_yield_no_components(spark):
    table = make_embedding_table([(1, [0.1, 0.7], 0)] * 3, pa.float64())
    assert not len(whitening.fit(spark.createDataFrame(table), 2).components)


@pytest.mark.parametrize("rows", [[], make_invalid_rows(4, 0), [(1, [1, 2], 0)]])
def test_query_returns_no_rows_for_input_without_variance(spark, tmp_path, rows):
    assert (
        queries.whitened_embeddings(spark, write_embeddings(tmp_path, rows)).collect()
        == []
    )
