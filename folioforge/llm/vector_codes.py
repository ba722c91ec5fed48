"""Product quantization (Jegou, Douze and Schmid 2011), trained by Lloyd's algorithm on cover trees.

Each vector is split into equal-length subvectors, and each subvector is encoded as the index of the
nearest centroid in its subspace's codebook. Vectors are integers (see
``vectors.quantize_embedding``) and all arithmetic is exact, so codebooks and codes do not depend on
partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioforge.functions.arrow import from_matrix, to_matrix
from folioforge.llm import batches
from folioforge.llm.cover_tree import CoverTree, fits_in_double
from folioforge.llm.vectors import (
    collect_cell_sums,
    most_common_length,
    filter_valid_vectors,
)
from folioforge.sources.scratch import materialize, release

# Codes use one byte per subvector.
MAX_ENTRIES = 256
# Trees are built per chunk of at most this many values, which bounds task memory.
_CHUNK_VALUES = 1 << 20


@dataclass(frozen=True)
class Codebooks:
    """Centroid ``entries``, indexed by (subspace, code, dimension), for vectors of ``length``."""

    entries: np.ndarray
    length: int


def fit(
    vectors: DataFrame, n_parts: int = 4, n_entries: int = 256, rounds: int = 4
) -> Codebooks:
    """Train codebooks on the integer ``embedding`` column, initialized from the lowest ``vec_id``s.

    Each iteration moves every centroid to the mean of its assigned subvectors, rounded down;
    centroids with no assignments are unchanged. The cover trees are built and materialized once.
    Each iteration reads them and shuffles only per-task totals.

    Vectors that are null, contain a null or differ from the most common length are excluded.
    Vectors are zero-padded if their length is not divisible by ``n_parts``. Duplicate rows are all
    counted. During initialization, ties on id are broken by vector and null ids sort last. With
    fewer than ``n_entries`` rows there is one centroid per row, so empty input yields none. Other
    columns are ignored.
    """
    if not 0 < n_entries <= MAX_ENTRIES:
        raise ValueError(f"A codebook has 1 to {MAX_ENTRIES} entries, not {n_entries}.")
    if not (length := most_common_length(vectors)):
        return Codebooks(np.empty((n_parts, 0, 0), np.int64), 0)
    valid_vectors = filter_valid_vectors(vectors, length).select("vec_id", "embedding")
    seed_rows = valid_vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").take(
        n_entries
    )
    centroids = _split_subvectors(
        np.array([row.embedding for row in seed_rows]), n_parts
    )

    def build_trees(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for matrix in _iter_matrix_chunks(
            batch["embedding"] for batch in record_batches
        ):
            trees = [
                CoverTree.build(points).to_bytes()
                for points in _split_subvectors(matrix, n_parts)
            ]
            yield pa.record_batch({"part": np.arange(n_parts), "tree": trees})

    cover_trees = materialize(
        valid_vectors.select("embedding").mapInArrow(
            build_trees, "part bigint, tree binary"
        )
    )
    for _ in range(rounds):
        centroids = _run_lloyd_iteration(cover_trees, centroids)
    release(cover_trees)
    return Codebooks(centroids, length)


def encode(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add each row's ``code`` (one byte per subvector) and squared reconstruction ``error``.

    Ties resolve to the lower index, and ``error`` is null if it overflows 64 bits. Rows whose
    vector is null, contains a null or has the wrong length are dropped. Duplicates and null ids are
    kept. Other columns are preserved, but existing ``code`` or ``error`` columns are overwritten.
    """
    centroids = codebooks.entries

    @F.arrow_udf("code binary, error bigint")
    def encode_batches(embeddings: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for matrix in _iter_matrix_chunks(embeddings):
            subvectors = _split_subvectors(matrix, len(centroids))
            codes = np.array(
                [
                    CoverTree.build(x).codes(codebook)
                    for x, codebook in zip(subvectors, centroids)
                ]
            )
            dtype = (
                np.int64
                if fits_in_double(matrix) and fits_in_double(centroids)
                else object
            )
            residuals = subvectors.astype(dtype) - np.take_along_axis(
                centroids, codes[:, :, None], axis=1
            )
            errors = (residuals * residuals).sum(axis=(0, 2))
            offsets = np.arange(len(matrix) + 1) * len(centroids)
            yield pa.StructArray.from_arrays(
                [
                    batches.from_bytes(codes.T.astype(np.uint8).ravel(), offsets).cast(
                        pa.binary()
                    ),
                    pa.array(errors, pa.int64(), mask=errors > np.iinfo(np.int64).max),
                ],
                ["code", "error"],
            )

    encoded = filter_valid_vectors(vectors, codebooks.length).withColumn(
        "code", encode_batches("embedding")
    )
    return encoded.withColumns(
        {"code": F.col("code.code"), "error": F.col("code.error")}
    )


def decode(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code, or return null if the code is null."""
    centroids = codebooks.entries
    length = codebooks.length

    @F.arrow_udf("array<bigint>")
    def decode_batch(codes: pa.Array) -> pa.Array:
        indices = batches.to_bytes(codes.fill_null(bytes(len(centroids))))[0].reshape(
            len(codes), -1
        )
        subvectors = centroids[np.arange(len(centroids)), indices]
        return from_matrix(subvectors.reshape(len(codes), -1)[:, :length])

    return F.when(F.isnotnull(code), decode_batch(code))


def _run_lloyd_iteration(cover_trees: DataFrame, centroids: np.ndarray) -> np.ndarray:
    shape = (*centroids.shape[:2], centroids.shape[2] + 1)

    def sum_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for batch in record_batches:
            for subspace, tree in zip(batch["part"].to_pylist(), batch["tree"]):
                totals[subspace] += CoverTree.from_bytes(tree.as_py()).totals(
                    centroids[subspace]
                )
        values = pa.array(totals.ravel(), pa.decimal128(38, 0))
        yield pa.record_batch({"cell": np.arange(totals.size), "value": values})

    cell_sums = collect_cell_sums(
        cover_trees.mapInArrow(sum_partition, "cell bigint, value decimal(38, 0)")
    )
    totals = np.array([int(value) for value in cell_sums], object).reshape(shape)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )


def _iter_matrix_chunks(embeddings: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    for matrix in map(to_matrix, embeddings):
        chunk_rows = max(_CHUNK_VALUES // matrix.shape[1], 1)
        yield from (
            matrix[start : start + chunk_rows]
            for start in range(0, len(matrix), chunk_rows)
        )


def _split_subvectors(matrix: np.ndarray, n_parts: int) -> np.ndarray:
    """Split integer vectors into zero-padded subvectors, indexed by (subspace, row, dimension)."""
    integers = matrix.astype(np.int64, casting="safe")
    padded = np.pad(integers, [(0, 0), (0, -matrix.shape[1] % n_parts)])
    return padded.reshape(len(matrix), n_parts, -1).swapaxes(0, 1)
