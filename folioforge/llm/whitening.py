"""PCA whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation (Golub and Kahan 1965).

Let ``X`` be the centred data matrix. Each step computes a left vector from ``X v`` and the next
right vector from ``X^T u`` in a single pass. The SVD of the resulting small bidiagonal matrix gives
the standard deviations and principal components. The covariance matrix is never formed.

A left vector has one entry per row, so it is stored implicitly as the ``w`` for which ``u = X w``.
Each task computes its own slice of ``u``, nothing is written between steps, and no state is lost if
an executor fails.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioforge.functions.arrow import from_matrix, to_matrix
from folioforge.llm import batches
from folioforge.llm.vectors import (
    collect_cell_sums,
    most_common_length,
    filter_valid_vectors,
)
from folioforge.sources.scratch import materialize, release

# Residuals below this fraction of the largest singular value are treated as rounding error.
_CONVERGENCE_TOLERANCE = 1e-14
# Directions with a lower explained variance ratio are numerically indistinguishable from constant.
_MIN_VARIANCE_RATIO = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """Fitted PCA whitening parameters.

    ``components`` has one unit vector per row, sorted by descending ``variances`` (computed with
    divisor ``n_rows``). ``identity_error`` is the maximum absolute difference between the covariance
    of the whitened training rows and the identity matrix.
    """

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def fit(vectors: DataFrame, n_components: int, seed: int = 0) -> WhiteningModel:
    """Compute the top principal components of ``embedding`` over all rows, to double precision.

    Vectors that are null, contain a null or non-finite value or differ from the most common length
    are excluded. Duplicate rows are all counted and other columns are ignored. Zero-variance
    directions are dropped, so empty or constant input yields no components. Tied variances get an
    arbitrary orthogonal basis of their subspace. Each component's sign is chosen so that its
    largest-magnitude entry is positive.
    """
    if not (length := most_common_length(vectors)):
        return WhiteningModel(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0, 0.0)
    packed = materialize(
        filter_valid_vectors(vectors, length).select(
            _pack_embedding("embedding").alias("row")
        )
    )
    n_rows, *sums = _sum_over_batches(
        packed, lambda rows: np.append(len(rows), rows.sum(axis=0))
    )
    mean = np.array(sums) / n_rows
    (total_ss,) = _sum_over_batches(
        packed, lambda rows: np.square(rows - mean).sum(keepdims=True)
    )

    def multiply(right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``U^T U`` and ``X^T U``, where ``U = X right``."""

        def compute_batch_products(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            left = centred @ right
            return np.vstack([left.T @ left, centred.T @ left])

        n_cols = right.shape[1]
        return np.split(
            _sum_over_batches(packed, compute_batch_products).reshape(-1, n_cols),
            [n_cols],
        )

    components = np.empty((0, length))
    variances = np.empty(0)
    identity_error = 0.0
    # Rounding error in the mean leaves even identical rows with a tiny nonzero sum of squares.
    if (
        _CONVERGENCE_TOLERANCE**2 * n_rows * (mean @ mean) < total_ss < np.inf
        and n_components > 0
    ):
        components, eigenvalues = _top_singular_vectors(
            multiply, length, total_ss, n_components, seed
        )
        variances = eigenvalues / n_rows
        covariance = multiply(components.T / np.sqrt(variances))[0] / n_rows
        identity_error = float(np.abs(covariance - np.eye(len(variances))).max())
    release(packed)
    return WhiteningModel(
        int(n_rows),
        mean,
        components,
        variances,
        float(total_ss / n_rows),
        identity_error,
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and the ``whitened`` vector for each row.

    Each vector is centred, projected onto the components and divided by their standard deviations.
    Rows whose vector is null, non-finite or does not match the model's length are dropped. All
    other rows are kept, including duplicates and null ids. Other columns are ignored.
    """
    mean = model.mean
    projection = model.components.T / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return from_matrix((to_matrix(embeddings) - mean) @ projection)

    valid_vectors = filter_valid_vectors(vectors, len(mean))
    return valid_vectors.select(
        "vec_id", "embedding", project("embedding").alias("whitened")
    )


class _Bidiagonalisation:
    """State of one Lanczos run on ``X`` augmented with the rows of ``sqrt(shift) I``.

    The extra rows add ``shift`` to every squared singular value without changing the right singular
    vectors. They keep the matrix well conditioned regardless of rank, which keeps the norm of each
    left vector's ``w`` small.
    """

    def __init__(self, length: int, shift: float, rng: np.random.Generator) -> None:
        self.shift, self.random = shift, rng
        # One row per step: ``right`` holds v, ``left`` holds w (u = X w), ``back`` holds X^T u.
        self.right = self.left = self.back = np.empty((0, length))
        self.diagonal: list[float] = []
        self.above: list[float] = []
        self.v = self.w = self._new_direction(rng.standard_normal(length))

    def step(self, squared_norm: float, xt_u: np.ndarray) -> None:
        """Advance one step, given ``|u|^2`` and ``X^T u`` for ``u = X w = X v - beta u_prev``."""
        xt_u = xt_u + self.shift * self.w
        # Reorthogonalize u using its inner products with all previous left vectors.
        overlap = self.left @ xt_u
        alpha = np.sqrt(squared_norm + self.shift * self.w @ self.w - overlap @ overlap)
        self.left = np.vstack([self.left, (self.w - overlap @ self.left) / alpha])
        self.back = np.vstack([self.back, (xt_u - overlap @ self.back) / alpha])
        self.right = np.vstack([self.right, self.v])
        self.diagonal.append(alpha)

        residual = self._without_earlier(self.back[-1] - alpha * self.v)
        beta = np.linalg.norm(residual)
        if beta <= _CONVERGENCE_TOLERANCE * max(self.diagonal):
            beta = 0.0
            residual = self.random.standard_normal(len(residual))
        self.above.append(beta)
        if len(self.right) < len(residual):
            self.v = self._new_direction(residual)
            self.w = self.v - beta * self.left[-1]

    def estimates(self, n_components: int) -> tuple[np.ndarray, np.ndarray, bool]:
        """Return the top components, their squared singular values and whether all converged."""
        left, singular_values, right = np.linalg.svd(
            np.diag(self.diagonal) + np.diag(self.above[:-1], 1)
        )
        residuals = np.abs(self.above[-1] * left[-1, :n_components])
        converged = (
            len(singular_values) >= n_components
            and residuals.max() <= _CONVERGENCE_TOLERANCE * singular_values[0]
        )
        return (
            right[:n_components] @ self.right,
            singular_values[:n_components] ** 2 - self.shift,
            converged,
        )

    def _new_direction(self, vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = self._without_earlier(vector)
            vector = vector / np.linalg.norm(vector)
        return vector

    def _without_earlier(self, vector: np.ndarray) -> np.ndarray:
        return vector - (self.right @ vector) @ self.right


def _top_singular_vectors(
    multiply: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    length: int,
    total_ss: float,
    n_components: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the top right singular vectors and squared singular values in at most ``length`` passes.

    A single run cannot detect that a singular value is repeated, so two runs with different start
    vectors share each pass. They converge to the same vectors unless there is a tie, in which case
    they continue for all ``length`` passes.
    """
    rng = np.random.default_rng(seed)
    runs = [_Bidiagonalisation(length, total_ss / length, rng) for _ in range(2)]
    for _ in range(length):
        gram, xt_u_columns = multiply(np.column_stack([run.w for run in runs]))
        for run, squared_norm, xt_u in zip(runs, gram.diagonal(), xt_u_columns.T):
            run.step(squared_norm, xt_u)
        (components, eigenvalues, converged), (other_components, _, _) = (
            run.estimates(n_components) for run in runs
        )
        has_variance = eigenvalues > _MIN_VARIANCE_RATIO * total_ss
        similarity = np.abs(np.einsum("cd,cd->c", components, other_components))
        if converged and (similarity[has_variance] > 1 - 1e-12).all():
            break
    largest_entries = components[
        np.arange(len(components)), np.abs(components).argmax(axis=1)
    ]
    return (components * np.sign(largest_entries)[:, None])[has_variance], eigenvalues[
        has_variance
    ]


def _pack_embedding(embedding_col: str) -> Column:
    """Pack a vector as raw float64 bytes, which each pass reads much faster than an array."""

    @F.arrow_udf("binary")
    def pack(embeddings: pa.Array) -> pa.Array:
        rows = to_matrix(embeddings).astype(float)
        return batches.from_bytes(rows, np.arange(len(rows) + 1) * rows[0].nbytes)

    return pack(embedding_col)


def _sum_over_batches(
    packed: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_fn`` to every batch of rows and return the flattened sum of the results."""

    def sum_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch_fn(
                batches.to_bytes(batch["row"])[0].view(float).reshape(len(batch), -1)
            )
            for batch in record_batches
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    return np.array(
        collect_cell_sums(packed.mapInArrow(sum_partition, "cell bigint, value double"))
    )
