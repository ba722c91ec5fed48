"""Grouped least squares for any number of regressors, including rank-deficient designs.

Each task reduces its rows of a group to the ``R`` factor of their QR decomposition. Stacked R
factors have the same singular values, solutions and residuals as the original rows, so they merge
like partial aggregates (TSQR; Demmel et al. 2012), and a group may span all partitions. Unlike a
Gram matrix they do not square the condition number, so the rank is resolved to double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from folioforge.functions.arrow import to_matrix
from folioforge.operators.skew import spread

# Singular values up to this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-15
_GROUPS_PER_BATCH = 1_000
_DOUBLE_ARRAY_TYPE = pa.list_(pa.float64())
_SOLUTION_TYPE = pa.struct(
    {"rank": pa.int64(), "coefs": _DOUBLE_ARRAY_TYPE, "std_errs": _DOUBLE_ARRAY_TYPE}
)


def fit_groups(df: DataFrame, key: str, tolerance: float = RANK_TOLERANCE) -> DataFrame:
    """Regress ``response`` on the ``regressors`` array per ``key``; arrays must be of equal length.

    Returns ``n_obs``, ``rank`` and the arrays ``coefs`` and ``std_errs``. ``coefs`` is the
    minimum-norm least-squares solution. The classical standard errors use the pseudoinverse and are
    null if there are no residual degrees of freedom. A null or non-finite value makes its group's
    estimates null.
    """
    key_type = df.schema[key].dataType

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_iter_key_blocks(batches), itemgetter(0))
        reduced = (
            (group_key, *_compute_r_factor(map(itemgetter(1), blocks)))
            for group_key, blocks in groups
        )
        arrow_types = (
            to_arrow_type(key_type),
            pa.int64(),
            pa.int64(),
            _DOUBLE_ARRAY_TYPE,
        )
        while chunk := list(islice(reduced, _GROUPS_PER_BATCH)):
            columns = [
                pa.array(column, dtype)
                for column, dtype in zip(zip(*chunk), arrow_types)
            ]
            yield pa.record_batch(columns, [key, "n_obs", "width", "triangle"])

    @F.arrow_udf("rank bigint, coefs array<double>, std_errs array<double>")
    def solve(
        stacked_factors: pa.Array, widths: pa.Array, counts: pa.Array
    ) -> pa.Array:
        solutions = [
            _solve(stacked_r.values.to_numpy().reshape(-1, width), n_obs, tolerance)
            for stacked_r, width, n_obs in zip(
                stacked_factors, widths.to_pylist(), counts.to_pylist()
            )
        ]
        return pa.array(solutions, _SOLUTION_TYPE)

    r_factors = (
        df.selectExpr(
            key, "CAST(concat(regressors, array(response)) AS array<double>) AS row"
        )
        .sortWithinPartitions(key)
        .mapInArrow(
            reduce_partition,
            f"{key} {key_type.simpleString()}, n_obs bigint, width bigint, triangle array<double>",
        )
    )
    stacked = (
        spread(r_factors, key)
        .groupBy(key, "width")
        .agg(
            F.expr("sum(n_obs) AS n_obs"),
            F.expr("flatten(collect_list(triangle)) AS stack"),
        )
    )
    solved = stacked.select(
        key, "n_obs", solve("stack", "width", "n_obs").alias("solution")
    )
    return solved.select(key, "n_obs", "solution.*")


def _iter_key_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[object, np.ndarray]]:
    """Yield ``(key, matrix)`` for each run of consecutive rows with the same key in a batch."""
    for batch in batches:
        matrix, start = to_matrix(batch.column(1)), 0
        for group_key, group in groupby(batch.column(0).to_pylist()):
            end = start + sum(1 for _ in group)
            yield group_key, matrix[start:end]
            start = end


def _compute_r_factor(blocks: Iterable[np.ndarray]) -> tuple[int, int, np.ndarray]:
    """Return the row count, column count and flattened R factor of the stacked blocks."""
    n_obs, acc = 0, []
    for block in blocks:
        n_obs = n_obs + len(block)
        stacked = np.vstack([*acc, block])
        is_tall = len(stacked) > stacked.shape[1]
        acc = [np.linalg.qr(stacked, mode="r") if is_tall else stacked]
    return n_obs, acc[0].shape[1], acc[0].ravel()


def _solve(stacked_r: np.ndarray, n_obs: int, tolerance: float) -> dict:
    design = stacked_r[:, :-1]
    response = stacked_r[:, -1]
    nulls = [None] * design.shape[1]
    if not np.isfinite(design).all():
        return {"rank": None, "coefs": nulls, "std_errs": nulls}
    u, singular_values, vt = np.linalg.svd(design, full_matrices=False)
    rank = int((singular_values > tolerance * singular_values[0]).sum())
    if not np.isfinite(response).all():
        return {"rank": rank, "coefs": nulls, "std_errs": nulls}
    scaled_v = vt[:rank].T / singular_values[:rank]
    coefs = scaled_v @ (response @ u[:, :rank])
    if n_obs == rank:
        return {"rank": rank, "coefs": coefs, "std_errs": nulls}
    residual_std = np.linalg.norm(response - design @ coefs) / np.sqrt(n_obs - rank)
    return {
        "rank": rank,
        "coefs": coefs,
        "std_errs": residual_std * np.linalg.norm(scaled_v, axis=1),
    }
