"""Conversions between Arrow batches and NumPy arrays, for helpers that run on executors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return from_ragged(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_records(lists: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Convert lists of doubles to a structured array. All ``dtype`` fields must be doubles."""
    return to_matrix(lists).ravel().view(dtype)


def from_records(records: np.ndarray) -> pa.Array:
    """Convert a structured array whose fields are all doubles to an Arrow list array."""
    return from_matrix(records.view(float).reshape(len(records), -1))


def to_ragged(lists: pa.Array, fields: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of structs and return a matrix with one column per field, plus list lengths."""
    structs = lists.flatten()
    values = np.column_stack(
        [structs.field(name).to_numpy(zero_copy_only=False) for name in fields]
    )
    return values, lists.value_lengths().to_numpy()


def from_ragged(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a flat array into an Arrow list array with the given list lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
