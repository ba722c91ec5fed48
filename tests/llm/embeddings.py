"""Helpers for building synthetic embedding tables."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the embedding operators use internally.
CONFLICTING_COLUMNS = (
    "cell",
    "point",
    "scope",
    "count",
    "length",
    "n",
    "row",
    "whitened",
    "code",
)


def make_embedding_table(
    rows: Iterable[tuple], element_type: pa.DataType = pa.float32()
) -> pa.Table:
    """Build an Arrow table from (id, vector, label) tuples, plus columns with conflicting names."""
    rows = list(rows)
    vectors = [None if row[1] is None else list(row[1]) for row in rows]
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
        "label": pa.array([row[2] for row in rows], pa.int32()),
    }
    return pa.table(
        columns | dict.fromkeys(CONFLICTING_COLUMNS, pa.repeat("own", len(rows)))
    )


def write_embeddings(data_dir: Path, rows: Iterable[tuple]) -> str:
    """Write the embeddings table as three Parquet files and return the dataset directory."""
    table = make_embedding_table(rows)
    path = data_dir / "embeddings.parquet"
    path.mkdir()
    for part in range(3):
        pq.write_table(
            table.take(np.arange(part, len(table), 3)), path / f"{part}.parquet"
        )
    return str(data_dir)


def read_embeddings(data_dir: str) -> list[tuple]:
    """Read the embeddings table as (id, vector, label) tuples."""
    columns = pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict()
    return list(zip(columns["vec_id"], columns["embedding"], columns["label"]))


def make_invalid_rows(dimension: int, first_id: int) -> list[tuple]:
    """Build one row with a null vector and one each with a null, NaN and infinite element."""
    invalid_vectors = [
        [value, *[0.5] * (dimension - 1)] for value in (None, np.nan, -np.inf)
    ]
    return [
        (first_id + offset, vector, 0)
        for offset, vector in enumerate([None, *invalid_vectors])
    ]


def is_finite(vector: list | None) -> bool:
    """Return whether the vector is non-null and all its elements are finite."""
    return vector is not None and bool(np.isfinite(np.array(vector, float)).all())
