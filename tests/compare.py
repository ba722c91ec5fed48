"""Helpers for comparing query results, ignoring row order."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from folioforge.plans import plain_sql


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the library's named SQL statement against the input tables in ``data_dir``."""
    return run_statement(plain_sql.build_statement(name), data_dir)


def run_statement(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert pc.is_null(left).equals(pc.is_null(right)), f"nulls differ in {name}"
            np.testing.assert_allclose(left, right, rtol=1e-8, atol=1e-10, err_msg=name)
        else:
            assert left.equals(right), f"{name} differs"


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing numbers within a tolerance.

    Rows are sorted before comparison, so their leading exact-valued fields must determine the order.
    """
    rows = sorted(tuple(row.values()) for row in actual.toArrow().to_pylist())
    assert rows == [
        tuple(
            pytest.approx(x, abs=1e-8) if isinstance(x, int | float) else x for x in row
        )
        for row in sorted(expected)
    ]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in sort_fields
            if not pa.types.is_nested(field.type)
        ]
    )
