"""Helpers for building small input tables. All test data is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from folioforge import schemas

INPUT_SCHEMAS = {
    "portfolios": schemas.PORTFOLIOS,
    "sheet_rows": schemas.SHEET_ROWS,
    "sheet_exports": schemas.SHEET_EXPORTS,
    "position_snapshots": schemas.POSITION_SNAPSHOTS,
    "portfolio_weights": schemas.PORTFOLIO_WEIGHTS,
    "universe_rows": schemas.UNIVERSE_ROWS,
    "price_bars": schemas.PRICE_BARS,
    "factor_lines": schemas.FACTOR_LINES,
    "macro_observations": schemas.MACRO_OBSERVATIONS,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema string and row tuples."""
    rows = list(rows)
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
            for index, (name, dtype) in enumerate(fields)
        }
    )


def write_table(path: Path, schema: str, rows: Iterable[tuple]) -> str:
    """Write one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_dataset(directory: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all input tables to a directory, leaving unspecified tables empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_table(directory / f"{name}.parquet", schema, rows_by_table.get(name, ()))
    return str(directory)


def list_data_files(directory: Path | str) -> set[Path]:
    """Recursively list the Spark part files under a directory."""
    return set(Path(directory).rglob("part-*"))


def count_written_rows(directory: Path, since: set[Path]) -> int:
    """Count the rows in Parquet files added since an earlier ``list_data_files`` call."""
    return sum(
        pq.read_metadata(path).num_rows for path in list_data_files(directory) - since
    )


def utc(day: date, hour: int = 0, minute: int = 0) -> datetime:
    """Return a UTC timestamp for the given date and time."""
    return datetime.combine(day, time(hour, minute), timezone.utc)


def make_bar(
    ticker: str,
    trade_date: date,
    close: float | None,
    fetched_at: datetime | None = None,
    volume: int | None = 1_000,
) -> tuple:
    """Build a price bar row. ``fetched_at`` defaults to 22:00 UTC on the trade date."""
    return (
        ticker,
        trade_date,
        close,
        close,
        close,
        close,
        volume,
        fetched_at or utc(trade_date, 22),
    )


def make_pull_rows(portfolio_id: int, pulled_at: datetime, *rows: list) -> list[tuple]:
    """Build the sheet rows for one pull. The first row is the header."""
    return [
        (portfolio_id, pulled_at, 2 * index + 1, cells)
        for index, cells in enumerate(rows)
    ]
