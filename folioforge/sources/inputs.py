"""Readers for job inputs, stored as Parquet tables or manually maintained text files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge import schemas
from folioforge.functions.dates import utc_midnight
from folioforge.functions.text import parse_number, strip
from folioforge.operators.validation import ValidationError
from folioforge.sources import csv_records, files, footers
from folioforge.sources.csv_files import is_csv, read_csv_as_text
from folioforge.sources.keyed import KeyedTable
from folioforge.sources.scratch import materialize

_log = logging.getLogger(__name__)

# Required columns for a price bar.
BAR_COLUMNS = ("ticker", "trade_date", "adj_close", "fetched_at")
_MAX_REPORTED_FILES = 10

# Common CSV representations of a missing or non-finite double.
_MISSING_NUMBER_PATTERN = r"(?i)\A(|nan|[+-]?inf(inity)?)\z"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read price bars for a job that overwrites results, checking each file's columns first."""
    require_columns(spark, path, BAR_COLUMNS)
    return read_parquet(spark, path, schemas.PRICE_BARS)


def require_columns(spark: SparkSession, path: str, required: Sequence[str]) -> None:
    """Raise if any Parquet file is missing a required column, which Spark would read as nulls.

    The error lists the affected files. For a glob pattern, only one file is checked. Other formats
    and empty directories pass validation.
    """
    if not files.glob_exists(spark, path):
        raise FileNotFoundError(f"There is nothing at {path}.")
    is_parquet = files.has_format(spark, path, "parquet") or files.glob_exists(
        spark, f"{path}/*=*"
    )
    if not is_parquet or is_csv(spark, path):
        return
    if invalid_files := _find_files_missing_columns(spark, path, required):
        raise ValidationError(
            "\n".join(f"{file} lacks the columns {x}." for file, x in invalid_files)
        )


def _find_files_missing_columns(
    spark: SparkSession, path: str, required: Sequence[str]
) -> list[tuple]:
    try:
        if files.is_file(spark, path):
            actual_columns = footers.column_names(spark, path)
        elif files.exists(spark, path):
            audit_results = footers.audit_files(
                spark, path, ", ".join(f"{name} string" for name in required)
            )
            # Partition columns are stored in directory names, not in the files.
            missing_sql = "filter(bad_columns, x -> NOT contains('/' || file_name, '/' || x || '='))"
            invalid_files = audit_results.filter(
                f"status = 'missing_column' AND size({missing_sql}) > 0"
            )
            sample = (
                invalid_files.selectExpr("file_name", missing_sql)
                .orderBy("file_name")
                .take(_MAX_REPORTED_FILES)
            )
            return [(f"{path}/{name}", columns) for name, columns in sample]
        else:
            actual_columns = spark.read.parquet(path).columns
    except files.OutOfReach as error:
        _log.warning("Only one file's columns are checked. %s", error)
        actual_columns = spark.read.parquet(path).columns
    missing = [name for name in required if name not in actual_columns]
    return [(path, missing)] if missing else []


def read_sheet_files(
    spark: SparkSession, path: str, exported_on: date
) -> tuple[DataFrame, DataFrame]:
    """Read CSV exports of any size as pulls, in the same two DataFrames as ``sheets.parse_exports``.

    ``path`` is one portfolio's file, or a directory with one ``<portfolio_id>.csv`` per portfolio.
    """
    portfolio_id_sql = """coalesce(
        try_cast(regexp_extract(file, '/(0|[1-9][0-9]*)[.]csv$') AS bigint),
        raise_error(concat('Expected <portfolio_id>.csv but found ', file)))"""
    if files.is_file(spark, path):
        portfolio_id_sql = f"{schemas.SINGLE_PORTFOLIO_ID}L"
    pull_keys = (
        F.expr(portfolio_id_sql).alias("portfolio_id"),
        utc_midnight(f"DATE '{exported_on}'").alias("pulled_at"),
    )
    parsed = csv_records.split_files(spark, path, keep_blank=True)
    all_pulls = files.list_scan_files(spark.read.text(path)).select(*pull_keys)
    unreadable_pulls = (
        all_pulls.subtract(parsed.records.filter("record_no = 0").select(*pull_keys))
        .join(parsed.broken.select(pull_keys[0], "file"), "portfolio_id", "left")
        .selectExpr(
            "*", "0L AS n_rows", "if(file IS NULL, 'empty_sheet', 'bad_csv') AS status"
        )
        .drop("file")
    )
    cells = F.expr("transform(cells, cell -> coalesce(cell, '')) AS cells")
    return (
        parsed.records.select(*pull_keys, F.expr("record_no + 1 AS row_no"), cells),
        unreadable_pulls,
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read position snapshots written by a batch or streaming sync, or from an archive.

    In the archive, the ``name`` column is called ``stock_name``.
    """
    if stream_table := KeyedTable.with_changes_at(spark, path):
        snapshots = stream_table.read().withColumn("stock_name", F.lit(None))
    else:
        snapshots = read_parquet(
            spark, path, f"{schemas.POSITION_SNAPSHOTS}, name string"
        )
    return snapshots.selectExpr(
        "portfolio_id",
        "snapshot_date",
        "row_no",
        "ticker",
        "shares",
        "coalesce(name, stock_name) AS name",
        "sector",
    )


def read_positions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read positions from CSV by column name. Only ``ticker`` and ``shares`` are required.

    ``bad_shares`` flags share values that are neither numeric nor missing; valuation rejects them.
    """
    raw_df = read_csv_as_text(spark, path, required=("ticker", "shares"))
    shares = parse_number("shares")
    is_missing = F.coalesce(strip("shares").rlike(_MISSING_NUMBER_PATTERN), F.lit(True))
    positions = raw_df.select(
        _parse_optional_id(raw_df, "portfolio_id", F.lit(schemas.SINGLE_PORTFOLIO_ID)),
        _parse_optional_id(raw_df, "row_no", F.monotonically_increasing_id() + 1),
        "ticker",
        shares.alias("shares"),
        (shares.isNull() & ~is_missing).alias("bad_shares"),
        *(
            name if name in raw_df.columns else F.expr(f"string(NULL) AS {name}")
            for name in ("name", "sector")
        ),
    )
    # Materialize generated row numbers so they stay stable across consumers and task retries.
    return positions if "row_no" in raw_df.columns else materialize(positions)


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read weights from Parquet or any CSV with ``ticker`` and ``weight``, such as holdings."""
    if not is_csv(spark, path):
        return read_parquet(spark, path, schemas.PORTFOLIO_WEIGHTS)
    raw_df = read_csv_as_text(spark, path, required=("ticker", "weight"))
    return raw_df.select(
        _parse_optional_id(raw_df, "portfolio_id", F.lit(schemas.SINGLE_PORTFOLIO_ID)),
        "ticker",
        parse_number("weight").alias("weight"),
    )


def read_universe(spark: SparkSession, path: str) -> DataFrame:
    """Read tracked tickers from Parquet, or CSV with ``ticker`` and ``role`` or ``ticker_role``."""
    if not is_csv(spark, path):
        return read_parquet(spark, path, schemas.UNIVERSE_ROWS)
    raw_df = read_csv_as_text(spark, path, required=("ticker",))
    return raw_df.withColumnRenamed("role", "ticker_role").select(
        _parse_optional_id(raw_df, "portfolio_id", F.lit(schemas.SINGLE_PORTFOLIO_ID)),
        "ticker",
        "ticker_role",
    )


def read_factor_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the factor file as numbered lines, from raw text or a Parquet table of its lines."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no factor file at {path}.")
    if files.has_format(spark, path, "parquet"):
        return read_parquet(spark, path, schemas.FACTOR_LINES)
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    return (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(lines).alias("index", "line_text"))
        .selectExpr("index + 1L AS line_no", "line_text")
    )


def _parse_optional_id(raw_df: DataFrame, name: str, default: Column) -> Column:
    if name not in raw_df.columns:
        return default.cast("bigint").alias(name)
    error_message = F.concat_ws(" ", F.lit(f"{name} is not a whole number:"), name)
    return F.coalesce(
        F.col(name).try_cast("bigint"), F.raise_error(error_message)
    ).alias(name)
