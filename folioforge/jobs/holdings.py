"""Jobs that value stored positions to build latest holdings, history and dashboard exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge import schemas
from folioforge.jobs.stages import run_concurrently
from folioforge.operators import exposure, snapshots, valuation
from folioforge.operators.validation import raise_if_invalid
from folioforge.sources import inputs, outputs
from folioforge.sources.csv_files import is_csv, read_csv, replace_portfolio, write_csv
from folioforge.sources.lease import exclusive
from folioforge.sources.named_files import to_csv_line, read_named_files, write_files
from folioforge.sources.partitioned import PartitionedTable
from folioforge.sources.scratch import materialize

HOLDINGS_LATEST = "holdings_latest.csv"
REJECTED_PORTFOLIOS = "rejected_portfolios.csv"
HOLDINGS_HISTORY = "holdings_history"
REJECTED_SNAPSHOTS = "rejected_snapshots"
POSITIONS_CURRENT = "positions_current.csv"
PORTFOLIO_SUMMARY = "portfolio_summary.csv"


def read_priced_positions(
    spark: SparkSession, positions_path: str, bars_path: str, as_of: date
) -> DataFrame:
    """Read current positions from a CSV or a Parquet snapshot table and join their prices."""
    if is_csv(spark, positions_path):
        positions = inputs.read_positions_csv(spark, positions_path)
    else:
        positions = snapshots.get_latest_snapshots(
            inputs.read_snapshots(spark, positions_path), as_of
        )
    bars = inputs.read_bars(spark, bars_path)
    return valuation.price_positions(positions, bars, as_of)


def build_holdings(
    spark: SparkSession,
    positions_path: str,
    bars_path: str,
    output_dir: str,
    as_of: date,
    *,
    strict: bool = False,
    totals_path: str | None = None,
) -> DataFrame:
    """Overwrite the latest holdings, report rejected portfolios, and read the holdings back.

    With ``strict``, any rejected portfolio raises an error and nothing is written. If
    ``totals_path`` is set, each portfolio's exact total and validation result are written there
    for consumers that do not need individual holdings.
    """
    priced = read_priced_positions(spark, positions_path, bars_path, as_of)
    priced = materialize(priced.drop("name", "sector"))
    rejected = valuation.find_violations(priced)
    if strict:
        raise_if_invalid("positions", priced, rejected)
    holdings = valuation.holdings(priced).select(*schemas.columns(schemas.HOLDINGS))
    writes = [
        lambda: write_csv(rejected, f"{output_dir}/{REJECTED_PORTFOLIOS}"),
        lambda: write_csv(holdings, f"{output_dir}/{HOLDINGS_LATEST}"),
    ]
    if totals_path:
        totals = valuation.compute_portfolio_totals(priced)
        writes.append(lambda: outputs.write_parquet(totals, totals_path))
    run_concurrently(spark, *writes)
    return read_csv(spark, f"{output_dir}/{HOLDINGS_LATEST}", schemas.HOLDINGS)


def backfill_holdings(
    spark: SparkSession,
    snapshots_path: str,
    bars_path: str,
    output_dir: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Value each snapshot in an inclusive date range as of its own date and return the holdings.

    Overwrites only that range's partitions in the holdings history and rejected snapshots tables.
    """
    archive = inputs.read_snapshots(spark, snapshots_path).drop("name", "sector")
    archive = archive.filter(
        f"snapshot_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    bars = inputs.read_bars(spark, bars_path)
    priced = materialize(valuation.price_archive(archive, bars))
    holdings = valuation.holdings(priced).select(*schemas.columns(schemas.HOLDINGS))
    history_table = outputs.holdings_history(spark, f"{output_dir}/{HOLDINGS_HISTORY}")
    rejected_table = outputs.rejected_snapshots(
        spark, f"{output_dir}/{REJECTED_SNAPSHOTS}"
    )

    def overwrite_date_range(table: PartitionedTable, df: DataFrame) -> None:
        partition_dates = map(date.fromisoformat, table.stored_partitions())
        table.replace_partitions(
            df, {str(day) for day in partition_dates if start_date <= day <= end_date}
        )

    run_concurrently(
        spark,
        lambda: overwrite_date_range(history_table, holdings),
        lambda: overwrite_date_range(rejected_table, valuation.find_violations(priced)),
    )
    return holdings


def export_holdings_files(
    spark: SparkSession,
    positions_path: str,
    bars_path: str,
    export_dir: str,
    as_of: date,
    portfolio_id: int | None = None,
) -> DataFrame:
    """Replace ``<portfolio_id>/holdings_latest.csv`` for all portfolios or one; read them back.

    A rejected portfolio is reported and keeps any file that it has from an earlier export. An
    export of one portfolio leaves the files and the rejections of all others as they are.
    """
    priced = read_priced_positions(spark, positions_path, bars_path, as_of).drop(
        "name", "sector"
    )
    read_dir = export_dir
    if portfolio_id is not None:
        priced = priced.filter(f"portfolio_id = {portfolio_id}")
        read_dir = f"{read_dir}/{portfolio_id}"
    priced = materialize(priced)
    columns = schemas.columns(schemas.HOLDINGS_FILE)
    lines = valuation.holdings(priced).select(
        F.expr(f"concat(portfolio_id, '/{HOLDINGS_LATEST}') AS file_path"),
        F.lit(",".join(columns)).alias("header"),
        to_csv_line(columns).alias("line"),
        "row_no",
    )
    rejected = valuation.find_violations(priced)
    rejected_path = f"{export_dir}/{REJECTED_PORTFOLIOS}"
    with exclusive(spark, export_dir) as lease:
        run_concurrently(
            spark,
            lambda: replace_portfolio(rejected, rejected_path, portfolio_id),
            lambda: write_files(lines, export_dir, lease),
        )
    return read_named_files(
        spark, read_dir, HOLDINGS_LATEST, schemas.HOLDINGS_FILE
    ).selectExpr(
        "bigint(substring_index(file_path, '/', 1)) AS portfolio_id",
        "record_no",
        "file_path",
        *columns,
    )


def export_positions(
    spark: SparkSession,
    positions_path: str,
    bars_path: str,
    output_dir: str,
    as_of: date,
) -> DataFrame:
    """Overwrite the dashboard CSV of current holdings with name and sector, and read it back."""
    priced = materialize(read_priced_positions(spark, positions_path, bars_path, as_of))
    path = f"{output_dir}/{POSITIONS_CURRENT}"
    write_csv(exposure.add_holding_details(valuation.holdings(priced)), path)
    return read_csv(spark, path, schemas.POSITIONS_CURRENT)


def export_summary(
    spark: SparkSession,
    positions_path: str,
    bars_path: str,
    portfolios_path: str,
    output_dir: str,
    as_of: date,
) -> DataFrame:
    """Overwrite the dashboard summary CSV, one row per portfolio, and read it back."""
    priced = read_priced_positions(spark, positions_path, bars_path, as_of)
    priced = materialize(priced.drop("name", "sector"))
    portfolios = inputs.read_parquet(spark, portfolios_path, schemas.PORTFOLIOS)
    path = f"{output_dir}/{PORTFOLIO_SUMMARY}"
    write_csv(exposure.portfolio_summary(priced, portfolios), path)
    return read_csv(spark, path, schemas.PORTFOLIO_SUMMARY)
