"""Intermediate results of the position sync, valuation and factor model jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from folioforge.jobs import holdings, positions
from folioforge.operators import mixes, prices, sheets, valuation
from folioforge.plans.tables import AS_OF, Tables
from folioforge.sources import inputs
from folioforge.sources.scratch import materialize, create_scratch_folder


def scan_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the parseable CSV exports as text, with its row and column number."""
    rows, _ = sheets.parse_exports(Tables(spark, data_dir).sheet_exports)
    cells = rows.selectExpr(
        "portfolio_id", "row_no", "posexplode(cells) AS (index, cell)"
    )
    return cells.selectExpr("portfolio_id", "row_no", "index + 1L AS column_no", "cell")


def trim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's trimmed headers, which are the names a column mapping can reference."""
    return (
        sheets.extract_pull_headers(Tables(spark, data_dir).sheet_rows)
        .selectExpr(*sheets.PULL_KEYS, "posexplode(headers) AS (index, header)")
        .selectExpr(*sheets.PULL_KEYS, "index + 1L AS column_no", "header")
    )


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet row's four raw text fields, for pulls whose columns can be mapped."""
    data = Tables(spark, data_dir)
    rows = sheets.map_columns(data.sheet_rows, data.portfolios).filter("NOT is_header")
    return rows.select(
        *sheets.PULL_KEYS, "row_no", *(f"{field}_text" for field in sheets.FIELDS)
    )


def parse_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mapped sheet rows with normalised tickers and both raw and parsed shares."""
    data = Tables(spark, data_dir)
    rows = sheets.clean_rows(data.sheet_rows, data.portfolios).filter("NOT is_header")
    return rows.select(
        *sheets.PULL_KEYS, "row_no", "ticker", "shares_text", "shares", "bad_shares"
    )


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sync and return its snapshots: the last accepted pull per portfolio and day."""
    return positions.read_history(
        spark, _run_position_sync(Tables(spark, data_dir)).snapshots
    )


def scan_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sync and read its latest positions CSV as the valuation job does."""
    latest_positions = inputs.read_positions_csv(
        spark, _run_position_sync(Tables(spark, data_dir)).latest
    )
    return latest_positions.select("portfolio_id", "ticker", "shares")


def held_prices(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the latest close of each held ticker that has one on a recent trading day."""
    data = Tables(spark, data_dir, as_of)
    held_tickers = data.current_tickers.select("ticker").distinct()
    return valuation.get_current_quotes(data.bars, as_of).join(
        held_tickers, "ticker", "left_semi"
    )


def position_value(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Value each current position at its ticker's quote, before any portfolio is rejected."""
    return Tables(spark, data_dir, as_of).priced_positions.select(
        "portfolio_id", "row_no", "ticker", "shares", "price_date", "price", "value"
    )


def portfolio_value(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each portfolio's total value, price date and failed validation rule, if any."""
    return valuation.compute_portfolio_totals(
        materialize(Tables(spark, data_dir, as_of).priced_positions)
    )


def scan_weights(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Run a valuation and read its latest holdings CSV as the factor model does."""
    data = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "holdings")
    holdings.build_holdings(
        spark,
        data.path("position_snapshots"),
        data.path("price_bars"),
        output_dir,
        as_of,
    )
    return inputs.read_weights(spark, f"{output_dir}/{holdings.HOLDINGS_LATEST}")


def price_history(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the trailing five years of daily closes for tickers in any portfolio's weights."""
    data = Tables(spark, data_dir)
    closes = prices.filter_trailing_window(data.closes, as_of).select(
        "ticker", "trade_date", "close"
    )
    return closes.join(data.weights.select("ticker").distinct(), "ticker", "left_semi")


def weighted_returns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each holding's contribution to the portfolio return: its return times its weight."""
    data = Tables(spark, data_dir, as_of)
    contributions = mixes.weighted_returns(
        data.mixes, data.histories, data.portfolio_returns
    )
    return contributions.select(
        "portfolio_id", "ticker", "period", "weight", "asset_return", "weighted_return"
    )


def complete_periods(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List each allocation's months with any close, flagging whether every ticker has a return."""
    data = Tables(spark, data_dir, as_of)
    months = mixes.build_monthly_calendar(data.mixes, data.histories)
    return months.select("portfolio_id", "period", "kept")


def _run_position_sync(data: Tables) -> positions.PositionFolders:
    output_paths = positions.PositionFolders.under(
        create_scratch_folder(data.spark, "positions")
    )
    positions.sync_positions(
        data.spark, data.path("sheet_rows"), data.path("portfolios"), output_paths
    )
    return output_paths
