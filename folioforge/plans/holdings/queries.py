"""Queries for current and historical valuation, dashboard exports, exposure and rebalancing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from folioforge.jobs import dashboard
from folioforge.jobs import holdings as jobs
from folioforge.operators import exposure, rebalancing, sectors, valuation
from folioforge.operators.greatest_trades import maximize_turnover
from folioforge.plans.tables import AS_OF, Tables
from folioforge.sources.scratch import materialize, create_scratch_folder


def build_holdings(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Value each portfolio's latest positions at the latest closes, and write their weights."""
    output_dir = create_scratch_folder(spark, "holdings")
    return jobs.build_holdings(
        spark, *_get_position_and_bar_paths(spark, data_dir), output_dir, as_of
    )


def holdings_violations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report why portfolios fail valuation: no prices, missing prices or a non-positive total."""
    priced = materialize(Tables(spark, data_dir, as_of).priced_positions)
    return valuation.find_violations(priced).drop("as_of")


def backfill_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every archived snapshot as of its own date, and write the holdings history."""
    output_dir = create_scratch_folder(spark, "holdings")
    return jobs.backfill_holdings(
        spark, *_get_position_and_bar_paths(spark, data_dir), output_dir
    )


def valuation_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past valuations affected by late-arriving or revised prices."""
    data = Tables(spark, data_dir)
    return valuation.find_restatements(data.archive, data.bars)


def export_positions_current(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Export current holdings with name and sector as a dashboard CSV."""
    output_dir = create_scratch_folder(spark, "exports")
    return jobs.export_positions(
        spark, *_get_position_and_bar_paths(spark, data_dir), output_dir, as_of
    )


def export_portfolio_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Export each portfolio's position count, value and largest weight as a dashboard CSV."""
    input_paths = (
        *_get_position_and_bar_paths(spark, data_dir),
        Tables(spark, data_dir).path("portfolios"),
    )
    return jobs.export_summary(
        spark, *input_paths, create_scratch_folder(spark, "exports"), as_of
    )


def export_holdings_files(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Export each portfolio's holdings as one CSV file with a stable name, and read them back."""
    output_dir = create_scratch_folder(spark, "exports")
    return jobs.export_holdings_files(
        spark, *_get_position_and_bar_paths(spark, data_dir), output_dir, as_of
    )


def publish_dashboard_files(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2025, 6, 27), AS_OF),
) -> DataFrame:
    """Overwrite both dashboard files for each run date, and reconcile them against each other."""
    input_paths = (
        *_get_position_and_bar_paths(spark, data_dir),
        Tables(spark, data_dir).path("portfolios"),
    )
    output_dir = create_scratch_folder(spark, "dashboard")

    def publish_and_reconcile(as_of: date) -> DataFrame:
        dashboard.publish_dashboard(spark, *input_paths, output_dir, as_of)
        return dashboard.reconcile_exports(spark, output_dir)

    return reduce(DataFrame.union, map(publish_and_reconcile, run_dates))


def top_holdings(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each portfolio's ten largest holdings by weight."""
    return exposure.top_holdings(Tables(spark, data_dir, as_of).holdings)


def sector_exposure(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each portfolio's value by sector and the sector's share across all portfolios."""
    return exposure.sector_exposure(Tables(spark, data_dir, as_of).holdings)


def ticker_exposure(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each ticker's total exposure, largest holder and size relative to trading volume."""
    data = Tables(spark, data_dir, as_of)
    return exposure.ticker_exposure(data.holdings, data.bars, as_of)


def rebalance_to_target(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare current and target weights, and compute the shares needed to rebalance."""
    return _build_target_positions(Tables(spark, data_dir, as_of)).drop(
        "price", "total_value"
    )


def constrained_rebalance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Maximize whole-share turnover toward the target, subject to each portfolio's limits."""
    data = Tables(spark, data_dir, as_of)
    known_sectors = sectors.known_sectors(data.archive)
    return maximize_turnover(
        _build_target_positions(data),
        known_sectors,
        data.ticker_fits,
        data.trading_limits,
    ).select(
        "portfolio_id",
        "ticker",
        "current_shares",
        "target_shares",
        "trade_shares",
        "trade_weight",
    )


def proportional_rebalance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute pro rata trades toward the target, and report the binding constraint."""
    data = Tables(spark, data_dir, as_of)
    known_sectors = sectors.known_sectors(data.archive)
    limits = data.trading_limits
    return rebalancing.compute_constrained_trades(
        _build_target_positions(data), known_sectors, data.ticker_fits, limits
    )


def _get_position_and_bar_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    data = Tables(spark, data_dir)
    return data.path("position_snapshots"), data.path("price_bars")


def _build_target_positions(data: Tables) -> DataFrame:
    closes = valuation.get_recent_closes(data.bars, data.as_of)
    return rebalancing.compute_target_positions(
        materialize(data.priced_positions), data.mixes, closes
    )
