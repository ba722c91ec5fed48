"""The output of each streaming job after it has processed all available input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from folioforge.plans.tables import AS_OF, Tables
from folioforge.sources.scratch import create_scratch_folder
from folioforge.streaming import feed_monitor, positions, prices
from folioforge.streaming.runner import Feed


def stream_prices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily price table incrementally from a stream of price bars."""
    source, output_dir = _create_feed_and_folder(spark, data_dir, "price_bars")
    prices.start_daily_prices(spark, source, output_dir).awaitTermination()
    return prices.read_daily_prices(spark, output_dir)


def stream_monthly_returns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Update monthly closes and returns from a stream of daily bars and their corrections."""
    source, output_dir = _create_feed_and_folder(spark, data_dir, "price_bars")
    prices.start_monthly_closes(spark, source, output_dir, as_of).awaitTermination()
    return prices.read_monthly_returns(spark, output_dir)


def stream_portfolio_value(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Mark all current portfolios to market from a stream of price bars."""
    source, output_dir = _create_feed_and_folder(spark, data_dir, "price_bars")
    snapshots_path = Tables(spark, data_dir).path("position_snapshots")
    prices.start_portfolio_values(
        spark, source, snapshots_path, output_dir, as_of
    ).awaitTermination()
    return prices.read_portfolio_values(spark, output_dir)


def stream_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, empty and stale bars per fetch date."""
    source, output_dir = _create_feed_and_folder(spark, data_dir, "price_bars")
    feed_monitor.start_freshness(spark, source, output_dir).awaitTermination()
    return feed_monitor.read_freshness(spark, output_dir)


def stream_price_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose close differs by more than 1% between the first and last download."""
    source, output_dir = _create_feed_and_folder(spark, data_dir, "price_bars")
    feed_monitor.start_revision_alerts(spark, source, output_dir).awaitTermination()
    return feed_monitor.read_revision_alerts(spark, output_dir)


def stream_sync_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync each portfolio's latest valid positions from a stream of sheet rows."""
    source, output_dir = _create_feed_and_folder(spark, data_dir, "sheet_rows")
    mappings_path = Tables(spark, data_dir).path("portfolios")
    positions.start_positions(
        spark, source, mappings_path, output_dir
    ).awaitTermination()
    return positions.read_positions(spark, output_dir).drop("row_no")


def _create_feed_and_folder(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[Feed, str]:
    return Feed(Tables(spark, data_dir).path(table)), create_scratch_folder(
        spark, "stream"
    )
