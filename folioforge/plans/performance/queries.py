"""Performance queries for static allocations and for actual historical holdings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from folioforge.operators import (
    backtest,
    lots,
    mixes,
    performance,
    risk,
    sector_models,
    sectors,
    track_record,
)
from folioforge.plans.tables import AS_OF, Tables
from folioforge.sources.scratch import materialize


def check_weight_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each portfolio's weights sum to 1, a prerequisite for modelling."""
    return mixes.check_weight_sums(Tables(spark, data_dir).weights)


def portfolio_returns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each static allocation's returns for months in which every holding has a return."""
    return Tables(spark, data_dir, as_of).portfolio_returns


def history_coverage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each allocation's months dropped for missing prices and the main ticker causing it."""
    data = Tables(spark, data_dir, as_of)
    return mixes.history_coverage(data.mixes, data.histories)


def performance_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each allocation's five-year growth, volatility, Sharpe ratio and maximum drawdown."""
    data = Tables(spark, data_dir, as_of)
    return performance.summary(data.portfolio_returns, data.factors)


def benchmark_comparison(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare allocations to benchmarks: active return, tracking error, information ratio, beta."""
    data = Tables(spark, data_dir, as_of)
    histories = materialize(data.histories)
    monthly_returns = mixes.portfolio_returns(data.mixes, histories)
    return performance.benchmark_comparison(monthly_returns, data.universe, histories)


def risk_contributions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Attribute each allocation's mean return and variance to its holdings."""
    data = Tables(spark, data_dir, as_of)
    return performance.risk_contributions(
        data.portfolio_returns, data.mixes, data.histories
    )


def backtest_rebalancing(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest long-only allocations daily: buy-and-hold, monthly and drift-based rebalancing."""
    data = Tables(spark, data_dir, as_of)
    return backtest.run_backtest(data.mixes, data.bars, as_of)


def daily_portfolio_value(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Mark each portfolio to market on every trading day, using its positions as of that day."""
    data = Tables(spark, data_dir)
    return track_record.compute_daily_values(data.archive, data.bars, as_of).select(
        "portfolio_id",
        "trade_date",
        "snapshot_date",
        "total_value",
        "n_positions",
        "n_stale",
        "n_unpriced",
    )


def realised_returns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each portfolio's time-weighted monthly returns from its actual holdings."""
    data = Tables(spark, data_dir)
    return track_record.realised_returns(
        track_record.compute_daily_values(data.archive, data.bars, as_of)
    )


def sector_attribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Attribute monthly active return against all peers to sector allocation and selection."""
    data = Tables(spark, data_dir)
    known_sectors = sectors.known_sectors(data.archive)
    return sector_models.compute_brinson_attribution(
        data.archive, data.bars, known_sectors, as_of
    )


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's annual turnover as a fraction of its value."""
    data = Tables(spark, data_dir)
    return track_record.compute_turnover(data.archive, data.bars)


def lot_gains(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each purchase lot's cost basis and realised or unrealised gain using FIFO."""
    data = Tables(spark, data_dir)
    return lots.lot_gains(data.archive, data.bars, as_of)


def money_weighted_return(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each portfolio's internal rate of return, treating trades as external cash flows."""
    data = Tables(spark, data_dir)
    return track_record.compute_money_weighted_returns(data.archive, data.bars, as_of)


def value_at_risk(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each portfolio's one-day 95% VaR and expected shortfall over the trailing year."""
    data = Tables(spark, data_dir, as_of)
    return risk.value_at_risk(data.holdings, data.bars, as_of)
