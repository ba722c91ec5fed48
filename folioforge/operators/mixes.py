"""Backtest static allocations by applying a portfolio's current weights to every past month.

This models the current allocation rebalanced monthly, not the portfolio's realised track record.
An allocation's *calendar* is the months in which any of its tickers has a close. A month is complete
(``kept``) only if every ticker has a return since the calendar's previous month. Summing only the
available returns would silently under-weight incomplete months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.functions.exact_sum import ExactSum
from folioforge.functions.numbers import finite_or_null
from folioforge.operators.returns import UNPACK_HISTORY
from folioforge.operators.skew import repartition_with_salt, lookup, spread

WEIGHT_SUM_TOLERANCE = 1e-6


def net_weights(weights: DataFrame) -> DataFrame:
    """Sum ``weight`` per portfolio and ticker. Missing weights count as 0 but retain the holding."""
    exact_sum = ExactSum.for_column(weights, "weight")
    subtotals = _aggregate_ticker_weights(weights, exact_sum)
    return subtotals.select(
        "portfolio_id", "ticker", exact_sum.value("subtotal").alias("weight")
    )


def check_weight_sums(weights: DataFrame) -> DataFrame:
    """Return per-portfolio row counts, the exact ``weight_sum`` and a sum-to-1 ``passed`` flag."""
    exact_sum = ExactSum.for_column(weights, "weight")
    return (
        _aggregate_ticker_weights(weights, exact_sum)
        .groupBy("portfolio_id")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(*) AS n_tickers"),
            F.expr("sum(n_rows - n_finite) AS n_missing"),
            exact_sum.grand_total("subtotal").alias("weight_sum"),
        )
        .selectExpr("*", f"abs(weight_sum - 1) < {WEIGHT_SUM_TOLERANCE} AS passed")
    )


def get_valid_allocations(weights: DataFrame) -> DataFrame:
    """Return net weights and ``n_tickers`` for the portfolios whose weights sum to 1."""
    valid_portfolios = (
        check_weight_sums(weights).filter("passed").select("portfolio_id", "n_tickers")
    )
    return lookup(net_weights(weights), valid_portfolios, ["portfolio_id"])


def weighted_returns(
    allocations: DataFrame, histories: DataFrame, months: DataFrame | None = None
) -> DataFrame:
    """Compute each holding's ``weighted_return`` for every month in which it has a close.

    Histories are partitioned by portfolio as arrays and exploded afterwards, so the downstream
    aggregation runs within each partition and the exploded rows are never shuffled.

    ``months`` restricts each ``portfolio_id`` to the listed ``period`` values, also joined as an
    array. No aggregation follows in that case, so holdings are not repartitioned and have no salt
    column (``lane``).
    """
    portfolio_cols = ["portfolio_id", "n_tickers"]
    if months is None:
        holdings = lookup(allocations, histories, ["ticker"], "left")
        returns = (
            repartition_with_salt(holdings, ["portfolio_id"], "ticker", "n_tickers")
            # A fixed summation order keeps floating-point results deterministic across runs.
            .sortWithinPartitions("portfolio_id", "ticker").selectExpr(
                *portfolio_cols, "lane", "ticker", "weight", UNPACK_HISTORY
            )
        )
    else:
        sorted_periods = F.expr("sort_array(collect_list(period)) AS wanted")
        with_periods = lookup(
            allocations,
            months.groupBy("portfolio_id").agg(sorted_periods),
            ["portfolio_id"],
        )
        returns = (
            lookup(with_periods, histories, ["ticker"])
            .selectExpr(*portfolio_cols, "ticker", "weight", "wanted", UNPACK_HISTORY)
            .filter("array_contains(wanted, period)")
            .drop("wanted")
        )
    return returns.selectExpr("*", "weight * asset_return AS weighted_return")


def build_monthly_calendar(allocations: DataFrame, histories: DataFrame) -> DataFrame:
    """Return each allocation's calendar months with their ``kept`` flag and ``portfolio_return``.

    If all tickers have a close, the calendar's previous month is the latest of their ``prev_period``
    values. All returns therefore start in that month if and only if those values are equal.
    """
    month_keys = ["portfolio_id", "n_tickers", "period"]
    partial_aggregates = (
        weighted_returns(allocations, histories)
        .groupBy(*month_keys, "lane")
        .agg(
            F.expr("count(asset_return) AS n_returns"),
            F.expr("min(prev_period) AS earliest"),
            F.expr("max(prev_period) AS latest"),
            F.expr("sum(weighted_return) AS part"),
        )
    )
    return (
        spread(partial_aggregates, "portfolio_id")
        .groupBy(*month_keys)
        .agg(
            F.expr(
                "sum(n_returns) = n_tickers AND min(earliest) = max(latest) AS kept"
            ),
            F.expr("sum(part) AS portfolio_return"),
        )
    )


def portfolio_returns(allocations: DataFrame, histories: DataFrame) -> DataFrame:
    """Compute each allocation's return for every complete month."""
    complete_months = build_monthly_calendar(allocations, histories).filter("kept")
    return complete_months.select("portfolio_id", "period", "portfolio_return")


def history_coverage(allocations: DataFrame, histories: DataFrame) -> DataFrame:
    """Count each allocation's complete months and find the ticker with the most missing returns."""

    def interval_key_sql(start: str, end: str) -> str:
        # Pack a pair of months into one bigint so that array set operations can use hashing.
        return f"shiftleft(bigint(unix_date({start})), 32) + unix_date({end})"

    calendars = (
        build_monthly_calendar(allocations, histories)
        .selectExpr(
            "*",
            "lag(period) OVER (PARTITION BY portfolio_id ORDER BY period) AS previous",
        )
        .groupBy("portfolio_id")
        .agg(
            F.expr("count(*) AS n_calendar"),
            F.expr("count_if(kept) AS n_kept"),
            F.expr(f"collect_list({interval_key_sql('previous', 'period')}) AS needed"),
        )
    )
    ticker_coverage = (
        histories.selectExpr("ticker", UNPACK_HISTORY)
        .filter("asset_return IS NOT NULL")
        .groupBy("ticker")
        .agg(
            F.expr(
                f"collect_list({interval_key_sql('prev_period', 'period')}) AS covered"
            )
        )
    )
    worst_ticker = "min(struct(-missing, ticker)).ticker"
    holdings = lookup(
        lookup(allocations, ticker_coverage, ["ticker"], "left"),
        calendars,
        ["portfolio_id"],
        "left",
    )
    return (
        holdings.selectExpr(
            "portfolio_id",
            "n_tickers",
            "coalesce(n_calendar, 0) AS n_calendar",
            "coalesce(n_kept, 0) AS n_kept",
            "ticker",
            "size(array_except(coalesce(needed, array()), coalesce(covered, array()))) AS missing",
        )
        .groupBy("portfolio_id", "n_tickers", "n_calendar", "n_kept")
        .agg(
            F.expr(f"if(max(missing) > 0, {worst_ticker}, NULL) AS worst_ticker"),
            F.expr("bigint(max(missing)) AS worst_missing"),
        )
    )


def _aggregate_ticker_weights(weights: DataFrame, exact_sum: ExactSum) -> DataFrame:
    # With keys known to be non-null, all consumers get the same plan and reuse its shuffle.
    return (
        weights.filter("portfolio_id IS NOT NULL")
        .withColumn("weight", finite_or_null("weight"))
        .groupBy("portfolio_id", F.expr("coalesce(ticker, '') AS ticker"))
        .agg(
            exact_sum.subtotal("weight").alias("subtotal"),
            F.expr("count(*) AS n_rows"),
            F.expr("count(weight) AS n_finite"),
        )
    )
