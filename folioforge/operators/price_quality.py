"""Data quality checks for the price feed: gaps, outliers, invalid bars and return quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioforge.functions.numbers import MAD_TO_SIGMA, finite_or_null
from folioforge.operators.calendar import build_trading_calendar
from folioforge.operators.skew import lookup
from folioforge.sources.scratch import materialize

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def price_gaps(closes: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between each ticker's consecutive closes."""
    calendar = build_trading_calendar(closes)
    ticker_window = Window.partitionBy("ticker").orderBy("day_no")
    gaps = (
        closes.join(F.broadcast(calendar), "trade_date")
        .select(
            "ticker",
            F.lag("day_no").over(ticker_window).alias("day_before"),
            F.lag("close").over(ticker_window).alias("close_before"),
            F.expr("day_no AS day_after"),
            F.expr("close AS close_after"),
        )
        .filter("day_after - day_before > 1")
    )
    gap_starts = calendar.selectExpr(
        "day_no - 1 AS day_before", "trade_date AS gap_start"
    )
    gap_ends = calendar.selectExpr("day_no + 1 AS day_after", "trade_date AS gap_end")
    return (
        gaps.join(F.broadcast(gap_starts), "day_before")
        .join(F.broadcast(gap_ends), "day_after")
        .selectExpr(
            "ticker",
            "gap_start",
            "gap_end",
            "bigint(day_after - day_before - 1) AS n_days",
            "close_before",
            "close_after",
        )
    )


def price_outliers(returns: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Find daily returns whose absolute robust z-score within their ticker exceeds ``threshold``.

    The median and the median absolute deviation (MAD) are both exact. Tickers with a near-zero MAD
    are never flagged.
    """
    return (
        returns.filter("daily_return IS NOT NULL")
        .selectExpr(
            "*",
            "daily_return - median(daily_return) OVER (PARTITION BY ticker) AS offset",
        )
        .selectExpr("*", "median(abs(offset)) OVER (PARTITION BY ticker) AS spread")
        .selectExpr("*", f"try_divide(offset, {MAD_TO_SIGMA}d * spread) AS score")
        .filter(f"spread >= 1e-12 AND abs(score) > {threshold}")
        .select("ticker", "trade_date", "close", "daily_return", "score")
    )


def compute_return_quantiles(
    returns: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate quantiles of all daily returns per month, using mergeable sketches."""
    approx_quantiles = F.percentile_approx(
        "daily_return", list(RETURN_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        returns.filter("daily_return IS NOT NULL")
        .groupBy(F.expr("trunc(trade_date, 'month') AS period"))
        .agg(F.count("*").alias("n_returns"), approx_quantiles.alias("quantiles"))
        .selectExpr(
            "period",
            "n_returns",
            *(
                f"quantiles[{index}] AS {name}"
                for index, name in enumerate(RETURN_QUANTILES)
            ),
        )
    )


def find_bar_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated ``rule``; ``in_use`` marks bars not yet superseded."""
    keys = ["ticker", "trade_date"]
    price_cols = (
        finite_or_null(f"adj_{name}").alias(name) for name in ("close", "low", "high")
    )
    priced = bars.select(*keys, "fetched_at", *price_cols).filter("close IS NOT NULL")
    invalid_bars = materialize(
        priced.filter("close <= 0 OR close < low OR close > high").distinct()
    )
    latest_fetches = (
        lookup(priced, invalid_bars.select(*keys).distinct(), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    )
    return lookup(invalid_bars, latest_fetches, keys).selectExpr(
        *keys,
        "fetched_at",
        """explode(array_compact(array(if(close <= 0, 'non_positive_close', NULL),
            if(close < low, 'below_low', NULL), if(close > high, 'above_high', NULL)))) AS rule""",
        "close",
        "low",
        "high",
        "fetched_at = last_fetched_at AS in_use",
    )
