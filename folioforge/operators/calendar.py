"""The trading calendar: the dates on which any ticker has a closing price.

These DataFrames have at most one row per calendar day regardless of the number of tickers, so they
are safe to collect into an array and to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_trading_days(closes: DataFrame) -> DataFrame:
    """Return a single row whose ``days`` array holds the sorted trading days."""
    days = closes.select("trade_date").distinct()
    return days.selectExpr("sort_array(collect_list(trade_date)) AS days")


def build_trading_calendar(closes: DataFrame) -> DataFrame:
    """Return each ``trade_date`` with its ``day_no`` (1 to ``n_days``) and ``next_date``."""
    return collect_trading_days(closes).selectExpr(
        """inline(transform(days, (day, i) -> struct(
            day AS trade_date, i + 1 AS day_no, size(days) AS n_days, get(days, i + 1) AS next_date
        )))"""
    )


def get_latest_trading_days(closes: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` distinct values of ``trade_date``."""
    return (
        closes.select("trade_date")
        .distinct()
        .orderBy(F.desc("trade_date"))
        .limit(count)
    )


def find_next_trading_day(
    df: DataFrame, date_col: str, calendar: DataFrame
) -> DataFrame:
    """Map each distinct value of ``date_col`` to the first trading day on or after it.

    Returns ``day_no``, ``trade_date`` and ``n_days``. Dates after the last trading day are dropped.
    """
    dates = df.select(date_col).distinct()
    return (
        dates.unionByName(calendar.select("trade_date"), allowMissingColumns=True)
        .selectExpr(
            f"collect_list({date_col}) AS dates",
            "sort_array(collect_list(trade_date)) AS days",
        )
        .selectExpr(f"explode(dates) AS {date_col}", "days")
        .selectExpr(
            date_col,
            f"filter(days, d -> d >= {date_col}) AS ahead",
            "size(days) AS n_days",
        )
        .selectExpr(
            date_col,
            "n_days - size(ahead) + 1 AS day_no",
            "explode(slice(ahead, 1, 1)) AS trade_date",
            "n_days",
        )
    )
