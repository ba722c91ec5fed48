"""Monthly returns per ticker."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNPACK_HISTORY = """inline(arrays_zip(periods, prev_periods, asset_returns))
    AS (period, prev_period, asset_return)"""


def with_returns(monthly_closes: DataFrame) -> DataFrame:
    """Add ``prev_period``, the month of the ticker's previous close, and ``asset_return`` since it.

    Closes are not forward-filled. The return is null in the first month and after a zero close.
    """
    window_sql = "OVER (PARTITION BY ticker ORDER BY period)"
    return monthly_closes.selectExpr(
        "*",
        f"lag(period) {window_sql} AS prev_period",
        f"try_divide(close, lag(close) {window_sql}) - 1 AS asset_return",
    )


def asset_returns(monthly_closes: DataFrame) -> DataFrame:
    """Compute the return and months spanned for each monthly close after a ticker's first."""
    return (
        with_returns(monthly_closes)
        .filter("prev_period IS NOT NULL")
        .selectExpr(
            "ticker",
            "period",
            "prev_period",
            "bigint(months_between(period, prev_period)) AS months_spanned",
            "asset_return",
        )
    )


def one_month_returns(monthly_closes: DataFrame) -> DataFrame:
    """Compute asset returns, keeping only non-null returns that span exactly one month."""
    returns = asset_returns(monthly_closes).filter(
        "months_spanned = 1 AND asset_return IS NOT NULL"
    )
    return returns.select("ticker", "period", "asset_return")


def histories(monthly_closes: DataFrame) -> DataFrame:
    """Collect each ticker's returns into parallel arrays that ``UNPACK_HISTORY`` explodes to rows.

    One row per ticker keeps joins from holdings many-to-one, and shuffles 16 bytes per month.
    """
    return (
        with_returns(monthly_closes)
        .groupBy("ticker")
        .agg(
            F.expr("collect_list(struct(period, prev_period, asset_return)) AS months")
        )
        .selectExpr(
            "ticker",
            "months.period AS periods",
            "months.prev_period AS prev_periods",
            "months.asset_return AS asset_returns",
        )
    )


def build_unit_vectors(returns: DataFrame, periods: Sequence[date]) -> DataFrame:
    """Build a centred unit ``vector`` of each ticker's one-month returns over consecutive periods.

    The dot product of two vectors is their tickers' correlation. Tickers with a missing period or
    constant returns are dropped, and an infinite return counts as missing. Each ticker's returns
    are first divided by their maximum absolute value to avoid overflow when squaring.
    """
    return (
        returns.filter(f"period BETWEEN DATE '{periods[0]}' AND DATE '{periods[-1]}'")
        .filter("abs(asset_return) < double('inf')")
        .selectExpr(
            "ticker",
            "period",
            "try_divide(asset_return, max(abs(asset_return)) OVER (PARTITION BY ticker)) AS scaled",
        )
        .groupBy("ticker")
        .agg(
            F.expr("sort_array(collect_list(struct(period, scaled))).scaled AS series"),
            F.expr("avg(scaled) AS centre"),
            F.expr("sqrt(count(*) * var_pop(scaled)) AS length"),
        )
        .filter(
            f"size(series) = {len(periods)} AND array_min(series) < array_max(series)"
        )
        .selectExpr(
            "ticker", "transform(series, r -> try_divide(r - centre, length)) AS vector"
        )
        .filter("length > 0")
    )
