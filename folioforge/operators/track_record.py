"""Realised portfolio performance, computed from the shares held on each day.

Unlike valuation, these reports never reject a portfolio: each position is marked at its ticker's
latest close, regardless of age, and stale or unpriced positions are reported as counts.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.functions.numbers import array_sum_sql, total
from folioforge.operators import calendar, prices, snapshots, valuation
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.operators.skew import repartition_with_salt, lookup
from folioforge.operators.snapshots import SNAPSHOT_KEYS
from folioforge.sources.scratch import materialize

# Search bounds and tolerance for the annual internal rate of return (IRR).
MIN_RATE = -0.99
MAX_RATE = 10.0
_RATE_TOLERANCE = 1e-9


def compute_daily_values(archive: DataFrame, bars: DataFrame, as_of: date) -> DataFrame:
    """Mark each portfolio to market on every trading day from its first snapshot through ``as_of``.

    ``next_value`` is the value of the day's priced positions on ``next_date``, the next trading
    day. Each position carries a slice of its ticker's price array, which is exploded and partially
    aggregated after repartitioning by snapshot. This avoids shuffling one row per position per day.
    """
    closes, days = _get_closes_and_calendar(archive, bars, as_of)
    positions = lookup(
        snapshots.compute_net_positions(archive),
        _get_effective_ranges(archive, days),
        SNAPSHOT_KEYS,
    )
    price_paths = prices.build_price_paths(closes, days, bars.count())
    n_values = (
        archive.select(F.approx_count_distinct("portfolio_id")).first()[0]
        * days.count()
    )
    price_slices = lookup(positions, price_paths, ["ticker"], "left").selectExpr(
        *positions.columns,
        "slice(prices, first_day + 1, length + 1) AS prices",
        "coalesce(slice(stale, first_day + 1, length), array_repeat(NULL, length)) AS stale",
    )
    daily_positions = (
        repartition_with_salt(price_slices, SNAPSHOT_KEYS, "ticker", "n_rows", n_values)
        .selectExpr("*", "posexplode(stale) AS (offset, is_stale)")
        .selectExpr(
            "*", "get(prices, offset) AS price", "get(prices, offset + 1) AS next_price"
        )
    )
    return (
        daily_positions.groupBy(*SNAPSHOT_KEYS, F.expr("first_day + offset AS day_no"))
        .agg(
            total("shares * price").alias("total_value"),
            F.expr("count_if(shares <> 0) AS n_positions"),
            F.expr("count_if(shares <> 0 AND is_stale) AS n_stale"),
            F.expr("count_if(shares <> 0 AND price IS NULL) AS n_unpriced"),
            F.expr("sum(if(price IS NULL, NULL, shares * next_price)) AS next_value"),
        )
        .join(F.broadcast(days), "day_no")
        .drop("day_no", "n_days")
    )


def realised_returns(daily_values: DataFrame) -> DataFrame:
    """Compute time-weighted monthly growth from daily values, net of trades and deposits."""
    return (
        daily_values.filter("total_value > 0 AND next_date IS NOT NULL")
        .groupBy("portfolio_id", F.expr("trunc(next_date, 'month') AS period"))
        .agg(
            F.expr("count(*) AS n_days"),
            F.product(F.expr("next_value / total_value")).alias("growth"),
        )
    )


def compute_turnover(archive: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute annual turnover per portfolio: the lesser of purchases and sales over mean value."""
    first_day, last_day = snapshots.get_date_range(archive)
    lookback_start = first_day - timedelta(valuation.RECENT_CALENDAR_DAYS)
    closes = materialize(
        prices.get_closes_since(
            prices.filter_through_date(bars, last_day), lookback_start
        )
    )
    trade_totals = (
        _with_prices(_derive_trades(archive), closes)
        .groupBy("portfolio_id", F.expr("bigint(year(day)) AS year"))
        .agg(
            F.expr("count(*) AS n_trades"),
            F.expr("count_if(price IS NULL) AS n_unpriced"),
            total("if(shares > 0, shares * price, NULL)").alias("bought"),
            total("if(shares < 0, -shares * price, NULL)").alias("sold"),
        )
    )
    priced = valuation.price_archive_from_closes(
        archive.select(*SNAPSHOT_KEYS, "ticker", "shares"), closes
    )
    mean_values = (
        valuation.compute_portfolio_totals(materialize(priced.drop("ticker", "shares")))
        .filter("rule IS NULL")
        .groupBy("portfolio_id", F.expr("bigint(year(as_of)) AS year"))
        .agg(F.expr("avg(total_value) AS mean_value"))
    )
    return trade_totals.join(mean_values, ["portfolio_id", "year"], "left").selectExpr(
        *trade_totals.columns, "least(bought, sold) / mean_value AS turnover"
    )


def compute_money_weighted_returns(
    archive: DataFrame, bars: DataFrame, as_of: date
) -> DataFrame:
    """Compute each portfolio's IRR, treating trades as deposits and withdrawals.

    Portfolios are marked to market only on the first and last day. The rate is null unless the
    net future value of the cash flows changes sign between ``MIN_RATE`` and ``MAX_RATE``.
    """
    closes, days = _get_closes_and_calendar(archive, bars, as_of)
    deposits_sql = "collect_list(struct(days, amount)) FILTER (WHERE kind <> 'end')"
    cash_flows = (
        _with_prices(_build_cash_flow_legs(archive, days), closes)
        .groupBy(
            "portfolio_id",
            "start_date",
            "kind",
            F.expr("datediff(end_date, day) AS days"),
        )
        .agg(total("shares * price").alias("amount"))
        .groupBy("portfolio_id", "start_date")
        .agg(
            F.expr("sum(amount) FILTER (WHERE kind = 'start') AS start_value"),
            F.expr("sum(amount) FILTER (WHERE kind = 'end') AS end_value"),
            F.expr(f"sort_array({deposits_sql}) AS deposits"),
        )
    )
    return _with_annual_rate(cash_flows).select(
        "portfolio_id", "start_date", "start_value", "end_value", "annual_rate"
    )


def _get_closes_and_calendar(
    archive: DataFrame, bars: DataFrame, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Return the closes and numbered trading days from the first snapshot through ``as_of``."""
    start, _ = snapshots.get_date_range(archive)
    bars = prices.filter_through_date(bars, as_of)
    days = calendar.build_trading_calendar(
        prices.filter_priced_bars(bars).filter(f"trade_date >= DATE '{start}'")
    )
    return prices.get_closes_since(bars, start), materialize(days)


def _get_effective_dates(archive: DataFrame, days: DataFrame) -> DataFrame:
    """Return each snapshot's ``n_rows`` and the first trading day on or after its date.

    Snapshots with no such trading day are dropped.
    """
    effective_dates = calendar.find_next_trading_day(archive, "snapshot_date", days)
    row_counts = archive.groupBy(*SNAPSHOT_KEYS).agg(F.expr("count(*) AS n_rows"))
    return row_counts.join(F.broadcast(effective_dates), "snapshot_date")


def _get_effective_ranges(archive: DataFrame, days: DataFrame) -> DataFrame:
    """Return each snapshot's effective range of trading days as ``first_day`` and ``length``."""
    next_start_sql = (
        "lead(day_no) OVER (PARTITION BY portfolio_id ORDER BY snapshot_date)"
    )
    return (
        _get_effective_dates(archive, days)
        .selectExpr(
            *SNAPSHOT_KEYS,
            "n_rows",
            "day_no AS first_day",
            f"coalesce({next_start_sql}, n_days + 1) - day_no AS length",
        )
        .filter("length > 0")
    )


def _derive_trades(archive: DataFrame) -> DataFrame:
    return snapshots.position_changes(archive).selectExpr(
        "portfolio_id",
        "snapshot_date AS day",
        "ticker",
        "new_shares - old_shares AS shares",
    )


def _build_cash_flow_legs(archive: DataFrame, days: DataFrame) -> DataFrame:
    """Build cash flow legs in shares: the 'start' and 'end' positions, and each 'trade'."""
    portfolio_ranges = (
        _get_effective_dates(archive, days)
        .groupBy("portfolio_id", "trade_date")
        .agg(F.expr("max(snapshot_date) AS in_force"))
        .groupBy("portfolio_id")
        .agg(
            F.expr("min(trade_date) AS start_date"),
            F.expr("min(in_force) AS opening"),
            F.expr("max(in_force) AS closing"),
        )
        .withColumn("end_date", days.selectExpr("max(trade_date)").scalar())
        .filter("start_date < end_date")
    )
    positions = snapshots.compute_net_positions(archive).withColumnRenamed(
        "snapshot_date", "day"
    )
    legs = positions.selectExpr(
        "*", "explode(array('start', 'end')) AS kind"
    ).unionByName(_derive_trades(archive).selectExpr("*", "'trade' AS kind"))
    return (
        lookup(legs, portfolio_ranges, ["portfolio_id"])
        .filter(
            """CASE kind WHEN 'start' THEN day = opening WHEN 'end' THEN day = closing
               ELSE day > start_date AND day <= end_date END"""
        )
        .withColumn(
            "day", F.expr("decode(kind, 'start', start_date, 'end', end_date, day)")
        )
        .drop("opening", "closing")
    )


def _with_prices(df: DataFrame, closes: DataFrame) -> DataFrame:
    """Add the ``price`` of each row's ticker as of its ``day``."""
    df = materialize(df)
    return lookup(
        df, prices.get_closes_as_of(closes, df, "day"), ["ticker", "day"], "left"
    )


def _with_annual_rate(cash_flows: DataFrame) -> DataFrame:
    """Add the ``annual_rate`` at which ``deposits`` compound to ``end_value``, using bisection.

    Step k raises the lower bound by 1/2^k of the range unless that would overshoot the root.
    """

    def net_value_sign_sql(rate: str) -> str:
        future_value_sql = array_sum_sql(
            "deposits", f"x.amount * pow(1 + {rate}, x.days / 365)"
        )
        return f"sign({future_value_sql} - end_value)"

    width = MAX_RATE - MIN_RATE
    midpoint_sql = f"(low + {width}d / pow(2, k))"
    root_sql = f"""aggregate(
        sequence(1, {math.ceil(math.log2(width / _RATE_TOLERANCE))}), {MIN_RATE}d,
        (low, k) -> if({net_value_sign_sql(midpoint_sql)} = low_sign, {midpoint_sql}, low))"""
    bounds = {"low_sign": f"{MIN_RATE}d", "high_sign": f"{MAX_RATE}d"}
    with_signs = with_columns_evaluated_once(
        cash_flows, {name: net_value_sign_sql(rate) for name, rate in bounds.items()}
    )
    return with_signs.selectExpr(
        "*", f"if(low_sign * high_sign < 0, {root_sql}, NULL) AS annual_rate"
    )
