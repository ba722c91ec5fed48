"""Value at risk by historical simulation: apply a year of daily returns to current holdings."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.functions.numbers import array_sum_sql, total
from folioforge.operators import calendar, prices
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.operators.skew import (
    LANE_SIZE,
    repartition_by_size,
    repartition_with_salt,
    lookup,
)
from folioforge.sources.scratch import materialize

TAIL_PROBABILITY = Fraction(1, 20)


def value_at_risk(
    holdings: DataFrame, bars: DataFrame, as_of: date, lookback_days: int = 250
) -> DataFrame:
    """Compute each portfolio's one-day 95% value at risk, expected shortfall and worst loss.

    A holding with no value, or with no return on a given day, contributes zero P&L for that day.
    """
    scenarios, n_days = _build_scenarios(bars, as_of, lookback_days)
    n_tail_days = max(math.ceil(n_days * TAIL_PROBABILITY), 1)
    portfolio_cols = ["portfolio_id", "total_value"]
    net_positions = holdings.groupBy(*portfolio_cols, "n_positions", "ticker").agg(
        F.expr("sum(value) AS value")
    )
    net_positions = materialize(net_positions)
    # The aggregations below hold one row per salt bucket (``lane``) and day.
    n_buckets_sql = f"approx_count_distinct(portfolio_id) + count(*) div {LANE_SIZE}"
    n_loss_rows = net_positions.selectExpr(n_buckets_sql).first()[0] * n_days
    exposures = lookup(net_positions, scenarios, ["ticker"], "left")
    partial_losses = (
        repartition_with_salt(
            exposures, ["portfolio_id"], "ticker", "n_positions", n_loss_rows
        )
        .selectExpr(
            *portfolio_cols,
            "lane",
            "value",
            "posexplode_outer(returns) AS (day, daily_return)",
        )
        .groupBy(*portfolio_cols, "lane", "day")
        .agg(total("-value * daily_return").alias("loss"))
    )
    daily_losses = (
        repartition_by_size(partial_losses, n_loss_rows, "portfolio_id")
        .groupBy(*portfolio_cols, "day")
        .agg(F.expr("sum(loss) AS loss"))
    )
    return (
        daily_losses.groupBy(*portfolio_cols)
        .agg(
            F.expr(
                f"slice(sort_array(collect_list(loss), false), 1, {n_tail_days}) AS worst"
            )
        )
        .selectExpr("*", "array_min(worst) AS var_95", "array_max(worst) AS worst_loss")
        .selectExpr(
            "portfolio_id",
            f"{n_days}L AS n_days",
            "total_value",
            "var_95",
            # Clamp so that rounding error cannot push a mean of equal losses outside their range.
            f"least(greatest({array_sum_sql('worst')} / {n_tail_days}, var_95), worst_loss)"
            " AS shortfall_95",
            "worst_loss",
        )
    )


def _build_scenarios(
    bars: DataFrame, as_of: date, lookback_days: int
) -> tuple[DataFrame, int]:
    """Return each ticker's ``returns`` on the latest trading days, and the number of days found."""
    bars = prices.filter_through_date(bars, as_of)
    # Fall back to the full history only if recent bars cover too few trading days.
    for candidate_bars in (
        bars.filter(f"trade_date > DATE '{as_of}' - {2 * lookback_days}"),
        bars,
    ):
        latest_days = calendar.get_latest_trading_days(
            prices.filter_priced_bars(candidate_bars), lookback_days
        )
        trading_calendar = materialize(calendar.build_trading_calendar(latest_days))
        start_date, n_days = trading_calendar.selectExpr(
            "min(trade_date)", "count(*)"
        ).first()
        if n_days == lookback_days:
            break
    start_date = start_date or date.max
    n_recent_bars = bars.filter(f"trade_date >= DATE '{start_date}'").count()
    price_paths = prices.build_price_paths(
        prices.get_closes_since(bars, start_date), trading_calendar, n_recent_bars
    )
    # A forward-filled price has zero return; the next actual close captures the cumulative change.
    returns_sql = f"""zip_with(slice(prices, 2, {n_days}), slice(prices, 1, {n_days}),
                           (price, before) -> try_divide(price, before) - 1)"""
    return (
        with_columns_evaluated_once(price_paths, {"returns": returns_sql}).select(
            "ticker", "returns"
        ),
        n_days,
    )
