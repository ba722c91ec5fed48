"""Momentum decile portfolios (Jegadeesh and Titman 1993), regressed on the three factors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.operators import factor_model, least_squares, returns
from folioforge.operators.factors import FACTORS, compute_excess_returns
from folioforge.operators.ranking import with_running_aggregate
from folioforge.sources.scratch import materialize

N_GROUPS = 10
# The signal is the gross return from month t-13 to t-2, which skips the most recent month.
_SIGNAL_MONTHS = (13, 2)


def assign_deciles(monthly_closes: DataFrame, factors: DataFrame) -> DataFrame:
    """Assign each ticker a ``decile`` per month in ``factors``: 1 for losers, 10 for winners."""

    def lag_closes(lag_months: int, alias: str) -> DataFrame:
        return monthly_closes.filter("close > 0").selectExpr(
            "ticker", f"add_months(period, {lag_months}) AS period", f"close AS {alias}"
        )

    start_closes, end_closes = map(lag_closes, _SIGNAL_MONTHS, ("first", "last"))
    signals = (
        start_closes.join(end_closes, ["ticker", "period"])
        .join(F.broadcast(factors), "period", "left_semi")
        .selectExpr(
            "period", "struct(round(last / first, 9), ticker) AS standing", "1L AS one"
        )
    )
    ranked = with_running_aggregate(
        signals, "sum", "one", "place", order="standing", by=["period"]
    )
    ticker_counts = signals.groupBy("period").agg(F.count("*").alias("n"))
    return ranked.join(F.broadcast(ticker_counts), "period").selectExpr(
        "standing.ticker", "period", f"({N_GROUPS} * place + n - 1) div n AS decile"
    )


def fit_decile_models(monthly_closes: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute the mean excess return and three-factor fit of each decile and the D10-D1 spread."""
    monthly_closes = materialize(monthly_closes)
    factors = materialize(factors)
    constituents = returns.one_month_returns(monthly_closes).join(
        assign_deciles(monthly_closes, factors), ["ticker", "period"]
    )
    decile_returns = constituents.groupBy("decile", "period").agg(
        F.avg("asset_return").alias("mean_return")
    )
    excess_returns = materialize(
        compute_excess_returns(decile_returns, "mean_return", factors)
    )
    winners, losers = (
        f"max(excess_return) FILTER (WHERE decile = {d})" for d in (N_GROUPS, 1)
    )
    spread = excess_returns.groupBy("period", *FACTORS).agg(
        F.expr(f"{winners} - {losers} AS excess_return"), F.expr("'spread' AS series")
    )
    series = excess_returns.selectExpr("*", "concat('D', decile) AS series").drop(
        "decile"
    )
    fits = least_squares.fit_time_series(
        series.unionByName(spread.filter("excess_return IS NOT NULL")), "series"
    )
    return fits.filter("status = 'ok'").selectExpr(
        "series",
        "n_obs",
        f"{least_squares.mean(least_squares.Y)} AS mean_excess",
        "alpha",
        f"{factor_model.standard_errors_sql()[0]} AS alpha_std_err",
        *least_squares.BETAS,
    )
