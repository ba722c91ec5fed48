"""Cleaning, reconciliation and performance of each portfolio's ticker universe."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.functions.dates import add_months
from folioforge.functions.text import normalize_label
from folioforge.operators import prices
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.operators.ranking import rank_descending
from folioforge.operators.skew import lookup
from folioforge.sources.scratch import materialize

ROLES = ("HOLDING", "WATCHLIST", "BENCHMARK")
TRAILING_MONTHS = (1, 3, 12)


def clean_universe(raw_universe: DataFrame) -> DataFrame:
    """Normalize and deduplicate (portfolio, ticker, role) rows, dropping unknown roles."""
    valid_rows = _normalize_rows(raw_universe).filter(f"role IN {ROLES}")
    return valid_rows.select("portfolio_id", "ticker", "role").distinct()


def find_unknown_roles(raw_universe: DataFrame) -> DataFrame:
    """Return rows that have a ticker but no known role, with the raw ``ticker_role`` value."""
    invalid_rows = _normalize_rows(raw_universe).filter(
        f"role IS NULL OR role NOT IN {ROLES}"
    )
    return invalid_rows.select("portfolio_id", "ticker", "ticker_role")


def reconcile_holdings(held_tickers: DataFrame, universe: DataFrame) -> DataFrame:
    """Return tickers that are held but 'not_listed' as holdings, or listed but 'not_held'."""
    return (
        universe.unionByName(
            held_tickers.selectExpr("portfolio_id", "ticker", "'HELD' AS role")
        )
        .groupBy("portfolio_id", "ticker")
        .agg(
            F.expr("bool_or(role = 'HELD') AS held"),
            F.expr("bool_or(role = 'HOLDING') AS listed"),
            F.expr("bool_or(role = 'WATCHLIST') AS on_watchlist"),
        )
        .filter("held <> listed")
        .selectExpr(
            "portfolio_id",
            "ticker",
            "if(held, 'not_listed', 'not_held') AS issue",
            "on_watchlist",
        )
    )


def compute_trailing_returns(bars: DataFrame, as_of: date) -> DataFrame:
    """Compute each ticker's latest close and its return for each horizon in ``TRAILING_MONTHS``.

    The lookback dates split the bars into a few date buckets. Only the last close in each bucket
    is needed, so the bars are aggregated directly without computing daily closes.
    """
    start_dates = {
        months: f"DATE '{add_months(as_of, -months)}'" for months in TRAILING_MONTHS
    }
    bucket_sql = " + ".join(
        f"int(trade_date > {start})" for start in start_dates.values()
    )
    priced_bars = prices.filter_priced_bars(prices.filter_through_date(bars, as_of))
    return (
        prices.last_closes(
            priced_bars.withColumn("stretch", F.expr(bucket_sql)), ["ticker", "stretch"]
        )
        .groupBy("ticker")
        .agg(
            F.expr("max(trade_date) AS trade_date"),
            F.expr("max_by(close, trade_date) AS close"),
            *(F.expr(f"""try_divide(
                    max_by(close, trade_date),
                    max_by(close, trade_date) FILTER (WHERE trade_date <= {start})
                ) - 1 AS return_{months}m""") for months, start in start_dates.items()),
        )
    )


def watchlist_performance(
    universe: DataFrame, trailing_returns: DataFrame
) -> DataFrame:
    """Join trailing returns to each watchlist and rank its tickers by 12-month return."""
    watchlist = universe.filter("role = 'WATCHLIST'").select("portfolio_id", "ticker")
    scored = trailing_returns.selectExpr("*", "round(return_12m, 9) AS score")
    watchlist_returns = materialize(lookup(watchlist, scored, ["ticker"], "left"))
    ranked = rank_descending(
        watchlist_returns, "score", "rank_12m", by=["portfolio_id"]
    )
    return ranked.select("portfolio_id", *trailing_returns.columns, "rank_12m")


def _normalize_rows(raw_universe: DataFrame) -> DataFrame:
    label_exprs = {
        "ticker": normalize_label("ticker"),
        "role": normalize_label("ticker_role"),
    }
    return with_columns_evaluated_once(raw_universe, label_exprs).filter("ticker <> ''")
