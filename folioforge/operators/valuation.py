"""Position valuation and holding weights.

All positions of a portfolio are priced on one shared date: the latest of the recent trading days
on which any of its tickers has a close. Prices are not forward-filled, so a portfolio with a halted
ticker is rejected rather than valued at a stale price. Each position therefore only needs its
ticker's latest recent close (its *quote*): a portfolio can be valued if all quote dates match.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioforge.functions.dates import utc_date
from folioforge.functions.exact_sum import exact_total
from folioforge.operators import calendar, prices, snapshots
from folioforge.operators.skew import lookup
from folioforge.sources.scratch import materialize

# Lookback window: a close is recent if it is from the last five trading days within two weeks.
RECENT_TRADING_DAYS = 5
RECENT_CALENDAR_DAYS = 14

VALUATION_KEYS = ["portfolio_id", "as_of"]


def filter_valuation_bars(
    bars: DataFrame, first_as_of: date, last_as_of: date
) -> DataFrame:
    """Filter bars to the valuation date range plus the preceding lookback window."""
    recent_bars = bars.filter(
        f"trade_date > DATE '{first_as_of}' - {RECENT_CALENDAR_DAYS}"
    )
    return prices.filter_through_date(recent_bars, last_as_of)


def get_recent_closes(bars: DataFrame, as_of: date) -> DataFrame:
    """Return all tickers' daily closes in the lookback window ending at ``as_of``."""
    closes = prices.get_daily_closes(filter_valuation_bars(bars, as_of, as_of))
    days = calendar.get_latest_trading_days(closes, RECENT_TRADING_DAYS)
    recent_closes = closes.join(F.broadcast(days), "trade_date", "left_semi")
    return recent_closes.select("ticker", "trade_date", "close")


def get_current_quotes(bars: DataFrame, as_of: date) -> DataFrame:
    """Return each ticker's latest close in the lookback window as ``price`` and ``price_date``."""
    return (
        get_recent_closes(bars, as_of)
        .groupBy("ticker")
        .agg(
            F.expr("max(trade_date) AS price_date"),
            F.expr("max_by(close, trade_date) AS price"),
        )
    )


def get_historical_quotes(closes: DataFrame, positions: DataFrame) -> DataFrame:
    """Return quotes from daily closes for each ``ticker`` and ``as_of`` in ``positions``.

    Uses the same lookback window as ``get_current_quotes``.
    """
    expiry_dates = calendar.collect_trading_days(closes).selectExpr(
        f"""inline(transform(days, (day, i) -> struct(
            day AS price_date,
            least(day + {RECENT_CALENDAR_DAYS}, get(days, i + {RECENT_TRADING_DAYS})) AS expires_on
        )))"""
    )
    return (
        prices.get_closes_as_of(closes, positions, "as_of")
        .join(F.broadcast(expiry_dates), "price_date")
        .filter("as_of < expires_on")
        .drop("expires_on")
    )


def price_positions(positions: DataFrame, bars: DataFrame, as_of: date) -> DataFrame:
    """Clean current positions and add their ``as_of`` date, quote and ``value``."""
    dated_positions = snapshots.clean_positions(positions).withColumn(
        "as_of", F.lit(as_of)
    )
    return _with_quotes(dated_positions, get_current_quotes(bars, as_of), ["ticker"])


def price_archive(archive: DataFrame, bars: DataFrame) -> DataFrame:
    """Price each archived snapshot as of its own date, using the rules of ``price_positions``."""
    closes = prices.get_daily_closes(
        filter_valuation_bars(bars, *snapshots.get_date_range(archive))
    )
    return price_archive_from_closes(
        archive, materialize(closes.select("ticker", "trade_date", "close"))
    )


def price_archive_from_closes(archive: DataFrame, closes: DataFrame) -> DataFrame:
    """Price archived snapshots like ``price_archive``, using materialized daily closes.

    ``closes`` must cover at least the archive's date range and the preceding lookback window.
    """
    positions = _get_dated_positions(archive)
    return _with_quotes(
        positions, get_historical_quotes(closes, positions), ["ticker", "as_of"]
    )


def compute_portfolio_totals(priced: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each valuation's ``price_date``, position count, value and failed ``rule``, if any.

    The value is summed exactly, so validation does not depend on row order. This scans ``priced``
    twice, so it should be materialized. ``extra_aggs`` are computed in the same aggregation.
    """
    # Only positions parsed from text can have non-numeric shares.
    has_bad_shares_sql = (
        "bool_or(bad_shares)" if "bad_shares" in priced.columns else "false"
    )
    totals = priced.groupBy(*VALUATION_KEYS).agg(
        F.expr("max(price_date) AS price_date"),
        F.expr("count(*) AS n_positions"),
        exact_total(priced, "value").alias("total_value"),
        F.expr(f"""CASE
            WHEN {has_bad_shares_sql} THEN 'bad_shares'
            WHEN count(price) = 0 THEN 'no_prices'
            WHEN count(price) < count(*) OR min(price_date) < max(price_date) THEN 'missing_price'
            END AS rule"""),
        *extra_aggs,
    )
    non_positive_rule_sql = (
        "if(nanvl(total_value, 0d) <= 0, 'non_positive_total', NULL)"
    )
    return totals.withColumn("rule", F.expr(f"coalesce(rule, {non_positive_rule_sql})"))


def holdings(priced: DataFrame) -> DataFrame:
    """Return the positions of valuations that pass validation, with their ``weight``.

    Each row also includes its portfolio's ``n_positions`` and ``total_value``.
    """
    valid_totals = (
        compute_portfolio_totals(priced)
        .filter("rule IS NULL")
        .drop("price_date", "rule")
    )
    return lookup(priced, valid_totals, VALUATION_KEYS).selectExpr(
        "*", "try_divide(value, total_value) AS weight"
    )


def find_violations(priced: DataFrame) -> DataFrame:
    """Return violations: one row per ticker for 'missing_price', otherwise one per valuation."""
    invalid_totals = (
        compute_portfolio_totals(priced)
        .filter("rule IS NOT NULL")
        .selectExpr(*VALUATION_KEYS, "rule", "price_date AS shared_date")
    )
    return (
        lookup(priced, invalid_totals, VALUATION_KEYS)
        .filter("rule <> 'missing_price' OR NOT price_date <=> shared_date")
        .selectExpr(
            *VALUATION_KEYS,
            "if(rule = 'missing_price', coalesce(ticker, ''), '') AS ticker",
            "rule",
            "shared_date AS price_date",
        )
        .distinct()
    )


def find_restatements(archive: DataFrame, bars: DataFrame) -> DataFrame:
    """Find past valuations whose prices arrived late or were revised after the valuation date.

    The point-in-time price is resolved per quote before the join to positions. This avoids a
    many-to-many join between a ticker's price versions and the portfolios that hold it.
    """
    positions = _get_dated_positions(archive)
    available_date = F.greatest(utc_date("fetched_at"), "trade_date").alias("known_on")
    versions = materialize(
        prices.filter_priced_bars(
            filter_valuation_bars(bars, *snapshots.get_date_range(archive))
        )
        .groupBy("ticker", "trade_date", available_date)
        .agg(F.expr("max_by(close, fetched_at) AS close"))
    )
    final_close = F.expr("max_by(close, known_on) AS close")
    closes = versions.groupBy("ticker", "trade_date").agg(final_close)
    in_window_versions = versions.filter(
        f"known_on < trade_date + {RECENT_CALENDAR_DAYS}"
    )
    in_window_versions = in_window_versions.withColumnRenamed(
        "trade_date", "price_date"
    )
    quotes = (
        get_historical_quotes(closes, positions)
        .join(in_window_versions, ["ticker", "price_date"], "left")
        .groupBy("ticker", "as_of", "price_date", "price")
        .agg(
            F.expr(
                "max_by(close, if(known_on <= as_of, known_on, NULL)) AS known_price"
            )
        )
    )
    position_shares = positions.select(*VALUATION_KEYS, "ticker", "shares")
    priced = materialize(
        _with_quotes(position_shares, quotes, ["ticker", "as_of"]).drop("ticker")
    )
    totals = compute_portfolio_totals(
        priced,
        F.expr("count_if(known_price IS NULL) AS n_late"),
        F.expr("count_if(known_price <> price) AS n_revised"),
        exact_total(priced, "shares * known_price").alias("known_value"),
    )
    return totals.filter("rule IS NULL AND n_late + n_revised > 0").selectExpr(
        *VALUATION_KEYS,
        "n_late",
        "n_revised",
        "if(n_late = 0, known_value, NULL) AS known_value",
        "total_value AS final_value",
    )


def _get_dated_positions(archive: DataFrame) -> DataFrame:
    return snapshots.clean_positions(archive).withColumnRenamed(
        "snapshot_date", "as_of"
    )


def _with_quotes(
    positions: DataFrame, quotes: DataFrame, join_keys: list[str]
) -> DataFrame:
    return lookup(positions, quotes, join_keys, "left").selectExpr(
        "*", "shares * price AS value"
    )
