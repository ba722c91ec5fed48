"""Derive daily and monthly closes from raw price downloads.

A *bar* is one download for a ticker and date, so bars can be heavily skewed toward popular tickers.
They are therefore always aggregated first; windows partitioned by ticker only run on closes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioforge.functions.dates import add_months
from folioforge.operators.calendar import build_trading_calendar
from folioforge.operators.skew import repartition_by_size, lookup
from folioforge.sources.scratch import materialize

TRADING_DAYS_PER_YEAR = 252
HISTORY_YEARS = 5
IS_PRICED = "abs(adj_close) < double('inf')"

# Orders one month's bars by trade date and then by download time. All timestamps up to the year
# 9999 lie within 4e17 microseconds of each other, so the key fits in a bigint. A struct would give
# the same order, but would force a sort aggregate over all bars instead of a hash aggregate.
_RECENCY_IN_MONTH = (
    "(day(trade_date) - 16) * 400000000000000000L + unix_micros(fetched_at)"
)


def filter_priced_bars(bars: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep bars with a finite adjusted close, renamed to ``close``.

    This prevents an empty download from overwriting an earlier price.
    """
    return bars.filter(IS_PRICED).selectExpr(
        *keep, "ticker", "trade_date", "adj_close AS close", "volume", "fetched_at"
    )


def get_daily_closes(bars: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the most recently downloaded priced bar for each ticker and date.

    ``keep`` lists extra columns that are determined by ticker and date, such as a partition column.
    """
    return last_downloads(filter_priced_bars(bars, keep), keep)


def last_downloads(priced: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate priced bars or daily closes by ticker and date, keeping the latest download."""
    return priced.groupBy(*keep, "ticker", "trade_date").agg(
        F.expr("max_by(close, fetched_at) AS close"),
        F.expr("max_by(volume, fetched_at) AS volume"),
        F.expr("max(fetched_at) AS fetched_at"),
    )


def detect_close_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return new daily closes as inserts, and closes changed by a later download as updates."""
    join_keys = ["ticker", "trade_date"]
    old_closes = existing.selectExpr(
        *join_keys, "close AS old_close", "fetched_at AS stored_at"
    )
    return (
        incoming.join(old_closes, join_keys, "left")
        .filter("old_close IS NULL OR (fetched_at > stored_at AND close <> old_close)")
        .selectExpr(
            *join_keys,
            "if(old_close IS NULL, 'insert', 'update') AS change",
            "old_close",
            "close AS new_close",
        )
    )


def filter_through_date(df: DataFrame, end_date: date) -> DataFrame:
    """Keep bars or closes dated on or before ``end_date``."""
    return df.filter(f"trade_date <= DATE '{end_date}'")


def filter_fetched_between(
    bars: DataFrame, since: date | None, before: date | None
) -> DataFrame:
    """Keep bars downloaded in the UTC date range ``[since, before)``. Either bound may be None."""
    if since is not None:
        bars = bars.filter(f"fetched_at >= TIMESTAMP '{since} 00:00:00Z'")
    if before is not None:
        bars = bars.filter(f"fetched_at < TIMESTAMP '{before} 00:00:00Z'")
    return bars


def filter_unprocessed_bars(
    bars: DataFrame, window_end: date, watermark: date | None
) -> DataFrame:
    """Keep bars dated past the previous run's window or fetched since its ``watermark``, if any."""
    if watermark is None:
        return bars
    is_new = f"fetched_at >= TIMESTAMP '{watermark} 00:00:00Z'"
    return bars.filter(f"{is_new} OR trade_date >= DATE '{window_end}'")


def get_window_start(as_of: date, years: int = HISTORY_YEARS) -> date:
    """Return the first day of the trailing window."""
    return add_months(as_of, -12 * years)


def filter_trailing_window(
    df: DataFrame, as_of: date, years: int = HISTORY_YEARS
) -> DataFrame:
    """Keep bars or closes from ``years`` before ``as_of`` up to, but excluding, ``as_of``."""
    start_date = get_window_start(as_of, years)
    return df.filter(
        f"trade_date >= DATE '{start_date}' AND trade_date < DATE '{as_of}'"
    )


def month_ends(priced: DataFrame, by: Sequence[str] = ("ticker",)) -> DataFrame:
    """Return the last close of each month from priced bars, daily closes or existing month ends."""
    return priced.groupBy(*by, F.expr("trunc(trade_date, 'month') AS period")).agg(
        F.expr("max(trade_date) AS trade_date"),
        F.expr(f"max_by(close, {_RECENCY_IN_MONTH}) AS close"),
        F.expr(f"max_by(fetched_at, {_RECENCY_IN_MONTH}) AS fetched_at"),
    )


def monthly_closes(
    bars: DataFrame, as_of: date, years: int = HISTORY_YEARS
) -> DataFrame:
    """Return one close per ticker and month of the trailing window, scanning the bars once."""
    return month_ends(
        filter_priced_bars(filter_trailing_window(bars, as_of, years))
    ).drop("fetched_at")


def last_closes(priced: DataFrame, by: Sequence[str] = ("ticker",)) -> DataFrame:
    """Return each group's latest close, however old, with its ``trade_date`` and ``fetched_at``."""
    return (
        month_ends(priced, by)
        .groupBy(*by)
        .agg(
            F.expr("max(trade_date) AS trade_date"),
            F.expr("max_by(close, trade_date) AS close"),
            F.expr("max_by(fetched_at, trade_date) AS fetched_at"),
        )
    )


def compute_staleness(bars: DataFrame, as_of: date) -> DataFrame:
    """Return each ticker's latest close through ``as_of`` and its age in trading days."""
    priced = filter_priced_bars(filter_through_date(bars, as_of))
    return (
        last_closes(priced)
        .join(F.broadcast(build_trading_calendar(priced)), "trade_date")
        .selectExpr(
            "ticker", "trade_date", "close", "bigint(n_days - day_no) AS days_behind"
        )
    )


def get_latest_closes(
    bars: DataFrame, tickers: DataFrame, as_of: date, count: int
) -> DataFrame:
    """Return the latest ``count`` daily closes through ``as_of`` for each ticker in ``tickers``.

    ``tickers`` must be distinct. Older bars are only used for tickers with too few recent closes.
    """
    bars = filter_through_date(bars, as_of)
    is_recent = F.expr(f"trade_date > DATE '{as_of}' - {3 * count}")
    recent_closes = get_daily_closes(bars.filter(is_recent))
    complete_tickers = (
        recent_closes.groupBy("ticker").count().filter(f"count >= {count}")
    )
    sparse_tickers = materialize(tickers.join(complete_tickers, "ticker", "left_anti"))
    older_closes = get_daily_closes(
        lookup(bars.filter(~is_recent), sparse_tickers, ["ticker"], "left_semi")
    )
    return (
        recent_closes.join(tickers, "ticker", "left_semi")
        .unionByName(older_closes)
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS age",
        )
        .filter(f"age <= {count}")
        .drop("age")
    )


def get_closes_since(bars: DataFrame, start_date: date) -> DataFrame:
    """Return daily closes from ``start_date`` onward, plus each ticker's last close before it.

    This covers any as-of lookup on or after ``start_date`` without shuffling older daily history.
    """
    columns = ["ticker", "trade_date", "close"]
    recent = bars.filter(f"trade_date >= DATE '{start_date}'")
    recent = get_daily_closes(
        repartition_by_size(recent, recent.count(), "ticker", "trade_date")
    )
    prior_closes = last_closes(
        filter_priced_bars(bars.filter(f"trade_date < DATE '{start_date}'"))
    )
    return recent.select(*columns).union(prior_closes.select(*columns))


def get_closes_as_of(
    closes: DataFrame, requests: DataFrame, date_col: str
) -> DataFrame:
    """As-of join each requested ``ticker`` and ``date_col`` to the latest close on or before it.

    Returns ``price`` and ``price_date``, dropping unmatched requests. Requests are deduplicated and
    unioned with the ticker's closes, so the work per ticker is bounded by the number of dates
    rather than the number of portfolios.
    """
    events = closes.selectExpr(
        "ticker", f"trade_date AS {date_col}", "trade_date", "close"
    ).unionByName(
        requests.select("ticker", date_col).distinct(), allowMissingColumns=True
    )
    as_of_window = (
        Window.partitionBy("ticker")
        .orderBy(date_col, F.asc_nulls_last("trade_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.select(
            "*",
            F.max("trade_date").over(as_of_window).alias("price_date"),
            F.last("close", ignorenulls=True).over(as_of_window).alias("price"),
        )
        .filter("trade_date IS NULL AND price IS NOT NULL")
        .select("ticker", date_col, "price_date", "price")
    )


def build_price_paths(
    closes: DataFrame, calendar: DataFrame, n_closes: int | None = None
) -> DataFrame:
    """Forward-fill each ticker's closes over a calendar, as two arrays indexed by ``day_no``.

    ``prices`` is null before the first close, and ``stale`` flags forward-filled prices. Index 0
    holds the last close before the calendar starts, as supplied by ``get_closes_since``.
    Joining these arrays to positions shuffles nine bytes per position and day, not a whole row.
    ``n_closes`` is an optional row count estimate that keeps partition sizes stable as input grows.
    """
    indexed_closes = closes.join(
        F.broadcast(calendar), "trade_date", "left"
    ).selectExpr("ticker", "coalesce(day_no, 0) AS day_no", "close")
    partitioned = (
        repartition_by_size(indexed_closes, n_closes, "ticker")
        if n_closes
        else indexed_closes.repartition("ticker")
    )
    ticks = (
        partitioned.groupBy("ticker")
        .agg(F.expr("sort_array(collect_list(struct(day_no, close))) AS ticks"))
        .withColumn("end_no", calendar.selectExpr("int(count(*)) + 1").scalar())
    )

    def forward_fill_sql(segment_sql: str) -> str:
        leading_nulls_sql = "array_repeat(NULL, ticks[0].day_no)"
        return f"concat({leading_nulls_sql}, flatten(transform(ticks, (tick, i) -> {segment_sql})))"

    run_length_sql = "coalesce(get(ticks, i + 1).day_no, end_no) - tick.day_no"
    return ticks.selectExpr(
        "ticker",
        forward_fill_sql(f"array_repeat(tick.close, {run_length_sql})") + " AS prices",
        forward_fill_sql(
            f"concat(array(false), array_repeat(true, {run_length_sql} - 1))"
        )
        + " AS stale",
    )


def compute_daily_returns(closes: DataFrame) -> DataFrame:
    """Compute close-to-close returns, null for a ticker's first close and after a zero close."""
    return closes.selectExpr(
        "ticker",
        "trade_date",
        "close",
        "try_divide(close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date)) - 1"
        " AS daily_return",
    )


def with_rolling_volatility(returns: DataFrame, window_days: int = 63) -> DataFrame:
    """Add the annualised volatility of the last ``window_days`` returns, or null if any is missing.

    Each window is aggregated independently. Running sums would be cheaper, but one extreme outlier
    would then cause precision loss in every later window.
    """
    rolling_window = (
        Window.partitionBy("ticker")
        .orderBy("trade_date")
        .rowsBetween(1 - window_days, 0)
    )
    # Replace null returns with NaN, which propagates to every window that contains them.
    stddev = F.expr("stddev_samp(coalesce(daily_return, double('NaN')))").over(
        rolling_window
    )
    volatility = F.nanvl(stddev, F.lit(None)) * math.sqrt(TRADING_DAYS_PER_YEAR)
    return returns.withColumn(f"volatility_{window_days}d", volatility)
