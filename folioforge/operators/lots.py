"""Reconstruct FIFO purchase lots and their gains from position snapshots."""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterator
from datetime import date
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.operators import prices, snapshots
from folioforge.operators.skew import lookup
from folioforge.sources.scratch import materialize

_POSITION_KEYS = ["portfolio_id", "ticker"]
_UNITS_PER_SHARE = 1_000_000
# Below this many shares, a double is precise to a millionth of a share.
_LARGE_POSITION_THRESHOLD = 1e9
_MATCH_TYPE = pa.struct(
    {"bought_on": pa.date32(), "sold_on": pa.date32(), "shares": pa.float64()}
)


def lot_gains(archive: DataFrame, bars: DataFrame, as_of: date) -> DataFrame:
    """Return a row per matched lot and sale, plus an unrealised row per lot open at ``as_of``.

    ``cost`` and ``end_value`` use the latest close on or before ``bought_on`` and ``end_date``,
    with no staleness limit, and are null if there is none. Short positions count as zero shares.
    """
    archive = archive.filter(f"snapshot_date <= DATE '{as_of}'")
    lots = materialize(_match_lots(archive, as_of))
    closes = prices.get_closes_since(
        prices.filter_through_date(bars, as_of), snapshots.get_date_range(archive)[0]
    )
    quote_keys = lots.selectExpr("ticker", "explode(array(bought_on, end_date)) AS day")
    quotes = materialize(
        prices.get_closes_as_of(closes, quote_keys, "day").drop("price_date")
    )
    for date_col, price_col in (("bought_on", "paid"), ("end_date", "fetched")):
        lots = lookup(
            lots,
            quotes.toDF("ticker", date_col, price_col),
            ["ticker", date_col],
            "left",
        )
    return lots.selectExpr(
        "portfolio_id",
        "ticker",
        "bought_on",
        "end_date",
        "realised",
        "shares",
        "shares * paid AS cost",
        "shares * fetched AS end_value",
        "shares * fetched - shares * paid AS gain",
    )


def _match_lots(archive: DataFrame, as_of: date) -> DataFrame:
    """Match lots in integer millionths of a share, so rounding errors cannot propagate."""
    deltas = (
        snapshots.compute_share_deltas(archive)
        .withColumns({x: F.greatest(x, F.lit(0)) for x in ("old_shares", "new_shares")})
        .filter("old_shares <> new_shares")
        .selectExpr(
            "*", "max(new_shares) OVER (PARTITION BY portfolio_id, ticker) AS peak"
        )
    )
    deltas = materialize(deltas)
    is_below_threshold = F.col("peak") < _LARGE_POSITION_THRESHOLD
    matches = _match_by_running_totals(deltas.filter(is_below_threshold)).union(
        _match_by_fifo_queue(deltas.filter(~is_below_threshold))
    )
    return matches.filter("shares > 0").selectExpr(
        "*",
        f"coalesce(sold_on, DATE '{as_of}') AS end_date",
        "sold_on IS NOT NULL AS realised",
    )


def _match_by_running_totals(deltas: DataFrame) -> DataFrame:
    """Match purchases to sales by their running totals, without simulating a FIFO queue.

    The shares between two consecutive totals belong to the earliest purchase and the earliest sale
    whose running totals cover that interval.
    """
    partition_clause = "PARTITION BY portfolio_id, ticker"
    running_window = f"OVER ({partition_clause} ORDER BY snapshot_date)"
    new_units, old_units = (
        f"bigint(rint({x} * {_UNITS_PER_SHARE}))" for x in ("new_shares", "old_shares")
    )
    total_bought, total_sold = (
        f"sum(greatest({units}, 0)) {running_window}" for units in ("traded", "-traded")
    )
    reverse_window = f"OVER ({partition_clause} ORDER BY reached DESC)"
    return (
        deltas.selectExpr("*", f"{new_units} - {old_units} AS traded")
        .filter("traded <> 0")
        .selectExpr("*", f"if(traded > 0, {total_bought}, {total_sold}) AS reached")
        .selectExpr(
            *_POSITION_KEYS,
            f"min(if(traded > 0, snapshot_date, NULL)) {reverse_window} AS bought_on",
            f"min(if(traded < 0, snapshot_date, NULL)) {reverse_window} AS sold_on",
            f"reached - lead(reached, 1, 0) {reverse_window} AS units",
        )
        .filter("bought_on IS NOT NULL")
        .groupBy(*_POSITION_KEYS, "bought_on", "sold_on")
        .agg(F.expr(f"sum(units) / {_UNITS_PER_SHARE} AS shares"))
    )


def _match_by_fifo_queue(deltas: DataFrame) -> DataFrame:
    """Match lots in a UDF for the rare positions that need arbitrary-precision integers."""

    @F.arrow_udf("array<struct<bought_on date, sold_on date, shares double>>")
    def match_lots_udf(histories: pa.Array) -> pa.Array:
        return pa.array(
            [list(_iter_fifo_matches(x)) for x in histories.to_pylist()],
            pa.list_(_MATCH_TYPE),
        )

    capped_shares = f"least(new_shares, {sys.float_info.max}d) AS held"
    history = F.expr(
        f"sort_array(collect_list(struct(snapshot_date AS day, {capped_shares}))) AS history"
    )
    return (
        deltas.groupBy(*_POSITION_KEYS)
        .agg(history)
        .select(*_POSITION_KEYS, F.inline(match_lots_udf("history")))
    )


def _iter_fifo_matches(
    history: list[dict],
) -> Iterator[tuple[date, date | None, float]]:
    open_lots, current_units = deque(), 0
    for snapshot in history:
        target_units = round(Fraction(snapshot["held"]) * _UNITS_PER_SHARE)
        if target_units > current_units:
            open_lots.append((snapshot["day"], target_units - current_units))
            current_units = target_units
        while current_units > target_units:
            bought_on, units = open_lots.popleft()
            sold_units = min(units, current_units - target_units)
            current_units -= sold_units
            yield bought_on, snapshot["day"], sold_units / _UNITS_PER_SHARE
            if sold_units < units:
                open_lots.appendleft((bought_on, units - sold_units))
    yield from (
        (bought_on, None, units / _UNITS_PER_SHARE) for bought_on, units in open_lots
    )
