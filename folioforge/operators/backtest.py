"""Daily backtest of target allocations under three rebalancing policies.

A portfolio's drift depends on the day it was last rebalanced, its *anchor*. A portfolio that fits
in one block is simulated directly in a single task. For a larger one, value and drift are computed
for every (anchor, day) pair and summed over its blocks, and the simulation reads those matrices.

Every holding needs its ticker's full price path, so paths are packed before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.functions import packed_series
from folioforge.functions.arrow import from_matrix, to_matrix
from folioforge.operators import calendar, prices
from folioforge.operators.skew import (
    LANE_SIZE,
    repartition_by_size,
    lane,
    lookup,
    spread,
)
from folioforge.sources.scratch import materialize, release

MAX_DRIFT = 0.05

_RESULT_SCHEMA = """portfolio_id bigint, policy string, start_date date, n_rebalances bigint,
    turnover double, growth double, max_drift double"""
_PRICE_PATH_SCHEMA = pa.schema(
    {"ticker": pa.string(), "first_day": pa.int32(), "path": pa.binary()}
)
_LOOKAHEAD_DAYS = 64
# This many days of a price path use no more memory than one narrow row in an aggregation.
_DAYS_PER_ROW = 16

# Maps an anchor and a slice of later days to the portfolio's value relative to the anchor and drift.
TrajectoryFn = Callable[[int, slice], tuple[np.ndarray, np.ndarray]]


def run_backtest(
    allocations: DataFrame, bars: DataFrame, as_of: date, block_size: int = LANE_SIZE
) -> DataFrame:
    """Backtest each long-only allocation over the trailing window, from its first fully priced day.

    ``policy`` is 'never' (buy and hold), 'monthly' (rebalance on each month's last trading day) or
    'drift' (rebalance when half the L1 distance from the target weights exceeds ``MAX_DRIFT``).
    """
    bars = prices.filter_trailing_window(bars, as_of)
    n_bars = bars.count()
    closes = prices.get_daily_closes(
        repartition_by_size(bars, n_bars, "ticker", "trade_date")
    ).filter("close > 0")
    closes = materialize(closes.select("ticker", "trade_date", "close"))
    trading_calendar = materialize(calendar.build_trading_calendar(closes))
    days = sorted(row.trade_date for row in trading_calendar.collect())
    paths = materialize(
        prices.build_price_paths(closes, trading_calendar, n_bars)
        .selectExpr("ticker", f"slice(prices, 2, {len(days)}) AS path")
        .mapInArrow(_pack_price_paths, "ticker string, first_day int, path binary")
    )
    release(closes)

    holdings = allocations.filter("weight <> 0").drop("n_tickers")
    eligible = materialize(
        lookup(holdings, paths.drop("path"), ["ticker"], "left")
        .groupBy("portfolio_id")
        .agg(
            F.expr("count(*) AS n_targets"),
            F.expr("sum(weight) AS total"),
            F.expr("max(first_day) - 1 AS start"),
            F.expr("min(weight) > 0 AND count(first_day) = count(*) AS eligible"),
        )
        .filter("eligible")
    )
    is_large = F.col("n_targets") > block_size
    n_targets = dict(eligible.groupBy(is_large).sum("n_targets").collect())

    def build_blocks(large: bool) -> DataFrame:
        selected = lookup(
            holdings, eligible.filter(is_large == large), ["portfolio_id"]
        )
        targets = lookup(selected, paths.drop("first_day").hint("merge"), ["ticker"])
        salted = targets.withColumn("lane", lane("ticker", "n_targets", block_size))
        n_rows = n_targets.get(large, 0) * len(days) // _DAYS_PER_ROW
        return (
            repartition_by_size(salted, n_rows, "portfolio_id", "lane")
            .groupBy("portfolio_id", "lane", "start")
            .agg(
                F.expr("collect_list(struct(weight / total AS target, path)) AS block")
            )
        )

    def simulate_from_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _simulate_batch(
                batch, map(_make_block_trajectory, batch["block"]), days
            )

    def simulate_from_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _simulate_batch(
                batch,
                map(_make_precomputed_trajectory, batch["worth"], batch["drift"]),
                days,
            )

    results = build_blocks(large=False).mapInArrow(simulate_from_blocks, _RESULT_SCHEMA)
    if n_targets.get(True):
        matrices = _build_value_and_drift_matrices(build_blocks(large=True), len(days))
        results = results.union(
            matrices.mapInArrow(simulate_from_matrices, _RESULT_SCHEMA)
        )
    return results


def _pack_price_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each price path into binary and record its first priced day.

    No portfolio starts before its tickers' ``first_day``, so earlier days get a placeholder price.
    """
    for batch in batches:
        paths = to_matrix(batch["path"])
        first_days = np.isnan(paths).sum(axis=1) + 1
        packed = [packed_series.pack(np.nan_to_num(path, nan=1)) for path in paths]
        yield pa.record_batch(
            [batch["ticker"], first_days, packed], schema=_PRICE_PATH_SCHEMA
        )


def _simulate_batch(
    batch: pa.RecordBatch, trajectories: Iterable[TrajectoryFn], days: list[date]
) -> pa.RecordBatch:
    months = np.array([12 * day.year + day.month for day in days])
    is_month_end = np.diff(months, append=0) != 0
    policies = {
        "never": lambda drift, _: drift < 0,
        "monthly": lambda _, day_slice: is_month_end[day_slice],
        "drift": lambda drift, _: drift > MAX_DRIFT,
    }
    rows = [
        (
            portfolio_id,
            policy,
            days[start],
            *_simulate_policy(trajectory, start, len(days), should_rebalance),
        )
        for portfolio_id, start, trajectory in zip(
            batch["portfolio_id"].to_pylist(), batch["start"].to_pylist(), trajectories
        )
        for policy, should_rebalance in policies.items()
    ]
    return pa.record_batch(
        list(zip(*rows)), [field.split()[0] for field in _RESULT_SCHEMA.split(",")]
    )


def _simulate_policy(
    trajectory: TrajectoryFn,
    start: int,
    n_days: int,
    should_rebalance: Callable[[np.ndarray, slice], np.ndarray],
) -> tuple[int, float, float, float]:
    """Simulate one policy and return its rebalance count, turnover, growth and maximum drift."""
    anchor = start
    current_day = start
    n_rebalances = 0
    turnover = 0.0
    max_drift = 0.0
    value_at_anchor = 1.0
    growth = 1.0
    while current_day + 1 < n_days:
        day_slice = slice(current_day + 1, current_day + 1 + _LOOKAHEAD_DAYS)
        value, drift = trajectory(anchor, day_slice)
        drift = drift.round(9)
        is_due = should_rebalance(drift, day_slice)
        offset = int(is_due.argmax()) if is_due.any() else len(is_due) - 1
        current_day = day_slice.start + offset
        growth = value_at_anchor * value[offset]
        max_drift = max(max_drift, drift[: offset + 1].max())
        if is_due[offset]:
            anchor, value_at_anchor = current_day, growth
            n_rebalances = n_rebalances + 1
            turnover = turnover + drift[offset]
    return n_rebalances, turnover, growth, max_drift


def _unpack_block(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's target weights and its ticker-by-day price matrix."""
    paths = packed_series.unpack_series(block.values.field("path").to_pylist())
    return block.values.field("target").to_numpy(), paths


def _make_block_trajectory(block: pa.ListScalar) -> TrajectoryFn:
    """Build the trajectory function for a portfolio that fits in a single block."""
    target_weights, paths = _unpack_block(block)

    def compute_trajectory(
        anchor: int, day_slice: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        gross_returns = paths[:, day_slice] / paths[:, anchor, None]
        value = target_weights @ gross_returns
        return value, target_weights @ np.abs(gross_returns / value - 1) / 2

    return compute_trajectory


def _make_precomputed_trajectory(
    worth: pa.ListScalar, drift: pa.ListScalar
) -> TrajectoryFn:
    value_matrix = to_matrix(worth.values)
    drift_matrix = to_matrix(drift.values)
    return lambda anchor, day_slice: (
        value_matrix[anchor, day_slice],
        drift_matrix[anchor, day_slice],
    )


def _compute_block_matrix(
    block: pa.ListScalar, start: int, value_matrix: np.ndarray | None
) -> np.ndarray:
    """Compute a block's contribution to its portfolio's value, by anchor and day.

    If the portfolio's ``value_matrix`` is given, compute the contribution to its drift instead.
    """
    target_weights, paths = _unpack_block(block)
    prices_by_day = paths.T.copy()
    matrix = np.zeros((len(prices_by_day), len(prices_by_day)))
    for chunk_start in range(start, len(prices_by_day), _LOOKAHEAD_DAYS):
        chunk_end = min(chunk_start + _LOOKAHEAD_DAYS, len(prices_by_day))
        for anchor in range(start, chunk_end):
            day_slice = slice(max(chunk_start, anchor), chunk_end)
            terms = prices_by_day[day_slice] / prices_by_day[anchor]
            if value_matrix is not None:
                terms /= value_matrix[anchor, day_slice, None]
                terms -= 1
                np.abs(terms, out=terms)
            matrix[anchor, day_slice] = terms @ target_weights
    return matrix if value_matrix is None else matrix / 2


def _build_value_and_drift_matrices(blocks: DataFrame, n_days: int) -> DataFrame:
    """Sum each portfolio's blocks into anchor-by-day ``worth`` (value) and ``drift`` matrices."""
    blocks = materialize(blocks)
    portfolio_keys = ["portfolio_id", "start"]
    n_rows = blocks.count() * n_days**2 // _DAYS_PER_ROW

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            value_matrix = to_matrix(row["worth"].values) if "worth" in row else None
            matrix = _compute_block_matrix(
                row["block"], row["start"].as_py(), value_matrix
            )
            keys = {name: pa.repeat(row[name], n_days) for name in portfolio_keys}
            yield pa.record_batch(
                keys | {"anchor": np.arange(n_days), "part": from_matrix(matrix)}
            )

    def sum_over_blocks(df: DataFrame, output_col: str) -> DataFrame:
        partials = spread(df, "portfolio_id", "lane").mapInArrow(
            compute_partials,
            "portfolio_id long, start int, anchor long, part array<double>",
        )
        daily_sum_sql = f"""aggregate(collect_list(part), array_repeat(0d, {n_days}),
                               (so_far, more) -> zip_with(so_far, more, (x, y) -> x + y))"""
        return (
            repartition_by_size(partials, n_rows, *portfolio_keys, "anchor")
            .groupBy(*portfolio_keys, "anchor")
            .agg(F.expr(f"{daily_sum_sql} AS by_day"))
            .groupBy(*portfolio_keys)
            .agg(
                F.expr(
                    f"sort_array(collect_list(struct(anchor, by_day))).by_day AS {output_col}"
                )
            )
        )

    values = materialize(sum_over_blocks(blocks, "worth")).hint("merge")
    return values.join(
        sum_over_blocks(lookup(blocks, values, portfolio_keys), "drift"), portfolio_keys
    )
