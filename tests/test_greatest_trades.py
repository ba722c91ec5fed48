"""Test that proposed trades satisfy all limits and are close to the brute-force optimum."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from folioforge import schemas
from folioforge.functions import whole_lots
from folioforge.operators.greatest_trades import maximize_turnover
from folioforge.operators.least_squares import BETAS
from folioforge.operators.rebalancing import TradingLimits
from folioforge.operators.sectors import known_sectors
from folioforge.plans.catalog import QUERIES
from folioforge.plans.holdings.queries import _build_target_positions
from folioforge.plans.tables import Tables
from tests.compare import run_sql

TOLERANCE = 1e-9


def test_lot_allocation_is_close_to_brute_force_optimum():
    rng = np.random.default_rng(1)
    for _ in range(150):
        lot_sizes, max_lots = rng.uniform(0.002, 0.05, 5), rng.integers(1, 7, 5).astype(
            float
        )
        side = rng.choice([-1.0, 1.0], 5)
        matrix = np.array(
            [side**2, -side, side * rng.normal(1, 1, 5), side * [1, 1, 0, 0, 0]]
        )
        constraints = whole_lots.LinearConstraints(
            matrix, np.array([0, 0, -0.05, -np.inf]), np.array([0.3, 0.01, 0.05, 0.02])
        )
        candidates = (
            np.array([*product(*(range(int(n) + 1) for n in max_lots))]) * lot_sizes
        )
        lhs = candidates @ matrix.T
        feasible = candidates[
            ((constraints.lower <= lhs) & (lhs <= constraints.upper)).all(axis=1)
        ]
        lots, upper_bound = whole_lots.solve_lot_allocation(
            lot_sizes, max_lots, constraints, max_branches=500
        )
        optimum = feasible.sum(axis=1).max()
        assert (feasible == lots * lot_sizes).all(axis=1).any()
        assert (
            optimum <= upper_bound + TOLERANCE
            and optimum <= 1.01 * (lot_sizes @ lots) + 0.001
        )


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_constrained_rebalance_respects_all_limits(spark, request, data):
    data_dir = request.getfixturevalue(data)
    trades = QUERIES["constrained_rebalance"](spark, data_dir).toPandas()
    portfolio_ids = spark.createDataFrame(trades[["portfolio_id"]].drop_duplicates())
    limits = TradingLimits().unless_set(
        portfolio_ids, Tables(spark, data_dir).trading_limits
    )
    limits = limits.toPandas().set_index("portfolio_id").sort_index()
    targets = run_sql("rebalance_to_target", data_dir).to_pandas()
    assert len(trades) == len(targets)
    trades = trades.merge(targets[["portfolio_id", "ticker", "current_weight"]])
    for query_name in ("ticker_factor_betas", "known_sectors"):
        trades = trades.merge(run_sql(query_name, data_dir).to_pandas(), how="left")
    trade_weight = trades.trade_weight
    group_key = trades.portfolio_id
    target_delta = (trades.target_shares - trades.current_shares).fillna(0)

    assert (trades.trade_shares % 1 == 0).all()
    assert trades.trade_shares.between(
        target_delta.clip(upper=0), target_delta.clip(lower=0)
    ).all()
    assert (
        trade_weight.abs().groupby(group_key).sum() / 2
        <= limits.max_turnover + TOLERANCE
    ).all()
    assert (
        (-trade_weight)
        .groupby(group_key)
        .sum()
        .between(-TOLERANCE, limits.max_idle_cash + TOLERANCE)
        .all()
    )
    sector_weights = trades.groupby([group_key, "known_sector"])[
        ["current_weight", "trade_weight"]
    ].sum()
    sector_caps = sector_weights.join(limits)[
        ["current_weight", "max_sector_weight"]
    ].max(axis=1)
    assert (sector_weights.sum(axis=1) <= sector_caps + TOLERANCE).all()
    beta_shifts = trades[list(BETAS)].mul(trade_weight, axis=0).groupby(group_key).sum()
    assert (beta_shifts.abs().max(axis=1) <= limits.max_beta_shift + TOLERANCE).all()
    assert (trade_weight != 0).groupby(group_key).any().mean() > 0.5


def test_turnover_is_close_to_upper_bound_for_nearly_all_portfolios(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    inputs = (
        _build_target_positions(tables),
        known_sectors(tables.archive),
        tables.ticker_fits,
        tables.trading_limits,
    )
    trades = maximize_turnover(*inputs).toPandas().set_index("portfolio_id")
    turnover = trades.trade_weight.abs().groupby("portfolio_id").sum() / 2
    upper_bound = trades.turnover_bound.groupby("portfolio_id").max()
    assert (turnover <= upper_bound + TOLERANCE).all()
    assert (turnover + 0.005 >= 0.9 * upper_bound).mean() > 0.98


def test_single_large_sale_funds_purchases_across_all_subproblems(frame):
    positions = [
        (1, "SELL", 1e5, 1.0, 0.0),
        *((1, f"T{n}", 0.0, 0.0, 250.0) for n in range(400)),
    ]
    targets = frame(
        """portfolio_id bigint, ticker string, current_shares double, current_weight double,
        target_shares double""",
        positions,
    ).selectExpr("*", "1d AS price", "1e5 AS total_value")
    sectors = frame(
        "ticker string, known_sector string", [(f"T{n}", "OIL") for n in range(200)]
    )
    betas = frame(f"ticker string, {', '.join(f'{beta} double' for beta in BETAS)}", [])
    limits = frame(schemas.TRADING_LIMITS, [(1, 30, 0.05, float("inf"), None)])
    trades = maximize_turnover(
        targets, sectors, betas, limits, lane_size=100
    ).toPandas()
    trade_weight = trades.set_index("ticker").trade_weight
    assert (
        0.29
        < trade_weight.abs().sum() / 2
        <= min(0.3, trades.turnover_bound[0]) + TOLERANCE
    )
    assert -TOLERANCE <= -trade_weight.sum() <= 0.01 + TOLERANCE
    assert trade_weight[[f"T{n}" for n in range(200)]].sum() <= 0.05 + TOLERANCE
