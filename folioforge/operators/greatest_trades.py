"""Maximize whole-share turnover toward a target allocation, subject to portfolio trading limits.

All constraints are linear in the trades, so a portfolio too large for one task is split into salt
buckets (``lane``), each with an equal share of every limit. The combined solution stays feasible.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.functions import whole_lots
from folioforge.functions.numbers import finite_or_null
from folioforge.operators.least_squares import BETAS
from folioforge.operators.rebalancing import TradingLimits
from folioforge.operators.skew import lookup, spread
from folioforge.sources.scratch import materialize

_POSITION_KEYS = ["portfolio_id", "ticker"]
# Split a trade across buckets until no split exceeds 1/N of a bucket's buy or sell volume.
_ROWS_PER_SALT_BUCKET = 50


def maximize_turnover(
    targets: DataFrame,
    sectors: DataFrame,
    betas: DataFrame,
    limit_overrides: DataFrame,
    default_limits: TradingLimits = TradingLimits(),
    *,
    lane_size: int = 5_000,
    max_branches: int = 500,
) -> DataFrame:
    """Add the ``trade_shares`` and ``trade_weight`` that maximize turnover.

    ``targets`` is the output of ``compute_target_positions``. No position overshoots its target,
    sales fund all purchases, and every limit is respected. ``turnover_bound`` is an upper bound on
    feasible turnover given the portfolio's salt buckets. The search stops within 1% of that bound
    or after ``max_branches`` branches. Tickers without a positive price are not traded, and those
    without a sector or betas are exempt from the corresponding limits.
    """
    with_sectors = lookup(targets, sectors, ["ticker"], "left")
    positions = materialize(
        lookup(with_sectors, betas.select("ticker", *BETAS), ["ticker"], "left")
        .withColumns({beta: F.zeroifnull(finite_or_null(beta)) for beta in BETAS})
        .selectExpr(
            "*",
            "price / total_value AS lot",
            "target_shares - current_shares AS wanted",
        )
        .selectExpr("*", "signum(wanted) AS side", "abs(wanted - wanted % 1) AS n_lots")
    )

    def solve(bucket: pa.Table) -> pa.Table:
        return _solve_bucket(bucket.sort_by("ticker"), max_branches)

    candidates = _build_salted_candidates(
        positions, limit_overrides, default_limits, lane_size
    )
    solutions = materialize(
        spread(candidates, "portfolio_id", "lane")
        .groupBy("portfolio_id", "lane")
        .applyInArrow(
            solve, "portfolio_id bigint, ticker string, traded double, bound double"
        )
    )
    trades = solutions.groupBy(*_POSITION_KEYS).agg(F.sum("traded").alias("traded"))
    bounds = solutions.groupBy("portfolio_id").agg(F.sum("bound").alias("bound"))
    with_trades = lookup(positions, trades, _POSITION_KEYS, "left")
    return lookup(with_trades, bounds, ["portfolio_id"], "left").selectExpr(
        *targets.columns,
        "coalesce(traded, 0) AS trade_shares",
        "if(traded <> 0, traded * price / total_value, 0) AS trade_weight",
        "coalesce(bound, 0) AS turnover_bound",
    )


def _build_salted_candidates(
    positions: DataFrame,
    limit_overrides: DataFrame,
    default_limits: TradingLimits,
    lane_size: int,
) -> DataFrame:
    """Return candidate trades with their salt bucket and its share of limits and sector headroom."""
    tradable = positions.filter(
        "lot > 0 AND n_lots >= 1 AND n_lots * lot < double('inf')"
    )
    portfolios = tradable.groupBy("portfolio_id").agg(
        F.expr(f"ceil(count(*) / {lane_size}) AS n_lanes"),
        F.expr("sum(n_lots * lot) FILTER (WHERE side > 0) AS to_buy"),
        F.expr("sum(n_lots * lot) FILTER (WHERE side < 0) AS to_sell"),
    )
    sector_keys = ["portfolio_id", "known_sector"]
    sector_weights = positions.groupBy(*sector_keys).agg(
        F.sum("current_weight").alias("sector_weight")
    )
    with_limits = lookup(
        tradable,
        default_limits.unless_set(portfolios, limit_overrides),
        ["portfolio_id"],
    )
    trade_fraction = "n_lots * lot / if(side > 0, to_buy, to_sell)"
    n_splits = f"least(n_lanes, 1 + floor({trade_fraction} * n_lanes * {_ROWS_PER_SALT_BUCKET}))"
    remainder = "n_lots % n_pieces"
    return (
        lookup(with_limits, sector_weights, sector_keys, "left")
        .selectExpr("*", f"{n_splits} AS n_pieces")
        .selectExpr("*", "explode(sequence(0, n_pieces - 1)) AS piece")
        .selectExpr(
            *_POSITION_KEYS,
            "pmod(hash(ticker) + piece, n_lanes) AS lane",
            f"(n_lots - {remainder}) / n_pieces + if(piece < {remainder}, 1, 0) AS n_lots",
            "lot",
            "side",
            *BETAS,
            "coalesce(known_sector, '') AS sector",
            """if(known_sector IS NULL, double('inf'),
                  greatest(nanvl(max_sector_weight - sector_weight, 0), 0) / n_lanes) AS room""",
            *(
                f"{x} / n_lanes AS {x}"
                for x in ("max_turnover", "max_idle_cash", "max_beta_shift")
            ),
        )
    )


def _solve_bucket(bucket: pa.Table, max_branches: int) -> pa.Table:
    columns = {name: bucket[name].to_numpy() for name in bucket.column_names}
    side, lot_weight = columns["side"], columns["lot"]
    max_traded = 2 * columns["max_turnover"][0]
    max_idle_cash = columns["max_idle_cash"][0]
    max_shifts = np.full(len(BETAS), columns["max_beta_shift"][0])
    _, first_indices, sector_ids = np.unique(
        columns["sector"], return_index=True, return_inverse=True
    )
    sector_mask = sector_ids == np.arange(len(first_indices))[:, None]
    constraints = whole_lots.LinearConstraints(
        matrix=np.vstack(
            [side**2, -side, *(side * columns[x] for x in BETAS), side * sector_mask]
        ),
        lower=np.concatenate(
            [[0, 0], -max_shifts, np.full(len(first_indices), -np.inf)]
        ),
        upper=np.concatenate(
            [[max_traded, max_idle_cash], max_shifts, columns["room"][first_indices]]
        ),
    )
    max_lots = np.minimum(columns["n_lots"], np.ceil(max_traded / lot_weight))
    lots, bound = whole_lots.solve_lot_allocation(
        lot_weight, max_lots, constraints, max_branches
    )
    first_row_bound = np.where(np.arange(len(bucket)) == 0, bound / 2, 0)
    return pa.table(
        {
            **{x: bucket[x] for x in _POSITION_KEYS},
            "traded": side * lots,
            "bound": first_row_bound,
        }
    )
