"""Minimum-variance and risk-parity portfolio weights under the three-factor risk model.

For both objectives, a Newton step needs only sums over tickers (see ``mix_objectives``), so a
portfolio does not have to fit in one task. Tickers are grouped into blocks of bounded size.
Single-block portfolios are solved within a task; larger ones run one Spark aggregation over their
blocks per step.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.functions.arrow import from_ragged, from_records, to_ragged, to_records
from folioforge.functions.mix_objectives import (
    STATE_DTYPE,
    SUMS_DTYPE,
    Objective,
    compute_block_sums,
    evaluate_objective,
    newton_step,
)
from folioforge.operators.factors import FACTORS
from folioforge.operators.least_squares import BETAS
from folioforge.operators.skew import lane, lookup
from folioforge.sources.scratch import materialize, replace_materialized

BLOCK_SIZE = 50_000

_RISK_MODEL_FIELDS = ("g0", "g1", "g2", "d")
_DOUBLE_ARRAY_TYPE = "array<double>"
_DOUBLE_BYTES = np.dtype(float).itemsize


def build_risk_model(
    fits: DataFrame, factors: DataFrame, periods: Sequence[date]
) -> DataFrame:
    """Compute each ticker's factor exposures ``g0`` to ``g2`` and specific variance ``d``.

    Exposures are the betas multiplied by a square root of the factor covariance matrix over
    ``periods``. Tickers with no specific variance are excluded.
    """
    window_factors = factors.filter(
        f"period BETWEEN DATE '{periods[0]}' AND DATE '{periods[-1]}'"
    )
    cov_exprs = (f"coalesce(covar_samp({a}, {b}), 0)" for a in FACTORS for b in FACTORS)
    covariance = np.reshape(
        window_factors.selectExpr(*cov_exprs).first(), (len(FACTORS), len(FACTORS))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    cov_sqrt = eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))
    exposure_exprs = (
        " + ".join(f"{beta} * {loading!r}d" for beta, loading in zip(BETAS, column))
        for column in cov_sqrt.T.tolist()
    )
    return (
        fits.filter("residual_vol > 1e-9")
        .withColumns(dict(zip(_RISK_MODEL_FIELDS, map(F.expr, exposure_exprs))))
        .withColumn("d", F.expr("pow(residual_vol, 2)"))
        .select("ticker", *_RISK_MODEL_FIELDS)
    )


def optimize_weights(
    portfolios: DataFrame,
    risk_model: DataFrame,
    objective: Objective,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute each ticker's optimal ``weight`` and its portfolio's resulting monthly ``volatility``.

    Portfolios with a ticker missing from ``risk_model`` are excluded. Portfolios that cannot be
    solved, for example because a ticker's fit overflowed, keep their rows with both columns null.
    Use ``get_solver_status`` to distinguish these cases.
    """
    solved = _solve(portfolios, risk_model, objective, block_size)

    def compute_weights(block: pa.Array, state: pa.Array) -> pa.Array:
        (tickers, sizes), states = to_ragged(block, _RISK_MODEL_FIELDS), to_records(
            state, STATE_DTYPE
        )
        raw_weights = evaluate_objective(objective, tickers, sizes, states).weight
        return from_ragged(
            raw_weights / np.repeat(states["total_weight"], sizes), sizes
        )

    return (
        solved.withColumn(
            "weights",
            F.arrow_udf(compute_weights, _DOUBLE_ARRAY_TYPE)("block", "state"),
        )
        .selectExpr(
            "portfolio_id",
            "inline(arrays_zip(block.ticker, weights)) AS (ticker, weight)",
            f"nanvl({_state_field_sql('volatility')}, NULL) AS volatility",
        )
        .withColumn("weight", F.expr("nanvl(weight, NULL)"))
    )


def get_solver_status(
    portfolios: DataFrame,
    risk_model: DataFrame,
    objective: Objective,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the ``optimize_weights`` solver's ``status`` and ``n_steps`` for each portfolio.

    ``status`` is 'ok', 'unmodelled_ticker' if a ticker is missing from ``risk_model``, 'overflow'
    if the sums are not finite, or 'step_limit'.
    """
    block_statuses = _solve(portfolios, risk_model, objective, block_size).selectExpr(
        "portfolio_id",
        f"""CASE WHEN NOT isnan({_state_field_sql("total_weight")}) THEN 'ok'
            WHEN {_state_field_sql("overflowed")} > 0 THEN 'overflow'
            ELSE 'step_limit' END AS status""",
        f"bigint({_state_field_sql('steps')}) AS n_steps",
    )
    portfolio_ids = portfolios.select("portfolio_id").distinct()
    statuses = portfolio_ids.join(block_statuses.distinct(), "portfolio_id", "left")
    return statuses.fillna({"status": "unmodelled_ticker", "n_steps": 0})


def _solve(
    portfolios: DataFrame, risk_model: DataFrame, objective: Objective, block_size: int
) -> DataFrame:
    """Return the ticker blocks and final solver ``state`` of each fully modelled portfolio."""
    blocks = materialize(
        lookup(portfolios, risk_model, ["ticker"])
        .groupBy(
            "portfolio_id",
            "n_tickers",
            lane("ticker", "n_tickers", block_size).alias("lane"),
        )
        .agg(F.collect_list(F.struct("ticker", *_RISK_MODEL_FIELDS)).alias("block"))
    )
    solved = _solve_within_blocks(blocks.filter("size(block) = n_tickers"), objective)
    partial_blocks = blocks.filter(
        f"n_tickers > {block_size} AND size(block) < n_tickers"
    )
    return (
        solved
        if partial_blocks.isEmpty()
        else solved.unionByName(_solve_across_blocks(partial_blocks, objective))
    )


def _solve_within_blocks(blocks: DataFrame, objective: Objective) -> DataFrame:
    """Solve single-block portfolios and add the final ``state`` to each block."""

    def solve(block: pa.Array) -> pa.Array:
        tickers, sizes = to_ragged(block, _RISK_MODEL_FIELDS)
        states = np.zeros(len(sizes), STATE_DTYPE)
        while (unsolved := states["total_weight"] == 0).any():
            unsolved_tickers = tickers[np.repeat(unsolved, sizes)]
            sums = compute_block_sums(
                objective, unsolved_tickers, sizes[unsolved], states[unsolved]
            )
            states[unsolved] = newton_step(states[unsolved], sums)
        return from_records(states)

    return blocks.withColumn("state", F.arrow_udf(solve, _DOUBLE_ARRAY_TYPE)("block"))


def _solve_across_blocks(blocks: DataFrame, objective: Objective) -> DataFrame:
    """Solve fully modelled multi-block portfolios and add the final ``state`` to each block."""

    def compute_partial_sums(block: pa.Array, state: pa.Array) -> pa.Array:
        tickers, sizes = to_ragged(block, _RISK_MODEL_FIELDS)
        return from_records(
            compute_block_sums(
                objective, tickers, sizes, to_records(state, STATE_DTYPE)
            )
        )

    def step(state: pa.Array, sums: pa.Array) -> pa.Array:
        return from_records(
            newton_step(to_records(state, STATE_DTYPE), to_records(sums, SUMS_DTYPE))
        )

    states = materialize(
        blocks.groupBy("portfolio_id", "n_tickers")
        .agg(F.expr("sum(size(block)) AS n_modelled"))
        .filter("n_modelled = n_tickers")
        .selectExpr(
            "portfolio_id",
            f"array_repeat(0d, {STATE_DTYPE.itemsize // _DOUBLE_BYTES}) AS state",
        )
    )
    is_unsolved = f"{_state_field_sql('total_weight')} = 0"
    totals_sql = ", ".join(
        f"sum(sums[{index}])" for index in range(SUMS_DTYPE.itemsize // _DOUBLE_BYTES)
    )
    while not states.filter(is_unsolved).isEmpty():
        updated_states = (
            lookup(blocks, states.filter(is_unsolved), ["portfolio_id"])
            .withColumn(
                "sums",
                F.arrow_udf(compute_partial_sums, _DOUBLE_ARRAY_TYPE)("block", "state"),
            )
            .groupBy("portfolio_id", "state")
            .agg(F.expr(f"array({totals_sql}) AS sums"))
            .select(
                "portfolio_id", F.arrow_udf(step, _DOUBLE_ARRAY_TYPE)("state", "sums")
            )
        )
        states = replace_materialized(
            states, states.filter(f"NOT {is_unsolved}").union(updated_states)
        )
    return lookup(blocks, states, ["portfolio_id"])


def _state_field_sql(name: str) -> str:
    """Return SQL for one field of a ``STATE_DTYPE`` record, stored in Spark as a double array."""
    return f"state[{STATE_DTYPE.fields[name][1] // _DOUBLE_BYTES}]"
