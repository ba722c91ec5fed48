"""Tests that optimized weights meet their optimality conditions under the full covariance."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from folioforge.functions import mix_objectives
from folioforge.functions.mix_objectives import equal_risk, least_variance
from folioforge.operators import allocation
from folioforge.operators.factors import FACTORS
from folioforge.operators.least_squares import BETAS
from folioforge.plans.catalog import QUERIES
from tests.compare import assert_rows, assert_same_table, run_sql

MIXES_SCHEMA = "portfolio_id bigint, ticker string, n_tickers bigint"
MODEL_SCHEMA = "ticker string, g0 double, g1 double, g2 double, d double"


def _assert_min_variance(weights, covariance):
    marginal_risk = covariance @ weights / (weights @ covariance @ weights)
    assert weights.min() >= 0
    np.testing.assert_allclose(marginal_risk[weights > 0], 1, rtol=1e-6)
    assert marginal_risk.min() > 1 - 1e-6


def _assert_risk_parity(weights, covariance):
    contributions = weights * (covariance @ weights)
    assert weights.min() > 0
    np.testing.assert_allclose(contributions, contributions.mean(), rtol=1e-6)


def _assert_optimal(portfolio, covariance, assert_conditions):
    weights = portfolio.weight.to_numpy()
    assert weights.sum() == pytest.approx(1, abs=1e-12)
    np.testing.assert_allclose(
        portfolio.volatility, np.sqrt(weights @ covariance @ weights), rtol=1e-9
    )
    assert_conditions(weights, covariance)


def _generate_risk_model(seed, n_tickers):
    """Generate mixed-sign exposures and specific variances spanning five orders of magnitude."""
    rng = np.random.default_rng(seed)
    model = np.column_stack(
        [
            rng.normal([0.04, 0, 0], 0.03, (n_tickers, 3)),
            10 ** rng.uniform(-6, -1, n_tickers),
        ]
    )
    return rng, model, [(str(index), *row) for index, row in enumerate(model.tolist())]


@pytest.mark.parametrize(
    ("query", "conditions"),
    [
        ("min_variance_weights", _assert_min_variance),
        ("risk_parity_weights", _assert_risk_parity),
    ],
)
def test_weights_are_optimal_on_edge_case_data(spark, awkward_dir, query, conditions):
    fits = run_sql("ticker_factor_betas", awkward_dir).to_pandas().query("n_obs >= 24")
    fits = fits.set_index("ticker")
    factors = run_sql("load_factor_file", awkward_dir).to_pandas()
    window_factors = factors[factors.period.between(date(2020, 7, 1), date(2025, 6, 1))]
    holdings = (
        run_sql("net_weights", awkward_dir).to_pandas().groupby("portfolio_id").ticker
    )

    result = QUERIES[query](spark, awkward_dir).toPandas().groupby("portfolio_id")
    assert {id_: sorted(portfolio.ticker) for id_, portfolio in result} == {
        id_: sorted(tickers)
        for id_, tickers in holdings
        if tickers.isin(fits.index).all()
    }
    for _, portfolio in result:
        betas = fits.loc[portfolio.ticker, list(BETAS)].to_numpy()
        covariance = betas @ np.cov(window_factors[list(FACTORS)].T) @ betas.T
        _assert_optimal(
            portfolio,
            covariance + np.diag(fits.residual_vol[portfolio.ticker] ** 2),
            conditions,
        )


@pytest.mark.parametrize(
    ("objective", "conditions"),
    [(least_variance, _assert_min_variance), (equal_risk, _assert_risk_parity)],
)
def test_solver_handles_ill_conditioned_covariance(frame, objective, conditions):
    rng, model, model_rows = _generate_risk_model(seed=1, n_tickers=400)
    sizes = [1, 2, 400, *rng.integers(2, 40, 1_000).tolist()]
    holdings = [
        (id_, str(t), n)
        for id_, n in enumerate(sizes)
        for t in rng.choice(400, n, replace=False)
    ]
    result = allocation.optimize_weights(
        frame(MIXES_SCHEMA, holdings), frame(MODEL_SCHEMA, model_rows), objective
    ).toPandas()
    assert len(result) == len(holdings)
    for _, portfolio in result.groupby("portfolio_id"):
        submodel = model[portfolio.ticker.astype(int)]
        _assert_optimal(
            portfolio,
            submodel[:, :3] @ submodel[:, :3].T + np.diag(submodel[:, 3]),
            conditions,
        )


def test_solver_converges_with_near_zero_specific_variance(frame):
    rng, model, _ = _generate_risk_model(seed=3, n_tickers=400)
    model[::2, 3] = 1e-9 * (model[::2, :3] ** 2).sum(axis=1)
    model_df = frame(
        MODEL_SCHEMA, [(str(index), *row) for index, row in enumerate(model.tolist())]
    )
    holdings = [
        (id_, str(t), 30)
        for id_ in range(2_000)
        for t in rng.choice(400, 30, replace=False)
    ]
    min_variance, risk_parity = (
        allocation.optimize_weights(frame(MIXES_SCHEMA, holdings), model_df, objective)
        .toPandas()
        .groupby("portfolio_id")
        for objective in (least_variance, equal_risk)
    )
    np.testing.assert_allclose([min_variance.weight.sum(), risk_parity.weight.sum()], 1)
    assert (min_variance.volatility.max() < risk_parity.volatility.min()).all()


@pytest.mark.parametrize("objective", [least_variance, equal_risk])
def test_weights_are_independent_of_block_size(frame, objective):
    _, _, model_rows = _generate_risk_model(seed=2, n_tickers=60)
    # The last portfolio holds one ticker that is missing from the risk model.
    holdings_df = frame(
        MIXES_SCHEMA,
        [(n, str(ticker), n) for n in (3, 9, 60, 61) for ticker in range(n)],
    )
    model_df = frame(MODEL_SCHEMA, model_rows)
    blockwise_result = allocation.optimize_weights(
        holdings_df, model_df, objective, block_size=8
    ).toArrow()
    assert blockwise_result.num_rows == 3 + 9 + 60
    assert_same_table(
        blockwise_result, allocation.optimize_weights(holdings_df, model_df, objective)
    )


@pytest.mark.parametrize("volatility", [1e-7, 1.1e-9])
def test_tiny_specific_variances_still_determine_weights(frame, volatility):
    factor_rows = [
        (date(2025, m, 1), *np.random.default_rng(m).normal(0, 0.04, 3))
        for m in range(1, 7)
    ]
    factors_df = frame(
        "period date, mkt_rf double, smb double, hml double", factor_rows
    )
    fits_df = frame(
        "ticker string, beta_mkt double, beta_smb double, beta_hml double, residual_vol double",
        [("A", 1.1, 0.3, -0.2, volatility), ("B", 1.1, 0.3, -0.2, 10 * volatility)]
        + [("OVERFLOWED", 1e200, 0, 0, float("inf"))],
    )
    model_df = allocation.build_risk_model(
        fits_df, factors_df, [month for month, *_ in factor_rows]
    )
    holdings_df = frame(
        MIXES_SCHEMA, [(1, "A", 2), (1, "B", 2), (2, "A", 2), (2, "OVERFLOWED", 2)]
    )
    assert_rows(
        allocation.optimize_weights(holdings_df, model_df, least_variance).drop(
            "volatility"
        ),
        [
            (1, "A", 100 / 101),
            (1, "B", 1 / 101),
            (2, "A", None),
            (2, "OVERFLOWED", None),
        ],
    )


def test_unconverged_portfolio_gets_null_weights_without_affecting_others(
    frame, monkeypatch
):
    monkeypatch.setattr(mix_objectives, "MAX_STEPS", 2)
    _, _, model_rows = _generate_risk_model(seed=2, n_tickers=60)
    holdings_df = frame(
        MIXES_SCHEMA, [(0, "PLAIN", 1), *((1, ticker, 60) for ticker, *_ in model_rows)]
    )
    model_df = frame(MODEL_SCHEMA, [*model_rows, ("PLAIN", 0.04, 0, 0, 0.01)])
    weights_df = allocation.optimize_weights(holdings_df, model_df, least_variance)
    assert set(weights_df.select("portfolio_id", "weight").collect()) == {
        (0, 1.0),
        (1, None),
    }
