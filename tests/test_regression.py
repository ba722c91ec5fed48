"""Tests for least squares and derived models against hand-computed values and NumPy."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from folioforge.functions.dates import add_months
from folioforge.operators import alpha, factor_model, ticker_models
from folioforge.operators.factors import FACTORS
from folioforge.operators.least_squares import COEFFICIENTS, TERMS
from folioforge.plans.catalog import QUERIES
from tests.compare import run_sql

SAMPLE_SCHEMA = """portfolio_id bigint, period date, mkt_rf double, smb double, hml double,
    excess_return double"""

ORTHOGONAL_SAMPLE = np.array(
    [
        [0.02, 0.01, 0.01, 0.029],
        [-0.02, 0.01, 0.01, -0.021],
        [0.02, -0.01, 0.01, 0.017],
        [-0.02, -0.01, 0.01, -0.029],
        [0.02, 0.01, -0.01, 0.033],
        [-0.02, 0.01, -0.01, -0.013],
        [0.02, -0.01, -0.01, 0.025],
        [-0.02, -0.01, -0.01, -0.025],
    ]
)


@pytest.fixture
def rows(frame):
    """Return a regression input factory taking one matrix (three factors, response) per portfolio."""
    return lambda *samples: frame(
        SAMPLE_SCHEMA,
        [
            (portfolio_id, add_months(date(2020, 1, 1), month), *values)
            for portfolio_id, sample in enumerate(samples)
            for month, values in reversed(list(enumerate(sample.tolist())))
        ],
    )


def _generate_sample(rng, n_months, noise):
    factors = rng.normal(0.005, 0.04, (n_months, 3)) @ [
        [1, 0.3, -0.2],
        [0, 1, 0.4],
        [0, 0, 1],
    ]
    return np.column_stack([factors, 0.002 + factors @ rng.normal(0.5, 0.5, 3) + noise])


def _build_design_matrix(factors):
    return np.column_stack([np.ones(len(factors)), factors])


def test_orthogonal_design_matches_hand_computed_values(rows):
    fits_df = factor_model.fit(rows(ORTHOGONAL_SAMPLE))
    rows_by_term = {
        row.term: row for row in factor_model.coefficients(fits_df).collect()
    }
    expected = {
        "const": (0.002, 0.0005, 4, 0.0161301),
        "mkt_rf": (1.2, 0.025, 48, 1.12702e-6),
        "smb": (0.5, 0.05, 10, 0.000562004),
        "hml": (-0.3, 0.05, -6, 0.00388254),
    }
    for term, (coef, std_err, t_stat, p_value) in expected.items():
        interval = (coef - 2.776445 * std_err, coef + 2.776445 * std_err)
        assert rows_by_term[term][4:] == pytest.approx(
            (coef, std_err, t_stat, p_value, *interval), rel=1e-5
        )

    fit_stats = (
        factor_model.fit_statistics(fits_df).drop("portfolio_id", "f_p_value").first()
    )
    assert tuple(fit_stats) == pytest.approx(
        (8, 3, 4, 0.998363, 0.997136, 813.333333, 43.910534, -79.821068, -79.503302)
    )
    diagnostics_df = factor_model.diagnostics(fits_df).drop(
        "portfolio_id", "omnibus", "omnibus_p_value"
    )
    assert tuple(diagnostics_df.first()) == pytest.approx(
        (2.5, 0, 1, 1.333333, 0.513417, 100), abs=1e-6
    )


def test_degenerate_portfolios_report_status_without_raising(rows):
    collinear, constant_factor, perfect_fit, zero_response = (
        ORTHOGONAL_SAMPLE.copy() for _ in range(4)
    )
    collinear[:, 2] = collinear[:, 1]
    constant_factor[:, 1] = 0.1
    perfect_fit[:, 3] = perfect_fit[:, :3] @ [1, 2, 3]
    zero_response[:, 3] = 0
    fits_df = factor_model.fit(
        rows(
            ORTHOGONAL_SAMPLE[:4],
            collinear,
            constant_factor,
            perfect_fit,
            zero_response,
        )
    )

    betas = (
        factor_model.coefficients(fits_df)
        .where("term = 'smb'")
        .orderBy("portfolio_id")
        .collect()
    )
    assert [row.status for row in betas] == [
        "too_few",
        "singular",
        "singular",
        "ok",
        "ok",
    ]
    assert all(value is None for row in betas[:3] for value in row[4:])
    assert (betas[3].coef, betas[3].std_err) == pytest.approx((2, 0), abs=1e-14)
    assert len(factor_model.fit_statistics(fits_df).collect()) == 2
    assert len(factor_model.diagnostics(fits_df).collect()) == 2


def test_inference_matches_mllib(rows):
    rng = np.random.default_rng(1)
    sample_df = rows(_generate_sample(rng, 150, rng.normal(0, 0.1, 150)))
    features_df = VectorAssembler(
        inputCols=list(FACTORS), outputCol="features"
    ).transform(sample_df)
    model = LinearRegression(labelCol="excess_return", solver="normal").fit(features_df)
    rows_by_term = {
        row.term: row
        for row in factor_model.coefficients(factor_model.fit(sample_df)).collect()
    }
    actual = [rows_by_term[term] for term in (*FACTORS, "const")]
    assert [row.coef for row in actual] == pytest.approx(
        [*model.coefficients, model.intercept]
    )
    assert [row.std_err for row in actual] == pytest.approx(
        model.summary.coefficientStandardErrors
    )
    assert [row.p_value for row in actual] == pytest.approx(model.summary.pValues)


def _reference_omnibus_statistic(n, skew, kurtosis):
    """Compute the K-squared statistic following D'Agostino, Belanger and D'Agostino (1990)."""
    y = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n**2 + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w = math.sqrt(-1 + math.sqrt(2 * (beta - 1)))
    scaled = y / math.sqrt(2 / (w**2 - 1))
    skew_score = math.log(scaled + math.sqrt(scaled**2 + 1)) / math.sqrt(math.log(w))
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    third_moment = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9))
    third_moment *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / third_moment * (2 / third_moment + math.sqrt(1 + 4 / third_moment**2))
    cube_root = np.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    return skew_score**2 + (1 - 2 / (9 * a) - cube_root) ** 2 / (2 / (9 * a))


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_diagnostics_match_numpy(spark, request, data):
    # Validate the reference formula against the paper's example of 62 cholesterol values.
    assert _reference_omnibus_statistic(62, 1.0235, 4.5774) == pytest.approx(
        14.75, abs=0.01
    )
    data_dir = request.getfixturevalue(data)
    samples = run_sql("regression_input", data_dir).to_pandas().sort_values("period")
    result = QUERIES["factor_model_diagnostics"](spark, data_dir).collect()
    assert len(result) == run_sql("factor_model_fit", data_dir).num_rows
    for row in result:
        sample = samples[samples.portfolio_id == row.portfolio_id]
        x = _build_design_matrix(sample[list(FACTORS)])
        y = sample.excess_return.to_numpy()
        n = len(sample)
        residuals = y - x @ np.linalg.lstsq(x, y)[0]
        durbin_watson = np.sum(np.diff(residuals) ** 2) / np.sum(residuals**2)
        skew, kurtosis = (
            np.mean(((residuals - residuals.mean()) / residuals.std()) ** power)
            for power in (3, 4)
        )
        jarque_bera = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
        omnibus = (
            _reference_omnibus_statistic(n, skew, kurtosis) if n >= 8 else math.nan
        )
        expected = [
            durbin_watson,
            skew,
            kurtosis,
            jarque_bera,
            math.exp(-jarque_bera / 2),
        ]
        expected += [omnibus, math.exp(-omnibus / 2), np.linalg.cond(x)]
        np.testing.assert_allclose(
            np.array(row[1:], float), expected, rtol=1e-9, atol=1e-12
        )


def test_omnibus_statistic_requires_eight_months(rows):
    diagnostics_df = factor_model.diagnostics(
        factor_model.fit(
            rows(ORTHOGONAL_SAMPLE[:5], ORTHOGONAL_SAMPLE[:7], ORTHOGONAL_SAMPLE)
        )
    )
    assert [row.omnibus is None for row in sorted(diagnostics_df.collect())] == [
        True,
        True,
        False,
    ]


def test_bootstrap_intervals_approximate_naive_resampling_and_are_deterministic(rows):
    rng = np.random.default_rng(2)
    noise_series = [
        rng.normal(0, 0.02, 36),
        rng.exponential(0.05, 58),
        0.01 * rng.standard_t(2, 45),
    ]
    samples = [_generate_sample(rng, len(noise), noise) for noise in noise_series]
    # One factor varies in a single month, so about a third of resamples omit it and are singular.
    samples[0][1:, 2] = 0.01
    fits_df = factor_model.fit(rows(*samples, samples[1][:35]))
    result = sorted(alpha.bootstrap_alpha_intervals(fits_df).collect())

    assert [row.n_obs for row in result] == [36, 58, 45]
    for row, sample in zip(result, samples):
        resamples = (rng.choice(sample, len(sample)) for _ in range(10_000))
        refits = (
            np.linalg.lstsq(_build_design_matrix(resample[:, :3]), resample[:, 3])
            for resample in resamples
        )
        expected = np.quantile(
            [coef[0] for coef, _, rank, _ in refits if rank == 4], [0.025, 0.975]
        )
        assert (row.ci_low, row.ci_high) == pytest.approx(
            expected, abs=0.07 * np.ptp(expected)
        )
    assert (
        sorted(alpha.bootstrap_alpha_intervals(fits_df.repartition(3)).collect())
        == result
    )


def _assert_huber_minimum(row, x, y):
    """Assert that the Huber loss gradient is zero, which implies a minimum as the loss is convex."""
    residuals = y - x @ np.linalg.lstsq(x, y)[0]
    assert row.scale == pytest.approx(1.4826 * np.median(np.abs(residuals)))
    threshold = 1.345 * row.scale
    gradient = x.T @ np.clip(
        y - x @ [row[name] for name in COEFFICIENTS], -threshold, threshold
    )
    assert gradient / threshold == pytest.approx(np.zeros(len(TERMS)), abs=1e-9)


def test_robust_betas_minimise_huber_loss_under_heavy_tailed_noise(rows):
    rng = np.random.default_rng(3)
    samples = [
        _generate_sample(rng, n, 0.01 * rng.standard_cauchy(n) ** 3)
        for n in rng.integers(24, 61, 300)
    ]
    fits_df = factor_model.fit(rows(*samples, _generate_sample(rng, 30, 0.0)))
    result = ticker_models.robust_betas(
        fits_df.withColumnRenamed("portfolio_id", "ticker")
    ).collect()
    assert len(result) == len(samples)
    for row in result:
        _assert_huber_minimum(
            row,
            _build_design_matrix(samples[row.ticker][:, :3]),
            samples[row.ticker][:, 3],
        )


def test_robust_betas_on_edge_case_data(spark, awkward_dir):
    factors = run_sql("load_factor_file", awkward_dir).to_pandas()
    samples = (
        run_sql("one_month_returns", awkward_dir)
        .to_pandas()
        .merge(factors)
        .groupby("ticker")
    )
    result = QUERIES["robust_factor_betas"](spark, awkward_dir).collect()
    assert {row.ticker for row in result} == {
        ticker for ticker, group in samples if len(group) >= 24
    }
    for row in result:
        sample = samples.get_group(row.ticker)
        _assert_huber_minimum(
            row,
            _build_design_matrix(sample[list(FACTORS)]),
            sample.asset_return - sample.rf,
        )


def test_unconverged_robust_fit_returns_null_coefficients(
    spark, awkward_dir, monkeypatch
):
    converged_fits = {
        row[0]: row
        for row in QUERIES["robust_factor_betas"](spark, awkward_dir).collect()
    }
    monkeypatch.setattr(ticker_models, "HUBER_MAX_STEPS", 1)
    one_step_fits = QUERIES["robust_factor_betas"](spark, awkward_dir).collect()
    assert any(row.alpha is None for row in one_step_fits) and len(
        one_step_fits
    ) == len(converged_fits)
    assert all(
        row.alpha is None or row == converged_fits[row.ticker] for row in one_step_fits
    )
