"""Queries for portfolio and ticker factor models, model diagnostics and portfolio optimization."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from folioforge.functions.dates import return_periods
from folioforge.functions.mix_objectives import Objective, equal_risk, least_variance
from folioforge.jobs import end_to_end
from folioforge.jobs import models as jobs
from folioforge.operators import (
    allocation,
    alpha,
    exposure,
    factors,
    mixes,
    model_stability,
    momentum,
    returns,
    sector_models,
    sectors,
    ticker_models,
    valuation,
)
from folioforge.operators import factor_model as model
from folioforge.operators.factors import FILE_COLUMNS
from folioforge.operators.least_squares import COEFFICIENTS
from folioforge.operators.prices import HISTORY_YEARS
from folioforge.plans.tables import AS_OF, Tables
from folioforge.sources.scratch import materialize, create_scratch_folder

_RUN_DATES = (date(2025, 5, 29), date(2025, 5, 30), date(2025, 6, 30), date(2025, 7, 1))


def regression_input(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the regression input: portfolio excess returns joined to factor returns."""
    return Tables(spark, data_dir, as_of).regression_input


def factor_model(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Fit each portfolio's alpha and three betas, with standard errors, tests and intervals."""
    return jobs.fit_factor_model(
        spark, _build_model_inputs(spark, data_dir, as_of)
    ).coefficients


def factor_model_fit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return goodness of fit per portfolio: R-squared, F test, likelihood, AIC and BIC."""
    return jobs.fit_factor_model(
        spark, _build_model_inputs(spark, data_dir, as_of)
    ).fit_statistics


def factor_model_diagnostics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each fit's serial correlation and normality tests, and its condition number."""
    return jobs.fit_factor_model(
        spark, _build_model_inputs(spark, data_dir, as_of)
    ).diagnostics


def sheet_to_factor_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the sync, valuation and fit stages, and report the stage each portfolio reached.

    Stages exchange data through persisted tables.
    """
    data = Tables(spark, data_dir)
    return end_to_end.run_factor_model_pipeline(
        spark,
        sheets_path=data.path("sheet_rows"),
        mappings=data.path("portfolios"),
        bars_path=data.path("price_bars"),
        factors_path=data.path("factor_lines"),
        output_dir=create_scratch_folder(spark, "end-to-end"),
        as_of=as_of,
        factor_columns=FILE_COLUMNS,
    ).drop("reason")


def refresh_factor_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    fetched_since: date = date(2025, 7, 10),
) -> DataFrame:
    """Write fits on data fetched before ``fetched_since``, refresh them, and report the changes."""
    inputs = _build_model_inputs(spark, data_dir, as_of)
    output_dir = create_scratch_folder(spark, "fits")
    jobs.store_fits(spark, inputs, output_dir, fetched_before=fetched_since)
    return jobs.refresh_fits(spark, inputs, output_dir, fetched_since=fetched_since)


def advance_factor_model(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = _RUN_DATES
) -> DataFrame:
    """Roll a stored model's window forward through ``run_dates`` and return the fits after each."""
    output_dir = create_scratch_folder(spark, "fits")

    def advance_window(as_of: date) -> DataFrame:
        stored_fits = jobs.advance_fits(
            spark, _build_model_inputs(spark, data_dir, as_of), output_dir
        )
        fits = model_stability.pivot_coefficients(stored_fits)
        return materialize(fits.selectExpr(f"DATE '{as_of}' AS as_of", "*"))

    return reduce(DataFrame.union, map(advance_window, run_dates))


def sector_factors(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each sector's monthly return and its excess over the mean of all sectors."""
    data = Tables(spark, data_dir, as_of)
    return _build_sector_factors(data, data.monthly_closes)


def multi_factor_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit each portfolio's loadings on all factors in the file plus one factor per sector.

    Supports rank-deficient design matrices.
    """
    data = Tables(spark, data_dir, as_of)
    file_factors = factors.parse_all_factors(data.factor_lines)
    closes = materialize(data.monthly_closes)
    monthly_returns = mixes.portfolio_returns(data.mixes, returns.histories(closes))
    return sector_models.fit_all_factors(
        monthly_returns, file_factors, _build_sector_factors(data, closes)
    )


def factor_attribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Decompose monthly excess returns into alpha, three factor contributions and a residual."""
    return model.attribute_returns(Tables(spark, data_dir, as_of).portfolio_fits)


def factor_model_hac_errors(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the loadings' standard errors, robust to heteroskedasticity and autocorrelation."""
    return model.compute_hac_errors(Tables(spark, data_dir, as_of).portfolio_fits)


def rolling_factor_betas(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit each portfolio's loadings over a rolling 36-month window."""
    return model_stability.fit_rolling_betas(
        Tables(spark, data_dir, as_of).regression_input
    )


def factor_model_holdout(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Train the model on the earlier years and evaluate it out of sample on the last year."""
    observations = Tables(spark, data_dir, as_of).regression_input
    return model_stability.compute_holdout_errors(
        observations, first_test_period=return_periods(as_of, 1)[0]
    )


def alpha_screen(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rank all portfolios by alpha and flag those significant after multiple-testing correction."""
    fits = Tables(spark, data_dir, as_of).portfolio_fits
    return alpha.screen_alphas(model.coefficients(fits, terms=["const"]))


def bootstrap_alpha(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Bootstrap each portfolio's alpha confidence interval without assuming normal residuals."""
    return alpha.bootstrap_alpha_intervals(
        Tables(spark, data_dir, as_of).portfolio_fits
    )


def ticker_factor_betas(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit the three-factor model separately for each ticker."""
    fits = Tables(spark, data_dir, as_of).ticker_fits
    return fits.select("ticker", "n_obs", *COEFFICIENTS, "residual_vol", "r_squared")


def robust_factor_betas(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit ticker loadings that are robust to bad ticks and outlier months."""
    fits = Tables(spark, data_dir, as_of).ticker_fits
    return ticker_models.robust_betas(ticker_models.filter_reliable_fits(fits)).drop(
        "status", "n_steps"
    )


def factor_premia(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Estimate each factor's risk premium from the cross-section of tickers."""
    fits = Tables(spark, data_dir, as_of).ticker_fits
    return ticker_models.factor_premia(ticker_models.filter_reliable_fits(fits))


def momentum_deciles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute forward returns of momentum decile portfolios and regress them on the factors."""
    data = Tables(spark, data_dir, as_of)
    return momentum.fit_decile_models(data.monthly_closes, data.factors)


def fill_missing_returns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Impute monthly returns that are missing because of late listings or price gaps."""
    data = Tables(spark, data_dir, as_of)
    closes = materialize(data.monthly_closes)
    return ticker_models.estimate_missing_returns(
        ticker_models.fit_tickers(closes, data.factors),
        closes,
        data.factors,
        first_period=return_periods(as_of, HISTORY_YEARS)[0],
    )


def factor_exposure_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute holdings-based factor exposure per portfolio and snapshot, to track style drift."""
    data = Tables(spark, data_dir, as_of)
    priced = valuation.price_archive(data.archive, data.bars)
    return exposure.compute_factor_exposure(priced, data.ticker_fits)


def min_variance_weights(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the long-only weights of each portfolio's tickers that minimize model variance."""
    return _optimize_weights(Tables(spark, data_dir, as_of), least_variance)


def risk_parity_weights(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute equal risk contribution weights for each portfolio's tickers under the risk model."""
    return _optimize_weights(Tables(spark, data_dir, as_of), equal_risk)


def solver_report(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Report the solver status and iteration count of each weight optimization and robust fit."""
    data = Tables(spark, data_dir, as_of)
    fits = materialize(ticker_models.filter_reliable_fits(data.ticker_fits))
    weights = materialize(data.mixes)
    risk_model = allocation.build_risk_model(
        fits, data.factors, return_periods(as_of, HISTORY_YEARS)
    )
    portfolio_reports = [
        allocation.get_solver_status(weights, risk_model, objective).selectExpr(
            f"'{solver}' AS solver",
            "portfolio_id",
            "string(NULL) AS ticker",
            "status",
            "n_steps",
        )
        for solver, objective in {
            "min_variance": least_variance,
            "risk_parity": equal_risk,
        }.items()
    ]
    ticker_report = ticker_models.robust_betas(fits).selectExpr(
        "'robust_betas' AS solver",
        "bigint(NULL) AS portfolio_id",
        "ticker",
        "status",
        "n_steps",
    )
    return reduce(DataFrame.union, [*portfolio_reports, ticker_report])


def _build_model_inputs(
    spark: SparkSession, data_dir: str, as_of: date
) -> jobs.ModelInputs:
    paths = map(
        Tables(spark, data_dir).path,
        ("portfolio_weights", "price_bars", "factor_lines"),
    )
    return jobs.ModelInputs(*paths, as_of, factor_columns=FILE_COLUMNS)


def _build_sector_factors(data: Tables, monthly_closes: DataFrame) -> DataFrame:
    monthly_returns = returns.one_month_returns(monthly_closes)
    return sector_models.sector_factors(
        monthly_returns, sectors.known_sectors(data.archive)
    )


def _optimize_weights(data: Tables, objective: Objective) -> DataFrame:
    fits = ticker_models.filter_reliable_fits(data.ticker_fits)
    risk_model = allocation.build_risk_model(
        fits, data.factors, return_periods(data.as_of, HISTORY_YEARS)
    )
    return allocation.optimize_weights(data.mixes, risk_model, objective)
