"""Per-ticker three-factor models and estimates derived from their loadings."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.functions.arrow import from_matrix, to_matrix, to_ragged
from folioforge.functions.dates import month_range_sql
from folioforge.functions.numbers import MAD_TO_SIGMA, array_median_sql
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.operators.factors import FACTORS, compute_excess_returns
from folioforge.operators.least_squares import (
    BETAS,
    COEFFICIENTS,
    RESPONSE,
    TERMS,
    fit_time_series,
    moment_aggregates,
    prediction_sql,
    solve_ols,
)
from folioforge.operators.returns import one_month_returns

# With less than two years of returns, a ticker's loadings are too noisy for downstream use.
MIN_RELIABLE_MONTHS = 24

# Huber's threshold in standard deviations, which keeps 95% efficiency on normal residuals.
HUBER_THRESHOLD = 1.345
# Fits normally converge in a few iterations. Those that hit this limit are reported as unconverged.
HUBER_MAX_STEPS = 10_000


def fit_tickers(monthly_closes: DataFrame, factors: DataFrame) -> DataFrame:
    """Fit each ticker's one-month returns and keep successful fits, with monthly ``residual_vol``."""
    excess_returns = compute_excess_returns(
        one_month_returns(monthly_closes), "asset_return", factors
    )
    return (
        fit_time_series(excess_returns, "ticker")
        .filter("status = 'ok'")
        .selectExpr("*", f"sqrt(try_divide(ssr, n_obs - {len(TERMS)})) AS residual_vol")
    )


def filter_reliable_fits(fits: DataFrame) -> DataFrame:
    """Keep fits with at least ``MIN_RELIABLE_MONTHS`` observations."""
    return fits.filter(f"n_obs >= {MIN_RELIABLE_MONTHS}")


def factor_premia(fits: DataFrame) -> DataFrame:
    """Estimate factor premia with monthly cross-sectional regressions (Fama and MacBeth 1973)."""
    cross_sections = (
        fits.selectExpr("*", "inline(months)")
        .groupBy("period")
        .agg(*moment_aggregates(BETAS))
    )
    stack_args = ", ".join(
        f"'{term}', {name}" for term, name in zip(TERMS, COEFFICIENTS)
    )
    return (
        solve_ols(cross_sections)
        .filter("status = 'ok'")
        .selectExpr(f"stack({len(TERMS)}, {stack_args}) AS (term, coef)")
        .groupBy("term")
        .agg(
            F.expr("count(*) AS n_months"),
            F.expr("avg(coef) AS premium"),
            F.expr(
                "if(min(coef) < max(coef), stddev_samp(coef), 0) / sqrt(count(*)) AS std_err"
            ),
        )
        .filter("n_months >= 2")
        .selectExpr("*", "try_divide(premium, std_err) AS t_stat")
    )


def estimate_missing_returns(
    fits: DataFrame,
    monthly_closes: DataFrame,
    factors: DataFrame,
    first_period: date,
    min_obs: int = 12,
) -> DataFrame:
    """Impute missing monthly returns from the model, up to each ticker's last close."""
    listing_ranges = monthly_closes.groupBy("ticker").agg(
        F.min("period").alias("first_close"), F.max("period").alias("last_close")
    )
    all_months = month_range_sql(
        f"least(DATE '{first_period}', last_close)", "last_close"
    )
    return (
        fits.filter(f"n_obs >= {min_obs}")
        .join(listing_ranges, "ticker")
        .selectExpr(
            "ticker",
            "first_close",
            *COEFFICIENTS,
            f"explode(array_except({all_months}, months.period)) AS period",
        )
        .filter(f"period >= DATE '{first_period}'")
        .join(F.broadcast(factors), "period")
        .selectExpr(
            "ticker",
            "period",
            f"rf + {prediction_sql()} AS estimated_return",
            "period <= first_close AS before_listing",
        )
    )


def robust_betas(fits: DataFrame) -> DataFrame:
    """Refit each ticker under Huber's (1964) loss, so that bad ticks cannot dominate its loadings.

    ``scale`` is estimated from the median absolute OLS residual and held fixed, which makes the
    loss convex and its minimum independent of the solver. If the gradient converges to zero,
    coefficients are returned with ``status`` 'ok'. Otherwise they are null and ``status`` is
    'overflow' or 'step_limit'. ``n_steps`` is the number of iterations.
    """
    abs_residuals = "sort_array(transform(months, x -> abs(x.residual)))"
    fits_with_scale = (
        with_columns_evaluated_once(fits, {"sizes": abs_residuals})
        .selectExpr(
            "*",
            f"{MAD_TO_SIGMA}d * {array_median_sql('sizes')} AS scale",
            f"array({', '.join(COEFFICIENTS)}) AS start",
        )
        .filter("scale > 1e-9")
    )
    huber_udf = F.arrow_udf(_fit_huber_coefficients, "array<double>")
    return fits_with_scale.withColumn(
        "robust", huber_udf("months", "scale", "start")
    ).selectExpr(
        "ticker",
        "n_obs",
        "scale",
        *(
            f"nanvl(robust[{index}], NULL) AS {name}"
            for index, name in enumerate(COEFFICIENTS)
        ),
        """CASE WHEN NOT isnan(robust[0]) THEN 'ok' WHEN element_at(robust, -2) > 0 THEN 'overflow'
           ELSE 'step_limit' END AS status""",
        "bigint(element_at(robust, -1)) AS n_steps",
    )


def _fit_huber_coefficients(
    months: pa.Array, scales: pa.Array, starts: pa.Array
) -> pa.Array:
    """Minimise the Huber loss for a batch of tickers, zero-padded to equal length.

    Each iteration tries several Hessian weights for the outliers and takes the lowest-loss step.
    Full weight gives iteratively reweighted least squares, which always descends; near-zero weight
    gives Newton's method, which reaches the minimum once the outliers are identified. Responses
    are scaled by each ticker's threshold. Each output row holds a ticker's coefficients, followed
    by an overflow flag and the iteration count.
    """
    values, lengths = to_ragged(months, (*FACTORS, RESPONSE))
    padded = np.zeros((len(lengths), lengths.max(), len(TERMS) + 1))
    padded[np.arange(lengths.max()) < lengths[:, None]] = np.insert(
        values, 0, 1.0, axis=1
    )
    thresholds = HUBER_THRESHOLD * scales.to_numpy()[:, None, None]
    padded[:, :, -1:] /= thresholds
    estimates = to_matrix(starts)[:, :, None] / thresholds
    result = np.full_like(estimates, np.nan)
    overflowed = ~(
        np.isfinite(estimates).all(axis=(1, 2)) & np.isfinite(thresholds.ravel())
    )
    active, n_steps = np.flatnonzero(~overflowed), np.zeros(len(lengths))
    for _ in range(HUBER_MAX_STEPS):
        x, y, coefficients = (
            padded[active, :, :-1],
            padded[active, :, -1:],
            estimates[active],
        )
        residuals = y - x @ coefficients
        neg_gradient = x.mT @ np.clip(residuals, -1, 1)
        tolerance = np.abs(x.mT) @ (1e-12 + 1e-15 * np.abs(x) @ np.abs(coefficients))
        converged = (np.abs(neg_gradient) <= tolerance).all(axis=(1, 2))
        result[active[converged]] = coefficients[converged]
        active, x, residuals, neg_gradient = (
            arr[~converged] for arr in (active, x, residuals, neg_gradient)
        )
        if not len(active):
            break
        weights = 1 / np.maximum(np.abs(residuals), 1)
        steps = np.array(
            [
                np.linalg.solve(
                    x.mT @ (np.where(weights < 1, outlier_scale * weights, 1) * x),
                    neg_gradient,
                )
                for outlier_scale in (1e-9, 0.01, 0.2, 1.0)
            ]
        )
        abs_residuals = np.abs(residuals - x @ steps)
        clipped = np.minimum(abs_residuals, 1)
        losses = (clipped * (abs_residuals - clipped / 2)).sum(axis=(2, 3))
        estimates[active] += steps[losses.argmin(axis=0), np.arange(len(active))]
        n_steps[active] += 1
    overflowed |= ~np.isfinite(estimates).all(axis=(1, 2))
    return from_matrix(
        np.column_stack([(result * thresholds)[:, :, 0], overflowed, n_steps])
    )
