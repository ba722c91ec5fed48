"""The Fama-French (1993) three-factor model for portfolios: estimates, fit and diagnostics.

``fit`` returns one row per portfolio; the reports in this module are derived from those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge import schemas
from folioforge.functions.arrow import to_matrix
from folioforge.functions.distributions import (
    f_upper_tail,
    t_critical_value,
    t_two_sided_p,
)
from folioforge.functions.numbers import array_sum_sql
from folioforge.operators import mixes, returns
from folioforge.operators.factors import FACTORS, compute_excess_returns
from folioforge.operators.least_squares import (
    BETAS,
    COEFFICIENTS,
    REGRESSOR_INDICES,
    TERMS,
    covariance_col_name,
    fit_time_series,
    inverse_col_name,
    mean,
)

_DF_RESID = f"(n_obs - {len(TERMS)})"
_MIN_OMNIBUS_OBSERVATIONS = 8


def regression_input(
    weights: DataFrame, monthly_closes: DataFrame, factors: DataFrame
) -> DataFrame:
    """Return each valid allocation's monthly excess returns joined with the factors."""
    monthly_returns = mixes.portfolio_returns(
        mixes.get_valid_allocations(weights), returns.histories(monthly_closes)
    )
    return compute_excess_returns(monthly_returns, "portfolio_return", factors)


def fit(observations: DataFrame) -> DataFrame:
    """Fit the model for every portfolio in the output of ``regression_input``."""
    return fit_time_series(observations, "portfolio_id")


def add_unfitted_portfolios(fits: DataFrame, weights: DataFrame) -> DataFrame:
    """Add portfolios excluded from the regression, with status 'bad_weights' or 'too_few'."""
    weight_checks = mixes.check_weight_sums(weights).select("portfolio_id", "passed")
    return weight_checks.join(fits, "portfolio_id", "left").withColumns(
        {
            "status": F.expr("if(passed, coalesce(status, 'too_few'), 'bad_weights')"),
            "n_obs": F.expr("coalesce(n_obs, 0)"),
        }
    )


def standard_errors_sql() -> list[str]:
    """Return SQL for the classical standard error of each of a fit's ``COEFFICIENTS``."""
    mahalanobis_sq = " + ".join(
        f"{mean(i)} * {inverse_col_name(i, j)} * {mean(j)}"
        for i in REGRESSOR_INDICES
        for j in REGRESSOR_INDICES
    )
    variance_scales = [
        f"(1 + {mahalanobis_sq})",
        *(inverse_col_name(i, i) for i in REGRESSOR_INDICES),
    ]
    return [
        f"sqrt(try_divide(ssr * {scale}, n_obs * {_DF_RESID}))"
        for scale in variance_scales
    ]


def coefficients(fits: DataFrame, terms: Sequence[str] = TERMS) -> DataFrame:
    """Return each term's estimate, classical standard error, t-test and 95% confidence interval."""
    stack_args = ", ".join(
        f"'{term}', {coefficient}, {std_err}"
        for term, coefficient, std_err in zip(
            TERMS, COEFFICIENTS, standard_errors_sql()
        )
        if term in terms
    )
    return (
        fits.selectExpr(
            "portfolio_id",
            "status",
            "n_obs",
            f"stack({len(terms)}, {stack_args}) AS (term, coef, std_err)",
        )
        .select(
            "*",
            F.expr("try_divide(coef, std_err) AS t_stat"),
            t_critical_value(_DF_RESID).alias("critical_t"),
        )
        .select(
            "*",
            t_two_sided_p("t_stat", _DF_RESID).alias("p_value"),
            F.expr("coef - critical_t * std_err AS ci_low"),
            F.expr("coef + critical_t * std_err AS ci_high"),
        )
        .select(*schemas.columns(schemas.COEFFICIENTS))
    )


def fit_statistics(fits: DataFrame) -> DataFrame:
    """Return R-squared, the F-test, log-likelihood, AIC and BIC for each fitted model."""
    return (
        fits.filter("status = 'ok'")
        .selectExpr(
            "portfolio_id",
            "n_obs",
            "r_squared",
            f"{len(FACTORS)}L AS df_model",
            f"{_DF_RESID} AS df_resid",
            f"try_divide((tss - ssr) * {_DF_RESID}, ssr * {len(FACTORS)}) AS f_stat",
            "-n_obs / 2 * (ln(2 * pi() * ssr / n_obs) + 1) AS log_likelihood",
        )
        .select(
            "*",
            F.expr("1 - (1 - r_squared) * (n_obs - 1) / df_resid AS adj_r_squared"),
            f_upper_tail("abs(f_stat)", "df_model", "df_resid").alias("f_p_value"),
            F.expr(f"2 * {len(TERMS)} - 2 * log_likelihood AS aic"),
            F.expr(f"ln(n_obs) * {len(TERMS)} - 2 * log_likelihood AS bic"),
        )
        .select(*schemas.columns(schemas.FIT_STATISTICS))
    )


def diagnostics(fits: DataFrame) -> DataFrame:
    """Return each fit's residual autocorrelation and normality tests, and its condition number."""

    def standardized_moment_sql(power: int) -> str:
        # Residuals of a fit with an intercept have mean zero, so they need no centring.
        moment = array_sum_sql("e", f"pow(x, {power})")
        return f"try_divide({moment} / n_obs, pow(ssr / n_obs, {power} / 2))"

    residual_diffs = "zip_with(slice(e, 2, n_obs - 1), slice(e, 1, n_obs - 1), (x, before) -> x - before)"
    residual_stats = (
        fits.filter("status = 'ok'")
        .selectExpr("*", "months.residual AS e")
        .selectExpr(
            "portfolio_id",
            "double(n_obs) AS n",
            f"try_divide({array_sum_sql(residual_diffs, 'x * x')}, ssr) AS durbin_watson",
            f"{standardized_moment_sql(3)} AS skew",
            f"{standardized_moment_sql(4)} AS kurtosis",
            f"{_second_moments_sql()} AS second_moments",
        )
        .selectExpr(
            "*", "n / 6 * (pow(skew, 2) + pow(kurtosis - 3, 2) / 4) AS jarque_bera"
        )
    )
    return _with_omnibus(residual_stats).select(
        "portfolio_id",
        "durbin_watson",
        "skew",
        "kurtosis",
        "jarque_bera",
        F.expr("exp(-jarque_bera / 2) AS jb_p_value"),
        "omnibus",
        F.expr("exp(-omnibus / 2) AS omnibus_p_value"),
        F.arrow_udf(_compute_condition_numbers, "double")("second_moments").alias(
            "condition_number"
        ),
    )


def attribute_returns(fits: DataFrame) -> DataFrame:
    """Decompose each fitted month's excess return into alpha, factor contributions and residual."""
    return (
        fits.filter("status = 'ok'")
        .selectExpr("portfolio_id", *COEFFICIENTS, "inline(months)")
        .selectExpr(
            "portfolio_id",
            "period",
            "excess_return",
            "alpha",
            *(
                f"{beta} * {factor} AS {beta.removeprefix('beta_')}_part"
                for beta, factor in zip(BETAS, FACTORS)
            ),
            "residual",
        )
    )


def compute_hac_errors(fits: DataFrame, lags: int = 3) -> DataFrame:
    """Compute Newey-West (1987) standard errors, robust to autocorrelation and heteroskedasticity.

    A coefficient's estimation error is a sum of one *influence* term per month, so the sandwich
    estimator's diagonal is a weighted sum of the autocovariances of those terms.
    """
    slope_weights = [
        " + ".join(
            f"{inverse_col_name(i, j)} * (m.{FACTORS[j]} - {mean(j)})"
            for j in REGRESSOR_INDICES
        )
        for i in REGRESSOR_INDICES
    ]
    intercept_weight = "1 - " + " - ".join(
        f"{mean(i)} * ({slope_weights[i]})" for i in REGRESSOR_INDICES
    )
    stack_args = ", ".join(
        f"'{term}', {coefficient}, transform(months, m -> ({weight}) * m.residual / n_obs)"
        for term, coefficient, weight in zip(
            TERMS, COEFFICIENTS, [intercept_weight, *slope_weights]
        )
    )
    lag_terms = "".join(
        f" + {2 * (1 - lag / (lags + 1))!r}d * coalesce(get(influence, t - {lag}), 0)"
        for lag in range(1, lags + 1)
    )
    variance = array_sum_sql(f"transform(influence, (u, t) -> u * (u{lag_terms}))")
    return (
        fits.filter("status = 'ok'")
        .selectExpr(
            "portfolio_id",
            f"stack({len(TERMS)}, {stack_args}) AS (term, coef, influence)",
        )
        .selectExpr(
            "portfolio_id", "term", "coef", f"sqrt(abs({variance})) AS hac_std_err"
        )
    )


def _with_omnibus(residual_stats: DataFrame) -> DataFrame:
    """Add the K-squared statistic, in the notation of D'Agostino, Belanger and D'Agostino (1990)."""
    return (
        residual_stats.withColumn(
            "n", F.expr(f"if(n >= {_MIN_OMNIBUS_OBSERVATIONS}, n, NULL)")
        )
        .selectExpr(
            "*",
            "skew * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS y",
            """sqrt(6 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
                    / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) - 2) - 1 AS w_squared""",
            """(kurtosis - 3 * (n - 1) / (n + 1))
               / sqrt(24 * n * (n - 2) * (n - 3) / (pow(n + 1, 2) * (n + 3) * (n + 5))) AS x""",
            """6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
               * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS root_beta""",
        )
        .selectExpr(
            "*",
            "6 + 8 / root_beta * (2 / root_beta + sqrt(1 + 4 / pow(root_beta, 2))) AS a",
        )
        .selectExpr(
            "*",
            "asinh(y * sqrt((w_squared - 1) / 2)) / sqrt(ln(w_squared) / 2) AS skew_score",
            """(1 - 2 / (9 * a) - cbrt(try_divide(1 - 2 / a, 1 + x * sqrt(2 / (a - 4)))))
               / sqrt(2 / (9 * a)) AS kurtosis_score""",
        )
        .selectExpr("*", "pow(skew_score, 2) + pow(kurtosis_score, 2) AS omnibus")
    )


def _second_moments_sql() -> str:
    """Return SQL for X'X / n in row-major order, where X is an intercept column and the factors."""
    entries = ["1d", *(mean(j) for j in REGRESSOR_INDICES)]
    for i in REGRESSOR_INDICES:
        entries += [
            mean(i),
            *(
                f"{covariance_col_name(i, j)} + {mean(i)} * {mean(j)}"
                for j in REGRESSOR_INDICES
            ),
        ]
    return f"array({', '.join(entries)})"


def _compute_condition_numbers(second_moments: pa.Array) -> pa.Array:
    """Compute each design matrix's condition number from the eigenvalues of X'X / n."""
    eigenvalues = np.linalg.eigvalsh(
        to_matrix(second_moments).reshape(-1, len(TERMS), len(TERMS))
    )
    with np.errstate(divide="ignore"):
        return pa.array(np.sqrt(eigenvalues[:, -1] / np.maximum(eigenvalues[:, 0], 0)))
