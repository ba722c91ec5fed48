"""Grouped ordinary least squares (OLS) with an intercept and three regressors.

MLlib fits one model per call and ``regr_slope`` takes one regressor. Here each group is aggregated
to its *moments*, the means and covariances of its variables, and the 3x3 normal equations are
solved as column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioforge.functions.numbers import array_sum_sql
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.operators.factors import FACTORS
from folioforge.operators.skew import spread

RESPONSE = "excess_return"
BETAS = ("beta_mkt", "beta_smb", "beta_hml")
COEFFICIENTS = ("alpha", *BETAS)
TERMS = ("const", *FACTORS)

MIN_OBSERVATIONS = len(TERMS) + 1
# Regressors count as collinear when the determinant of their correlation matrix is below this.
MIN_DETERMINANT = 1e-10

# Moment columns index the three regressors first and the response last.
REGRESSOR_INDICES = range(3)
Y = 3
_COVARIANCE_PAIRS = list(combinations_with_replacement([*REGRESSOR_INDICES, Y], 2))


def mean(i: int) -> str:
    """Return the column name for the mean of variable ``i``."""
    return f"mean_{i}"


def covariance_col_name(i: int, j: int) -> str:
    """Return the column name for the population covariance of variables ``i`` and ``j``."""
    return f"cov_{min(i, j)}{max(i, j)}"


def inverse_col_name(i: int, j: int) -> str:
    """Return the column name for entry (i, j) of the regressors' inverse covariance matrix."""
    return f"inverse_{min(i, j)}{max(i, j)}"


def moment_aggregates(regressors: Sequence[str] = FACTORS) -> list[Column]:
    """Return moment aggregates for groups of any size. Partial aggregates merge losslessly."""
    variables = [*regressors, RESPONSE]
    aggregates = {
        "n_obs": "count(*)",
        "all_vary": " AND ".join(f"min({name}) < max({name})" for name in regressors),
        **{mean(i): f"avg({name})" for i, name in enumerate(variables)},
        **{
            covariance_col_name(i, j): f"covar_pop({variables[i]}, {variables[j]})"
            for i, j in _COVARIANCE_PAIRS
        },
    }
    return [F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]


def pack_series(df: DataFrame, key: str) -> DataFrame:
    """Collect each ``key``'s rows into a sorted ``months`` array. Periods must be unique per key."""
    months_sql = (
        f"sort_array(collect_list(struct(period, {RESPONSE}, {', '.join(FACTORS)})))"
    )
    return spread(df, key).groupBy(key).agg(F.expr(f"{months_sql} AS months"))


def with_series_moments(series: DataFrame, months_col: str) -> DataFrame:
    """Add the same columns as ``moment_aggregates``, computed from the ``months_col`` array."""
    variables = [*FACTORS, RESPONSE]

    def average_sql(term: str) -> str:
        return f"try_divide({array_sum_sql(months_col, term)}, size({months_col}))"

    def deviation_sql(i: int) -> str:
        return f"(x.{variables[i]} - {mean(i)})"

    first_pass = {
        "n_obs": f"bigint(size({months_col}))",
        "all_vary": " AND ".join(
            _is_non_constant_sql(f"{months_col}.{name}") for name in FACTORS
        ),
        **{mean(i): average_sql(f"x.{name}") for i, name in enumerate(variables)},
    }
    second_pass = {
        covariance_col_name(i, j): average_sql(
            f"{deviation_sql(i)} * {deviation_sql(j)}"
        )
        for i, j in _COVARIANCE_PAIRS
    }
    return with_columns_evaluated_once(
        with_columns_evaluated_once(series, first_pass), second_pass
    )


def solve_ols(moments: DataFrame) -> DataFrame:
    """Solve the normal equations for each row of moments, adding ``status`` and ``COEFFICIENTS``.

    The status is 'too_few', 'singular' or 'ok'; the coefficients are null unless it is 'ok'.
    """

    def cofactor_sql(i: int, j: int) -> str:
        a, b, c, d = (
            covariance_col_name((i + m) % 3, (j + n) % 3)
            for m in (1, 2)
            for n in (1, 2)
        )
        return f"({a} * {d} - {b} * {c})"

    determinant = " + ".join(
        f"{covariance_col_name(0, j)} * {cofactor_sql(0, j)}" for j in REGRESSOR_INDICES
    )
    variance_product = " * ".join(covariance_col_name(i, i) for i in REGRESSOR_INDICES)
    status = f"""CASE WHEN n_obs < {MIN_OBSERVATIONS} THEN 'too_few'
        WHEN all_vary AND nanvl(try_divide({determinant}, {variance_product}), 0) >= {MIN_DETERMINANT}
        THEN 'ok' ELSE 'singular' END"""
    inverse_entries = (
        f"try_divide({cofactor_sql(i, j)}, if(status = 'ok', determinant, NULL)) AS {inverse_col_name(i, j)}"
        for i, j in combinations_with_replacement(REGRESSOR_INDICES, 2)
    )
    slopes = {
        beta: " + ".join(
            f"{inverse_col_name(i, j)} * {covariance_col_name(j, Y)}"
            for j in REGRESSOR_INDICES
        )
        for i, beta in enumerate(BETAS)
    }
    explained_mean = " + ".join(f"{beta} * {mean(i)}" for i, beta in enumerate(BETAS))

    with_status = moments.selectExpr(
        "*", f"{determinant} AS determinant", f"{status} AS status"
    )
    with_slopes = with_columns_evaluated_once(
        with_status.selectExpr("*", *inverse_entries), slopes
    )
    return with_slopes.selectExpr("*", f"{mean(Y)} - ({explained_mean}) AS alpha")


def prediction_sql(prefix: str = "") -> str:
    """Return SQL for the fitted excess return. A ``prefix`` of "x." reads factors from ``x``."""
    factor_terms = " + ".join(
        f"{beta} * {prefix}{factor}" for beta, factor in zip(BETAS, FACTORS)
    )
    return f"(alpha + {factor_terms})"


def fit_time_series(df: DataFrame, key: str) -> DataFrame:
    """Regress ``excess_return`` on the factors for each ``key``, given one row per key and period.

    Returns the columns of ``solve_ols`` plus ``ssr``, ``tss``, ``r_squared`` and a ``months`` array
    with each month's ``residual``. The sum of squared residuals is computed directly, because
    deriving it from the moments loses precision in a near-perfect fit.
    """
    fits = solve_ols(with_series_moments(pack_series(df, key), "months"))
    fields = ", ".join(f"x.{name}" for name in ("period", RESPONSE, *FACTORS))
    residual = f"x.{RESPONSE} - {prediction_sql('x.')} AS residual"
    fits = with_columns_evaluated_once(
        fits, {"months": f"transform(months, x -> struct({fields}, {residual}))"}
    )
    sums_of_squares = {
        "ssr": array_sum_sql("months", "x.residual * x.residual"),
        "tss": f"if({_is_non_constant_sql(f'months.{RESPONSE}')}, n_obs * {covariance_col_name(Y, Y)}, NULL)",
    }
    return with_columns_evaluated_once(fits, sums_of_squares).selectExpr(
        "*", "1 - try_divide(ssr, tss) AS r_squared"
    )


def _is_non_constant_sql(array: str) -> str:
    return f"array_min({array}) < array_max({array})"
