"""Measure factor model stability over time, out of sample, and after price revisions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.functions.numbers import array_sum_sql
from folioforge.operators import least_squares
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.operators.least_squares import COEFFICIENTS, solve_ols
from folioforge.operators.skew import lookup


def fit_rolling_betas(
    df: DataFrame, window_months: int = 36, min_obs: int = 24
) -> DataFrame:
    """Fit the factor model over the ``window_months`` calendar months ending with each period."""
    in_window = (
        f"x.period <= period AND x.period > add_months(period, -{window_months})"
    )
    window_ends = least_squares.pack_series(df, "portfolio_id").selectExpr(
        "*", "explode(months.period) AS period"
    )
    windows = with_columns_evaluated_once(
        window_ends, {"months": f"filter(months, x -> {in_window})"}
    )
    windows = windows.filter(f"size(months) >= {min_obs}")
    windows = least_squares.with_series_moments(windows, "months")
    fits = solve_ols(windows).filter("status = 'ok'")
    return fits.select("portfolio_id", "period", "n_obs", *COEFFICIENTS)


def compute_holdout_errors(
    df: DataFrame, first_test_period: date, min_train: int = 24
) -> DataFrame:
    """Fit on the months before ``first_test_period`` and compute the train and test RMSE.

    ``baseline_rmse`` is the test error of always predicting the training mean.
    """
    splits = {
        "train": f"filter(months, x -> x.period < DATE '{first_test_period}')",
        "test": f"filter(months, x -> x.period >= DATE '{first_test_period}')",
    }
    series = with_columns_evaluated_once(
        least_squares.pack_series(df, "portfolio_id"), splits
    )
    fitted = least_squares.prediction_sql("x.")
    training_mean = least_squares.mean(least_squares.Y)

    def rmse_sql(split_col: str, prediction: str) -> str:
        squared_error_sum = array_sum_sql(
            split_col, f"pow(x.excess_return - {prediction}, 2)"
        )
        return f"sqrt({squared_error_sum} / size({split_col}))"

    return (
        solve_ols(least_squares.with_series_moments(series, "train"))
        .filter(f"n_obs >= {min_train} AND status = 'ok' AND size(test) > 0")
        .selectExpr(
            "portfolio_id",
            "n_obs AS n_train",
            "bigint(size(test)) AS n_test",
            f"{rmse_sql('train', fitted)} AS train_rmse",
            f"{rmse_sql('test', fitted)} AS test_rmse",
            f"{rmse_sql('test', training_mean)} AS baseline_rmse",
        )
    )


def find_revised_portfolios(
    allocations: DataFrame, old_closes: DataFrame, new_closes: DataFrame
) -> DataFrame:
    """Find portfolios holding tickers whose monthly closes changed, counted as ``n_revised``."""
    join_keys = ["ticker", "period"]
    revised_tickers = (
        old_closes.selectExpr(*join_keys, "close AS old_close")
        .join(
            new_closes.selectExpr(*join_keys, "close AS new_close"), join_keys, "full"
        )
        .filter("NOT old_close <=> new_close")
        .select("ticker")
        .distinct()
    )
    revised_holdings = lookup(allocations, revised_tickers, ["ticker"], "left_semi")
    return revised_holdings.groupBy("portfolio_id").agg(F.count("*").alias("n_revised"))


def compare_fits(
    revised_portfolios: DataFrame, old_coefs: DataFrame, new_coefs: DataFrame
) -> DataFrame:
    """Add old and new sample size, alpha and market beta to ``find_revised_portfolios`` output."""

    def summarize_fit(coefficients: DataFrame, version: str) -> DataFrame:
        return coefficients.groupBy("portfolio_id").agg(
            F.expr(f"max(n_obs) AS {version}_n_obs"),
            F.expr(f"max(coef) FILTER (WHERE term = 'const') AS {version}_alpha"),
            F.expr(f"max(coef) FILTER (WHERE term = 'mkt_rf') AS {version}_beta_mkt"),
        )

    return (
        revised_portfolios.join(summarize_fit(old_coefs, "old"), "portfolio_id", "left")
        .join(summarize_fit(new_coefs, "new"), "portfolio_id", "left")
        .select(
            *revised_portfolios.columns,
            *(
                f"{version}_{name}"
                for name in ("n_obs", "alpha", "beta_mkt")
                for version in ("old", "new")
            ),
        )
    )


def pivot_coefficients(coefficients: DataFrame) -> DataFrame:
    """Pivot each portfolio's four coefficient rows into one, including alpha's standard error."""
    alpha, *betas = (
        F.expr(f"max(coef) FILTER (WHERE term = '{term}') AS {name}")
        for term, name in zip(least_squares.TERMS, least_squares.COEFFICIENTS)
    )
    alpha_std_err = F.expr(
        "max(std_err) FILTER (WHERE term = 'const') AS alpha_std_err"
    )
    return coefficients.groupBy("portfolio_id", "status", "n_obs").agg(
        alpha, alpha_std_err, *betas
    )
