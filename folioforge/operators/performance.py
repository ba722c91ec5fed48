"""Performance metrics for static allocations: growth, drawdown, benchmarks and risk attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioforge.functions.numbers import null_if_constant
from folioforge.operators.returns import UNPACK_HISTORY
from folioforge.operators.skew import lookup

MONTHS_PER_YEAR = 12


def summary(portfolio_returns: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute growth, annualised volatility and Sharpe ratio, max drawdown and its trough month."""
    cumulative_window = (
        Window.partitionBy("portfolio_id")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    monthly_metrics = (
        portfolio_returns.join(
            F.broadcast(factors.select("period", "rf")), "period", "left"
        )
        .withColumn(
            "wealth", F.product(F.expr("1 + portfolio_return")).over(cumulative_window)
        )
        .withColumn("peak", F.expr("max(greatest(wealth, 1d))").over(cumulative_window))
        .selectExpr(
            "*", "1 - wealth / peak AS drawdown", "portfolio_return - rf AS excess"
        )
    )
    sharpe_sql = (
        f"sqrt({MONTHS_PER_YEAR}) * try_divide(avg(excess), stddev_samp(excess))"
    )
    return monthly_metrics.groupBy("portfolio_id").agg(
        F.expr("count(*) AS n_months"),
        F.expr("max_by(wealth, period) AS growth"),
        F.expr(
            f"sqrt({MONTHS_PER_YEAR}) * stddev_samp(portfolio_return) AS volatility"
        ),
        null_if_constant("excess", sharpe_sql).alias("sharpe"),
        F.expr("max(drawdown) AS max_drawdown"),
        F.expr(
            "if(max(drawdown) > 0, min(struct(-round(drawdown, 9), period)).period, NULL)"
            " AS trough_period"
        ),
    )


def benchmark_comparison(
    portfolio_returns: DataFrame, universe: DataFrame, histories: DataFrame
) -> DataFrame:
    """Compute annualised active return, tracking error, information ratio and beta by benchmark."""
    benchmarks = universe.filter("role = 'BENCHMARK'").select("portfolio_id", "ticker")
    beta_sql = (
        "try_divide(covar_samp(portfolio_return, asset_return), var_samp(asset_return))"
    )
    active_return_sql = "portfolio_return - asset_return"
    return (
        _align_with_portfolio_returns(benchmarks, histories, portfolio_returns)
        .filter("asset_return IS NOT NULL AND add_months(prev_period, 1) = period")
        .groupBy("portfolio_id", F.expr("ticker AS benchmark"))
        .agg(
            F.expr("count(*) AS n_months"),
            F.expr(f"{MONTHS_PER_YEAR} * avg({active_return_sql}) AS active_return"),
            F.expr(
                f"sqrt({MONTHS_PER_YEAR}) * stddev_samp({active_return_sql}) AS tracking_error"
            ),
            null_if_constant("asset_return", beta_sql).alias("beta"),
        )
        .filter("n_months >= 2")
        .selectExpr(
            "* EXCEPT (beta)",
            "if(tracking_error < 1e-12, NULL, active_return / tracking_error) AS information_ratio",
            "beta",
        )
    )


def risk_contributions(
    portfolio_returns: DataFrame,
    allocations: DataFrame,
    histories: DataFrame,
    min_months: int = 12,
) -> DataFrame:
    """Compute each holding's contribution to portfolio mean return and its share of variance."""
    beta_sql = "try_divide(covar_samp(asset_return, portfolio_return), var_samp(portfolio_return))"
    return (
        _align_with_portfolio_returns(allocations, histories, portfolio_returns)
        .groupBy("portfolio_id", "ticker", "weight")
        .agg(
            F.expr("weight * avg(asset_return) AS return_contribution"),
            null_if_constant("portfolio_return", f"weight * {beta_sql}").alias(
                "risk_share"
            ),
            F.expr("count(*) AS n_months"),
        )
        .filter(f"n_months >= {min_months}")
        .drop("n_months")
    )


def _align_with_portfolio_returns(
    portfolio_tickers: DataFrame, histories: DataFrame, portfolio_returns: DataFrame
) -> DataFrame:
    """Join ticker and portfolio returns by month, keeping months with a portfolio return.

    Both series are joined as nested columns, so all months of a portfolio-ticker pair are exploded
    in the same task and can be aggregated locally.
    """
    return_maps = portfolio_returns.groupBy("portfolio_id").agg(
        F.expr(
            "map_from_entries(collect_list(struct(period, portfolio_return))) AS record"
        )
    )
    return (
        lookup(
            lookup(portfolio_tickers, return_maps, ["portfolio_id"]),
            histories,
            ["ticker"],
        )
        .selectExpr(*portfolio_tickers.columns, "record", UNPACK_HISTORY)
        .selectExpr("* EXCEPT (record)", "record[period] AS portfolio_return")
        .filter("portfolio_return IS NOT NULL")
    )
