"""Sector factors, multi-factor regression and Brinson attribution against pooled portfolios."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.operators import any_rank, calendar, prices, snapshots
from folioforge.operators.skew import lookup, spread
from folioforge.operators.snapshots import SNAPSHOT_KEYS
from folioforge.sources.scratch import materialize

_PORTFOLIO_MONTH_KEYS = ["portfolio_id", "period"]


def sector_factors(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute each sector's mean one-month return and its excess over the month's sector mean."""
    sector_returns = (
        lookup(returns, sectors, ["ticker"])
        .groupBy("period", F.col("known_sector").alias("sector"))
        .agg(
            F.expr("count(*) AS n_tickers"),
            F.expr("avg(asset_return) AS sector_return"),
        )
    )
    window_sql = "OVER (PARTITION BY period)"
    # Centre twice to remove rounding error in the mean, which would inflate the numerical rank.
    return sector_returns.selectExpr(
        "*", f"sector_return - avg(sector_return) {window_sql} AS lead"
    ).selectExpr(
        *sector_returns.columns, f"lead - avg(lead) {window_sql} AS sector_factor"
    )


def fit_all_factors(
    returns: DataFrame, file_factors: DataFrame, sector_factors: DataFrame
) -> DataFrame:
    """Regress portfolio excess returns on an intercept, the file's factors and the sector factors.

    The factors come from ``parse_all_factors`` and ``sector_factors``. Returns one row per
    portfolio and term. Sector factors sum to zero, and short histories have fewer months than
    terms, so ``rank`` is below the number of terms and ``coef`` is the minimum-norm solution.
    """
    returns = materialize(returns)
    in_sample_factors = file_factors.join(
        returns.select("period").distinct(), "period", "left_semi"
    )
    risk_free_rates = in_sample_factors.filter("factor = 'RF'").selectExpr(
        "period", "value AS rf"
    )
    file_terms = in_sample_factors.selectExpr(
        "period",
        "if(factor = 'RF', 'const', concat('file:', factor)) AS term",
        "if(factor = 'RF', 1, value) AS value",
    )
    sector_terms = sector_factors.selectExpr(
        "period", "concat('sector:', sector)", "sector_factor"
    )
    values_by_period = F.expr(
        "map_from_entries(collect_list(struct(period, value))) AS by_period"
    )
    terms = materialize(
        file_terms.union(sector_terms).groupBy("term").agg(values_by_period)
    )
    design_matrix = materialize(
        terms.withColumn(
            "months",
            risk_free_rates.selectExpr("collect_list(struct(period, rf))").scalar(),
        )
        .selectExpr("term", "by_period", "inline(months)")
        .selectExpr("period", "rf", "term", "coalesce(by_period[period], 0) AS value")
        .groupBy("period", "rf")
        .agg(
            F.expr("sort_array(collect_list(struct(term, value))).value AS regressors")
        )
    )
    # Repartition by portfolio before the join to avoid shuffling the regressor arrays.
    observations = lookup(
        spread(returns, "portfolio_id"), design_matrix, ["period"]
    ).selectExpr("portfolio_id", "regressors", "portfolio_return - rf AS response")
    estimates = any_rank.fit_groups(observations, "portfolio_id").selectExpr(
        "portfolio_id",
        "n_obs",
        "rank",
        "posexplode(arrays_zip(coefs, std_errs)) AS (place, fit)",
    )
    term_names = terms.selectExpr(
        "posexplode(sort_array(collect_list(term))) AS (place, term)"
    )
    return lookup(estimates, term_names, ["place"]).selectExpr(
        "portfolio_id",
        "term",
        "n_obs",
        "rank",
        "fit.coefs AS coef",
        "fit.std_errs AS std_err",
    )


def compute_brinson_attribution(
    archive: DataFrame, bars: DataFrame, sectors: DataFrame, as_of: date
) -> DataFrame:
    """Attribute each portfolio's monthly active return to sectors (Brinson and Fachler 1985).

    The benchmark is all portfolios pooled. Long, priced positions on one month's last trading day
    are held until the next month's. ``allocation`` is the effect of a sector's active weight, and
    ``selection`` the effect of security selection within it. Every portfolio has a row for each
    sector in that month's benchmark.
    """
    positions = lookup(
        _compute_monthly_position_values(archive, bars, as_of),
        sectors,
        ["ticker"],
        "left",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("start_value", "end_value")]
    portfolio_sectors = materialize(
        positions.groupBy(
            *_PORTFOLIO_MONTH_KEYS,
            F.expr("coalesce(known_sector, 'UNKNOWN') AS sector"),
        ).agg(*sum_exprs)
    )
    benchmark_sectors = materialize(
        portfolio_sectors.groupBy("period", "sector").agg(*sum_exprs)
    )
    benchmark_totals = (
        benchmark_sectors.groupBy("period")
        .agg(*sum_exprs)
        .toDF("period", "pool_start", "pool_end")
    )
    benchmark = lookup(benchmark_sectors, benchmark_totals, ["period"]).selectExpr(
        "period",
        "sector",
        "try_divide(start_value, pool_start) AS pooled_weight",
        "try_divide(end_value, start_value) - 1 AS pooled_return",
        "try_divide(pool_end, pool_start) - 1 AS overall_return",
    )
    portfolio_totals = portfolio_sectors.groupBy(*_PORTFOLIO_MONTH_KEYS).agg(
        F.sum("start_value").alias("total_value")
    )
    return (
        lookup(
            lookup(portfolio_totals, benchmark, ["period"]),
            portfolio_sectors,
            [*_PORTFOLIO_MONTH_KEYS, "sector"],
            "left",
        )
        .selectExpr(
            "*",
            "if(start_value IS NULL, 0, try_divide(start_value, total_value)) AS weight",
            "try_divide(end_value, start_value) - 1 AS sector_return",
        )
        .selectExpr(
            *_PORTFOLIO_MONTH_KEYS,
            "sector",
            "weight",
            "sector_return",
            "pooled_weight",
            "pooled_return",
            "(weight - pooled_weight) * (pooled_return - overall_return) AS allocation",
            "if(start_value IS NULL, 0, weight * (sector_return - pooled_return)) AS selection",
        )
    )


def _compute_monthly_position_values(
    archive: DataFrame, bars: DataFrame, as_of: date
) -> DataFrame:
    """Compute the ``start_value`` and ``end_value`` of each month's opening positions.

    The latest close as of a month's last trading day is always a month-end close, so daily closes
    do not need to be shuffled.
    """
    closes = prices.month_ends(
        prices.filter_priced_bars(prices.filter_through_date(bars, as_of))
    )
    closes = materialize(closes.drop("fetched_at"))
    month_end_dates = closes.groupBy("period").agg(
        F.max("trade_date").alias("trade_date")
    )
    intervals_sql = "transform(days, (day, i) -> struct(day AS start_day, get(days, i + 1) AS end_day))"
    first_snapshot_date, _ = snapshots.get_date_range(archive)
    month_intervals = calendar.collect_trading_days(month_end_dates).selectExpr(
        f"filter({intervals_sql}, x -> x.start_day >= DATE '{first_snapshot_date}' AND x.end_day IS NOT NULL)"
    )

    def explode_effective_months(
        df: DataFrame, key_col: str, date_col: str
    ) -> DataFrame:
        """Explode each record into the months that start while it is the latest for its key."""
        is_effective = (
            f"x.start_day >= {date_col} AND coalesce(x.start_day < until, true)"
        )
        return (
            df.selectExpr(
                "*",
                f"lead({date_col}) OVER (PARTITION BY {key_col} ORDER BY {date_col}) AS until",
            )
            .withColumn("months", month_intervals.scalar())
            .selectExpr(
                *df.columns, "until", f"inline(filter(months, x -> {is_effective}))"
            )
            .withColumn("period", F.trunc("end_day", "month"))
        )

    next_close_sql = (
        "lead(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS next_close"
    )
    quotes = (
        explode_effective_months(
            closes.drop("period").selectExpr("*", next_close_sql),
            "ticker",
            "trade_date",
        )
        .filter("close > 0")
        .selectExpr(
            "ticker",
            "period",
            "close",
            "if(until <= end_day, next_close, close) AS later",
        )
    )
    effective_snapshots = explode_effective_months(
        archive.select(*SNAPSHOT_KEYS).distinct(), *SNAPSHOT_KEYS
    )
    long_positions = snapshots.compute_net_positions(archive).filter("shares > 0")
    positions = lookup(
        long_positions,
        effective_snapshots.select(*SNAPSHOT_KEYS, "period"),
        SNAPSHOT_KEYS,
    )
    return lookup(positions, quotes, ["ticker", "period"]).selectExpr(
        *_PORTFOLIO_MONTH_KEYS,
        "ticker",
        "shares * close AS start_value",
        "shares * later AS end_value",
    )
