"""Holdings reports: top holdings, portfolio summary, and exposure by sector, ticker and factor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioforge import schemas
from folioforge.functions.numbers import total
from folioforge.functions.text import normalize_label
from folioforge.operators.least_squares import BETAS
from folioforge.operators.prices import get_latest_closes
from folioforge.operators.skew import lookup
from folioforge.operators.valuation import VALUATION_KEYS, compute_portfolio_totals
from folioforge.sources.scratch import materialize


def top_holdings(holdings: DataFrame, count: int = 10) -> DataFrame:
    """Return each portfolio's top ``count`` holdings by weight, with nulls last.

    Spark keeps only each partition's top rows before the shuffle, however large a portfolio is.
    """
    weight_window = Window.partitionBy("portfolio_id").orderBy(
        F.desc_nulls_last("weight"), "ticker", "row_no"
    )
    return (
        holdings.withColumn("place", F.row_number().over(weight_window))
        .filter(f"place <= {count}")
        .selectExpr(
            "portfolio_id",
            "bigint(place) AS rank",
            "ticker",
            "shares",
            "price",
            "value",
            "weight",
        )
    )


def add_holding_details(holdings: DataFrame) -> DataFrame:
    """Return holdings of archived positions with their raw name and sector, or null if empty."""
    return holdings.selectExpr(
        *schemas.columns(schemas.HOLDINGS),
        "nullif(name, '') AS name",
        "nullif(sector, '') AS sector",
    )


def portfolio_summary(priced_positions: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Return one row per accepted valuation with its name, size, value and maximum weight."""
    return (
        compute_portfolio_totals(priced_positions, F.expr("max(value) AS max_value"))
        .filter("rule IS NULL")
        .withColumn("max_weight", F.try_divide("max_value", "total_value"))
        .join(
            portfolios.select("portfolio_id", "portfolio_name"), "portfolio_id", "left"
        )
        .select(*schemas.columns(schemas.PORTFOLIO_SUMMARY))
    )


def sector_exposure(holdings: DataFrame) -> DataFrame:
    """Aggregate value and weight by portfolio and sector, adding each sector's pooled weight."""
    sector = F.coalesce(
        F.nullif(normalize_label("sector"), F.lit("")), F.lit("UNKNOWN")
    )
    sector_totals = materialize(
        holdings.withColumn("sector", sector)
        .groupBy("portfolio_id", "sector")
        .agg(
            F.count("*").alias("n_positions"),
            total("value").alias("value"),
            total("weight").alias("weight"),
        )
    )
    combined_value = sector_totals.selectExpr("sum(value)").scalar()
    pooled_weights = (
        sector_totals.groupBy("sector")
        .agg(F.sum("value").alias("value"))
        .select("sector", F.try_divide("value", combined_value).alias("pooled_weight"))
    )
    return lookup(sector_totals, pooled_weights, ["sector"]).select(
        *sector_totals.columns, "pooled_weight"
    )


def ticker_exposure(
    holdings: DataFrame, bars: DataFrame, as_of: date, volume_days: int = 20
) -> DataFrame:
    """Return each ticker's net exposure, largest holder, and net shares in days of average volume."""
    portfolio_positions = holdings.groupBy("ticker", "portfolio_id").agg(
        total("shares").alias("shares"), total("value").alias("value")
    )
    largest_holder_sql = "min(struct(-round(shares, 6), portfolio_id)).portfolio_id"
    totals = materialize(
        portfolio_positions.groupBy("ticker").agg(
            F.expr("count(*) AS n_portfolios"),
            F.expr("sum(shares) AS total_shares"),
            F.expr("sum(value) AS total_value"),
            F.expr(f"{largest_holder_sql} AS top_portfolio_id"),
        )
    )
    closes = get_latest_closes(bars, totals.select("ticker"), as_of, volume_days)
    volumes = closes.groupBy("ticker").agg(F.expr("avg(volume) AS mean_volume"))
    return totals.join(volumes, "ticker", "left").selectExpr(
        *totals.columns, "try_divide(total_shares, mean_volume) AS days_of_volume"
    )


def compute_factor_exposure(
    priced_positions: DataFrame, ticker_betas: DataFrame
) -> DataFrame:
    """Return each accepted valuation's value-weighted betas and the weight covered by betas."""
    betas = ticker_betas.selectExpr("ticker", "1d AS covered_weight", *BETAS)
    exposure_cols = ["covered_weight", *BETAS]
    positions = lookup(priced_positions, betas, ["ticker"], "left")
    totals = compute_portfolio_totals(
        materialize(
            positions.select(
                *VALUATION_KEYS, "price_date", "price", "value", *exposure_cols
            )
        ),
        *(F.expr(f"sum(value * {name}) AS {name}") for name in exposure_cols),
    )
    weighted_exprs = (
        f"coalesce(try_divide({name}, total_value), 0d) AS {name}"
        for name in exposure_cols
    )
    return totals.filter("rule IS NULL").selectExpr(*VALUATION_KEYS, *weighted_exprs)
