"""Queries for cleaned closing prices, returns and price feed quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge import schemas
from folioforge.jobs import clean_tables
from folioforge.operators import price_quality, prices, returns, valuation
from folioforge.plans.tables import AS_OF, Tables
from folioforge.sources.scratch import create_scratch_folder


def clean_prices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and corrected price bars, and write the table of daily closes."""
    bars_path = Tables(spark, data_dir).path("price_bars")
    return clean_tables.write_prices(
        spark, bars_path, create_scratch_folder(spark, "prices")
    )


def merge_price_updates(
    spark: SparkSession, data_dir: str, fetched_since: date = date(2025, 6, 25)
) -> DataFrame:
    """Write prices fetched before ``fetched_since``, upsert the rest, and return the changes."""
    bars_path = Tables(spark, data_dir).path("price_bars")
    output_dir = create_scratch_folder(spark, "prices")
    clean_tables.write_prices(
        spark, bars_path, output_dir, fetched_before=fetched_since
    )
    return clean_tables.merge_prices(
        spark, bars_path, output_dir, fetched_since=fetched_since
    )


def compact_prices_daily(
    spark: SparkSession,
    data_dir: str,
    first_batch: date = date(2025, 6, 25),
    second_batch: date = date(2025, 7, 3),
) -> DataFrame:
    """Merge two incremental batches, compact, and summarise a direct Parquet read by month.

    ``n_merged`` counts the closes in each month that came from those batches.
    """
    bars_path = Tables(spark, data_dir).path("price_bars")
    output_dir = create_scratch_folder(spark, "prices")
    job_args = (spark, bars_path, output_dir)
    table_path = f"{output_dir}/{clean_tables.PRICES_DAILY}"
    clean_tables.write_prices(*job_args, fetched_before=first_batch)
    clean_tables.merge_prices(
        *job_args, fetched_since=first_batch, fetched_before=second_batch
    )
    clean_tables.merge_prices(*job_args, fetched_since=second_batch, compact=True)
    compacted_prices = spark.read.schema(schemas.PRICES_DAILY).parquet(
        table_path, recursiveFileLookup=True
    )
    return compacted_prices.groupBy(F.trunc("trade_date", "month").alias("period")).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT ticker) AS n_tickers"),
        F.expr(
            f"count_if(fetched_at >= TIMESTAMP '{first_batch} 00:00:00Z') AS n_merged"
        ),
        F.expr("sum(close) AS close_sum"),
        F.expr("max(fetched_at) AS last_fetched_at"),
    )


def recent_prices(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the last five trading days of closes for held tickers."""
    data = Tables(spark, data_dir, as_of)
    held_tickers = data.current_tickers.select("ticker").distinct()
    return valuation.get_recent_closes(data.bars, as_of).join(
        held_tickers, "ticker", "left_semi"
    )


def last_valid_close(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each ticker's last known close and its staleness in trading days."""
    return prices.compute_staleness(Tables(spark, data_dir).bars, as_of)


def monthly_closes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return one close per ticker and month over the trailing five years."""
    return Tables(spark, data_dir, as_of).monthly_closes


def asset_returns(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each ticker's simple monthly returns over the trailing five years."""
    return returns.asset_returns(Tables(spark, data_dir, as_of).monthly_closes)


def daily_returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes with their returns and volatility over a rolling quarter."""
    return prices.with_rolling_volatility(
        prices.compute_daily_returns(Tables(spark, data_dir).closes)
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive trading days on which a listed ticker has no price."""
    return price_quality.price_gaps(Tables(spark, data_dir).closes)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each ticker's daily returns, such as bad ticks and unadjusted splits."""
    return price_quality.price_outliers(
        prices.compute_daily_returns(Tables(spark, data_dir).closes)
    )


def price_bar_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose close is non-positive or outside their low-high range."""
    return price_quality.find_bar_violations(Tables(spark, data_dir).bars)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily returns across all tickers for each month."""
    return price_quality.compute_return_quantiles(
        prices.compute_daily_returns(Tables(spark, data_dir).closes)
    )
