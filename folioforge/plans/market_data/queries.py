"""Queries for the factor file, macro series, the ticker universe and publishing clean tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from folioforge.jobs import clean_tables
from folioforge.operators import factors, macro, universe
from folioforge.plans.tables import AS_OF, Tables
from folioforge.sources.scratch import create_scratch_folder


def load_factor_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw factor file into a monthly table of factor returns and the risk-free rate."""
    return Tables(spark, data_dir).factors


def load_factors_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly returns for all factors in the file header, regardless of count or order."""
    return factors.parse_all_factors(Tables(spark, data_dir).factor_lines)


def factor_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse status of every line in the factor file, to surface dropped months."""
    return factors.audit_lines(Tables(spark, data_dir).factor_lines)


def factor_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five months of factors, to verify the date range."""
    return factors.get_first_and_last_months(Tables(spark, data_dir).factors)


def clean_macro_series(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Deduplicate releases and revisions to one value per observation, and write the table."""
    macro_path = Tables(spark, data_dir).path("macro_observations")
    return clean_tables.write_macro(
        spark, macro_path, create_scratch_folder(spark, "macro"), as_of
    )


def macro_known_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest point-in-time value at each month end, without look-ahead bias."""
    data = Tables(spark, data_dir)
    return macro.get_point_in_time_observations(data.macro_releases, data.factors)


def macro_factor_correlations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Correlate each series' monthly changes with the three factors."""
    data = Tables(spark, data_dir)
    return macro.compute_factor_correlations(
        macro.get_latest_observations(data.macro_releases, as_of), data.factors
    )


def clean_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the tracked tickers and their roles, and write the universe table."""
    universe_path = Tables(spark, data_dir).path("universe_rows")
    return clean_tables.write_universe(
        spark, universe_path, create_scratch_folder(spark, "universe")
    )


def universe_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find mismatches between each portfolio's actual holdings and those listed in its universe."""
    data = Tables(spark, data_dir, as_of)
    return universe.reconcile_holdings(data.current_tickers, data.universe)


def watchlist_performance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each watchlist ticker's latest price, trailing returns and rank in its watchlist."""
    data = Tables(spark, data_dir)
    trailing_returns = universe.compute_trailing_returns(data.bars, as_of)
    return universe.watchlist_performance(data.universe, trailing_returns)


def publish_clean_tables(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write the clean prices, holdings, universe and macro tables, and return a summary of each."""
    data = Tables(spark, data_dir)
    return clean_tables.publish(
        spark,
        bars_path=data.path("price_bars"),
        positions_path=data.path("position_snapshots"),
        universe_path=data.path("universe_rows"),
        macro_path=data.path("macro_observations"),
        output_dir=create_scratch_folder(spark, "clean"),
        as_of=as_of,
    )
