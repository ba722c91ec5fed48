"""Queries for portfolio similarity, ticker correlation, style clustering and sector prediction."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from folioforge.functions.dates import return_periods
from folioforge.operators import (
    comovement,
    overlap,
    returns,
    sectors,
    styles,
    ticker_models,
)
from folioforge.operators.prices import HISTORY_YEARS
from folioforge.plans.tables import AS_OF, Tables

MIN_OVERLAP = 0.8
MIN_JACCARD = Fraction(7, 10)
MIN_CORRELATION = 0.95


def portfolio_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of portfolios whose weights overlap by at least 80%."""
    return overlap.find_overlapping_pairs(
        Tables(spark, data_dir).mixes, MIN_OVERLAP
    ).drop("n_either")


def portfolio_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster portfolios that are directly or transitively linked by high weight overlap."""
    return overlap.cluster_by_overlap(Tables(spark, data_dir).mixes, MIN_OVERLAP)


def approx_similar_portfolios(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find pairs of portfolios whose current ticker sets have high Jaccard similarity."""
    return overlap.find_jaccard_pairs(
        Tables(spark, data_dir, as_of).current_tickers, MIN_JACCARD
    )


def approx_correlated_tickers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find pairs of tickers whose returns are too highly correlated to offer diversification."""
    return comovement.find_correlated_pairs(
        _build_return_vectors(Tables(spark, data_dir, as_of)), MIN_CORRELATION
    )


def statistical_factors(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the top three principal components of returns across all tickers."""
    vectors = _build_return_vectors(Tables(spark, data_dir, as_of))
    return comovement.compute_principal_components(
        vectors, return_periods(as_of, HISTORY_YEARS)
    )


def style_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster tickers into five investment styles by their market, size and value loadings."""
    fits = Tables(spark, data_dir, as_of).ticker_fits
    return styles.style_clusters(ticker_models.filter_reliable_fits(fits))


def predict_missing_sectors(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict each ticker's sector from returns, to impute missing labels and flag suspect ones."""
    data = Tables(spark, data_dir, as_of)
    monthly_returns = returns.one_month_returns(data.monthly_closes)
    return sectors.predict_sectors(monthly_returns, sectors.known_sectors(data.archive))


def _build_return_vectors(data: Tables) -> DataFrame:
    monthly_returns = returns.one_month_returns(data.monthly_closes)
    return returns.build_unit_vectors(
        monthly_returns, return_periods(data.as_of, HISTORY_YEARS)
    )
