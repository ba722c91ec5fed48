"""Access to the input tables and the derived DataFrames shared across queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from folioforge import schemas
from folioforge.operators import (
    factor_model,
    factors,
    mixes,
    prices,
    returns,
    snapshots,
    ticker_models,
    universe,
    valuation,
)
from folioforge.sources import files, inputs
from folioforge.sources.scratch import materialize

# Default run date for the built-in queries. The system clock is never used.
AS_OF = date(2025, 6, 30)


@dataclass
class Tables:
    """The input tables at ``<folder>/<name>.parquet`` and derived DataFrames, as of a run date.

    Each DataFrame is built on first access and reused afterwards.
    """

    spark: SparkSession
    folder: str
    as_of: date = AS_OF

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return inputs.read_parquet(self.spark, self.path(table), schema)

    @cached_property
    def portfolios(self) -> DataFrame:
        """Each portfolio's name and column mapping."""
        return self._read("portfolios", schemas.PORTFOLIOS)

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """Raw rows from all spreadsheet pulls."""
        return self._read("sheet_rows", schemas.SHEET_ROWS)

    @cached_property
    def sheet_exports(self) -> DataFrame:
        """Spreadsheet CSV exports, one file per row."""
        return self._read("sheet_exports", schemas.SHEET_EXPORTS)

    @cached_property
    def archive(self) -> DataFrame:
        """All stored position snapshots."""
        return inputs.read_snapshots(self.spark, self.path("position_snapshots"))

    @cached_property
    def weights(self) -> DataFrame:
        """Raw target weights, before validation."""
        return self._read("portfolio_weights", schemas.PORTFOLIO_WEIGHTS)

    @cached_property
    def trading_limits(self) -> DataFrame:
        """Each portfolio's constraints per rebalance; empty if this optional table is missing."""
        if not files.exists(self.spark, self.path("trading_limits")):
            return self.spark.createDataFrame([], schemas.TRADING_LIMITS).limit(0)
        return self._read("trading_limits", schemas.TRADING_LIMITS)

    @cached_property
    def bars(self) -> DataFrame:
        """All downloaded price bars."""
        return self._read("price_bars", schemas.PRICE_BARS)

    @cached_property
    def factor_lines(self) -> DataFrame:
        """Raw lines of the factor file."""
        return inputs.read_factor_lines(self.spark, self.path("factor_lines"))

    @cached_property
    def macro_releases(self) -> DataFrame:
        """All releases of each macroeconomic observation."""
        return self._read("macro_observations", schemas.MACRO_OBSERVATIONS)

    @cached_property
    def universe(self) -> DataFrame:
        """The cleaned universe of tracked tickers."""
        return universe.clean_universe(
            self._read("universe_rows", schemas.UNIVERSE_ROWS)
        )

    @cached_property
    def factors(self) -> DataFrame:
        """Parsed monthly factors."""
        return factors.parse_monthly_factors(self.factor_lines)

    @cached_property
    def closes(self) -> DataFrame:
        """One close per ticker and day."""
        return prices.get_daily_closes(self.bars)

    @cached_property
    def monthly_closes(self) -> DataFrame:
        """One close per ticker and month over the trailing five years."""
        return prices.monthly_closes(self.bars, self.as_of)

    @cached_property
    def histories(self) -> DataFrame:
        """Monthly return histories, one row per ticker."""
        return returns.histories(self.monthly_closes)

    @cached_property
    def current_tickers(self) -> DataFrame:
        """The tickers in each portfolio's latest snapshot."""
        return snapshots.current_tickers(self.archive, self.as_of)

    @cached_property
    def priced_positions(self) -> DataFrame:
        """Each portfolio's latest snapshot with quotes and market values."""
        latest_snapshots = snapshots.get_latest_snapshots(
            self.archive.drop("name"), self.as_of
        )
        return valuation.price_positions(latest_snapshots, self.bars, self.as_of)

    @cached_property
    def holdings(self) -> DataFrame:
        """Positions and their weights, for portfolios that pass the valuation checks."""
        return valuation.holdings(materialize(self.priced_positions))

    @cached_property
    def mixes(self) -> DataFrame:
        """Valid allocations: the net weights of portfolios whose weights sum to 1."""
        return mixes.get_valid_allocations(self.weights)

    @cached_property
    def portfolio_returns(self) -> DataFrame:
        """Monthly returns of the valid allocations."""
        return mixes.portfolio_returns(self.mixes, self.histories)

    @cached_property
    def regression_input(self) -> DataFrame:
        """Each allocation's excess returns joined with the factors."""
        return factor_model.regression_input(
            self.weights, self.monthly_closes, self.factors
        )

    @cached_property
    def portfolio_fits(self) -> DataFrame:
        """Three-factor regression results for each allocation."""
        return factor_model.fit(self.regression_input)

    @cached_property
    def ticker_fits(self) -> DataFrame:
        """Three-factor regression results for each ticker."""
        return ticker_models.fit_tickers(self.monthly_closes, self.factors)
