"""Jobs that fit the factor model and incrementally update stored fits for new dates and prices."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge import schemas
from folioforge.jobs.stages import (
    default_run_id,
    get_completed_run_id,
    run_stages,
    run_concurrently,
)
from folioforge.operators import factor_model, factors, mixes, model_stability, prices
from folioforge.operators.prices import HISTORY_YEARS
from folioforge.operators.skew import lookup
from folioforge.operators.validation import ValidationError, raise_if_invalid
from folioforge.sources import files, inputs, outputs
from folioforge.sources.keyed import KeyedTable
from folioforge.sources.lease import exclusive
from folioforge.sources.scratch import materialize, release


@dataclass(frozen=True)
class ModelInputs:
    """Input paths and lookback window for the factor model.

    Weights may be Parquet or CSV, such as the latest holdings. Factors may be the published text
    file or a Parquet table of its lines. Factor columns are resolved by name from the header,
    unless ``factor_columns`` lists them in order.
    """

    weights_path: str
    bars_path: str
    factors_path: str
    as_of: date
    years: int = HISTORY_YEARS
    factor_columns: tuple[str, ...] | None = None


@dataclass(frozen=True)
class FactorModel:
    """Regression fits for all portfolios, from which the three result tables are derived."""

    fits: DataFrame
    weights: DataFrame

    @property
    def coefficients(self) -> DataFrame:
        """Four coefficient rows per portfolio; ``status`` explains any missing estimates."""
        return factor_model.coefficients(
            factor_model.add_unfitted_portfolios(self.fits, self.weights)
        )

    @property
    def fit_statistics(self) -> DataFrame:
        """Goodness-of-fit statistics for each fitted portfolio."""
        return factor_model.fit_statistics(self.fits)

    @property
    def diagnostics(self) -> DataFrame:
        """Residual and regressor diagnostics for each fitted portfolio."""
        return factor_model.diagnostics(self.fits)

    def write(self, output_dir: str) -> DataFrame:
        """Overwrite one Parquet table per result property and read the coefficients back."""
        model = FactorModel(materialize(self.fits), self.weights)
        return run_concurrently(
            self.fits.sparkSession,
            lambda: outputs.write_parquet(
                model.coefficients, f"{output_dir}/coefficients"
            ),
            lambda: outputs.write_parquet(
                model.fit_statistics, f"{output_dir}/fit_statistics"
            ),
            lambda: outputs.write_parquet(
                model.diagnostics, f"{output_dir}/diagnostics"
            ),
        )[0]


@dataclass(frozen=True)
class _FitWindow:
    """Lookback window and fetch watermark of the stored fits.

    The fits cover the ``years`` before ``as_of``, using bars fetched before ``known_before``.
    ``heading_for`` is the target date, which is later than ``as_of`` until an advance completes.
    """

    years: int
    as_of: date
    heading_for: date
    known_before: date | None

    @classmethod
    def read(cls, spark: SparkSession, store_dir: str) -> _FitWindow | None:
        if not (marker := files.read_marker(spark, f"{store_dir}/_fitted_on")):
            return None
        fields = json.loads(marker)
        years = fields.pop("years")
        return cls(
            years,
            **{
                name: value and date.fromisoformat(value)
                for name, value in fields.items()
            },
        )

    def write(self, spark: SparkSession, store_dir: str) -> None:
        files.write_marker(
            spark, f"{store_dir}/_fitted_on", json.dumps(asdict(self), default=str)
        )

    def refusal(
        self, store_dir: str, source: ModelInputs, hint: str
    ) -> ValidationError:
        return ValidationError(
            f"{store_dir} is fitted on the {self.years} years before {self.heading_for}, "
            f"not the {source.years} before {source.as_of}. {hint}"
        )


def fit_factor_model(
    spark: SparkSession, source: ModelInputs, *, strict: bool = False
) -> FactorModel:
    """Fit every portfolio whose weights sum to 1; with ``strict``, raise if any do not."""
    weights = inputs.read_weights(spark, source.weights_path)
    if strict:
        raise_if_invalid(
            "weights", weights, mixes.check_weight_sums(weights).filter("NOT passed")
        )
    return _fit_portfolios(
        weights,
        _get_monthly_closes(_read_window_bars(spark, source)),
        _read_monthly_factors(spark, source),
    )


def store_fits(
    spark: SparkSession,
    source: ModelInputs,
    store_dir: str,
    *,
    fetched_before: date | None = None,
) -> None:
    """Store all coefficients along with the input state that ``refresh_fits`` needs.

    ``fetched_before`` excludes bars fetched on or after that UTC date.
    """
    with exclusive(spark, store_dir):
        _rebuild_store(spark, source, store_dir, fetched_before)


def advance_fits(
    spark: SparkSession,
    source: ModelInputs,
    store_dir: str,
    *,
    fetched_since: date | None = None,
) -> DataFrame:
    """Advance stored fits to a later ``as_of``, or initialize the store, and return coefficients.

    The result matches a full refit on the bars fetched before that UTC date. Closes that fall out
    of the window are deleted from the stored month-end closes without reading any bars. The job
    reads only bars for dates added to the window and bars fetched since the last run. Set
    ``fetched_since`` to override that watermark and pick up late-arriving downloads.

    Only portfolios whose closes, weights or factors changed are refitted. Runs may be skipped,
    repeated or interrupted, but ``as_of`` cannot move backwards.
    """
    with exclusive(spark, store_dir) as lease:
        window = _FitWindow.read(spark, store_dir)
        if window is None:
            _rebuild_store(spark, source, store_dir, source.as_of)
        elif source.years != window.years or source.as_of < window.heading_for:
            raise window.refusal(store_dir, source, "Store the fits anew.")
        else:
            watermark = fetched_since or window.known_before
            bars = prices.filter_fetched_between(
                _read_window_bars(spark, source), None, source.as_of
            )
            replace(window, heading_for=source.as_of).write(spark, store_dir)
            run_id = _derive_run_id(spark, source, watermark, window.as_of)
            unprocessed_bars = prices.filter_unprocessed_bars(
                bars, window.as_of, watermark
            )
            _update_store(
                spark,
                source,
                store_dir,
                unprocessed_bars,
                run_id,
                repeat=True,
                report=False,
            )
            lease.check()
            _FitWindow(source.years, *[source.as_of] * 3).write(spark, store_dir)
    return get_coefficients_table(spark, store_dir).read()


def refresh_fits(
    spark: SparkSession,
    source: ModelInputs,
    store_dir: str,
    *,
    fetched_since: date | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Refit portfolios whose monthly closes or weights changed, or all if the factors changed.

    Bars are merged into the stored closes, so the input can be incremental: either only new bars
    or those selected by ``fetched_since``. Raises ``ValidationError`` if the window differs from
    the stored one. Returns a report of how the refitted portfolios' fits changed.

    An interrupted refresh is completed first, and reusing the ``run_id`` of a completed refresh
    returns its report again.
    """
    with exclusive(spark, store_dir):
        window = _FitWindow.read(spark, store_dir)
        if window is None:
            raise ValidationError(f"{store_dir} holds no fits. Store them first.")
        if source.years != window.years or {window.as_of, window.heading_for} != {
            source.as_of
        }:
            raise window.refusal(
                store_dir, source, "Advance the fits, or store them anew."
            )
        bars = prices.filter_fetched_between(
            _read_window_bars(spark, source), fetched_since, None
        )
        resolved_run_id = run_id or _derive_run_id(spark, source, fetched_since)
        _update_store(
            spark,
            source,
            store_dir,
            bars,
            resolved_run_id,
            repeat=run_id is None,
            report=True,
        )
    return inputs.read_parquet(
        spark, f"{store_dir}/last_refresh/changes", schemas.FIT_CHANGES
    )


def get_coefficients_table(
    spark: SparkSession, store_dir: str, size_hint_path: str | None = None
) -> KeyedTable:
    """Open the table that ``store_fits`` writes and ``refresh_fits``/``advance_fits`` update."""
    path = f"{store_dir}/coefficients"
    return outputs.open_keyed_table(
        spark, path, schemas.COEFFICIENTS, "portfolio_id", size_hint_path
    )


def _rebuild_store(
    spark: SparkSession,
    source: ModelInputs,
    store_dir: str,
    fetched_before: date | None,
) -> None:
    weights = inputs.read_weights(spark, source.weights_path)
    monthly_factors = _read_monthly_factors(spark, source)
    bars = prices.filter_fetched_between(
        _read_window_bars(spark, source), None, fetched_before
    )
    closes_table = outputs.monthly_closes(spark, f"{store_dir}/monthly_closes")
    files.write_marker(spark, f"{store_dir}/_fitted_on", "")
    run_concurrently(
        spark,
        lambda: closes_table.base.overwrite(_get_monthly_closes(bars)),
        lambda: _get_input_digests_table(spark, store_dir).base.overwrite(
            _compute_input_digests(weights, monthly_factors)
        ),
    )
    model = _fit_portfolios(weights, closes_table.read(), monthly_factors)
    get_coefficients_table(spark, store_dir, source.weights_path).base.overwrite(
        model.coefficients
    )
    _FitWindow(source.years, source.as_of, source.as_of, fetched_before).write(
        spark, store_dir
    )


def _update_store(
    spark: SparkSession,
    source: ModelInputs,
    store_dir: str,
    bars: DataFrame,
    run_id: str,
    *,
    repeat: bool,
    report: bool,
) -> None:
    """Update the store to the window of ``source``, merging ``bars`` into its month-end closes.

    All changes are computed and staged before any are applied, so the apply stage is idempotent.
    """
    fits_table = get_coefficients_table(spark, store_dir)
    digests_table = _get_input_digests_table(spark, store_dir)
    closes_table = outputs.monthly_closes(spark, f"{store_dir}/monthly_closes")
    is_expired = (
        f"trade_date < DATE '{prices.get_window_start(source.as_of, source.years)}'"
    )

    def write_staged(df: DataFrame, name: str) -> DataFrame:
        return outputs.write_parquet(df, f"{store_dir}/last_refresh/{name}")

    def read_staged(name: str, schema: str) -> DataFrame:
        return inputs.read_parquet(spark, f"{store_dir}/last_refresh/{name}", schema)

    def refit() -> None:
        weights = inputs.read_weights(spark, source.weights_path)
        monthly_factors, incoming = run_concurrently(
            spark,
            lambda: materialize(_read_monthly_factors(spark, source)),
            lambda: materialize(_get_monthly_closes(bars)),
        )
        stored_closes = closes_table.read()
        matched_closes = closes_table.matching(incoming).filter(f"NOT {is_expired}")
        closes_before = write_staged(
            stored_closes.filter(is_expired).union(matched_closes), "closes_before"
        )
        closes_after = prices.month_ends(
            closes_before.filter(f"NOT {is_expired}").unionByName(incoming)
        )
        closes_after = write_staged(closes_after, "closes_after")
        # A close only affects returns from its own month onward, and fits end at the last factor
        # month, so later closes cannot change a fit.
        last_factor_month = monthly_factors.selectExpr("max(period)").scalar()
        is_relevant = F.lit(True) if report else F.col("period") <= last_factor_month
        revised_portfolios = model_stability.find_revised_portfolios(
            mixes.get_valid_allocations(weights),
            closes_before.filter(is_relevant),
            closes_after.filter(is_relevant),
        )
        stale_portfolios = write_staged(
            _compute_input_digests(weights, monthly_factors)
            .join(
                digests_table.read().withColumnRenamed("basis", "stored"),
                "portfolio_id",
                "full",
            )
            .join(revised_portfolios, "portfolio_id", "left")
            .filter("n_revised > 0 OR NOT basis <=> stored")
            .selectExpr(
                "portfolio_id", "basis", "stored", "coalesce(n_revised, 0) AS n_revised"
            ),
            "portfolios",
        )
        refit_weights = lookup(weights, stale_portfolios, ["portfolio_id"], "left_semi")
        all_closes = stored_closes.filter(f"NOT {is_expired}").unionByName(closes_after)
        refit_closes = all_closes.join(
            refit_weights.select("ticker").distinct(), "ticker", "left_semi"
        )
        model = _fit_portfolios(
            refit_weights, prices.month_ends(refit_closes), monthly_factors
        )
        new_fits = write_staged(model.coefficients, "coefficients")
        if report:
            revision_counts = stale_portfolios.drop("basis", "stored")
            old_fits = fits_table.matching(stale_portfolios)
            write_staged(
                model_stability.compare_fits(revision_counts, old_fits, new_fits),
                "changes",
            )
        release(monthly_factors, incoming)

    def apply_changes() -> None:
        stale_portfolios = read_staged(
            "portfolios", f"{digests_table.base.schema}, stored bigint"
        )
        changed_digests = stale_portfolios.filter("NOT basis <=> stored")
        closes_before, closes_after = (
            read_staged(f"closes_{suffix}", closes_table.base.schema)
            for suffix in ("before", "after")
        )
        new_closes = closes_after.subtract(closes_before)
        run_concurrently(
            spark,
            lambda: fits_table.put(
                stale_portfolios, read_staged("coefficients", schemas.COEFFICIENTS)
            ),
            lambda: digests_table.put(
                changed_digests, changed_digests.filter("basis IS NOT NULL")
            ),
            lambda: closes_table.put(
                closes_before.subtract(closes_after).union(new_closes), new_closes
            ),
        )

    progress_dir = f"{fits_table.base.path}/_progress"
    stages = {"refit": refit, "apply": apply_changes}
    # Finish any partially applied run first: change detection needs consistent fits and closes.
    if (previous_run_id := get_completed_run_id(spark, progress_dir, "refit")) not in (
        "",
        run_id,
    ):
        run_stages(spark, progress_dir, previous_run_id, stages)
    run_stages(spark, progress_dir, run_id, stages, repeat_finished=repeat)


def _get_input_digests_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    schema = "portfolio_id bigint, basis bigint"
    return outputs.open_keyed_table(spark, f"{store_dir}/bases", schema, "portfolio_id")


def _compute_input_digests(weights: DataFrame, monthly_factors: DataFrame) -> DataFrame:
    """Hash each portfolio's weights together with the factors into a ``basis`` column."""
    factors_digest = monthly_factors.selectExpr(
        "coalesce(bit_xor(xxhash64(*)), 0)"
    ).first()[0]
    digest = F.expr(
        f"xxhash64(bit_xor(xxhash64(ticker, weight)), {factors_digest}L) AS basis"
    )
    return mixes.net_weights(weights).groupBy("portfolio_id").agg(digest)


def _derive_run_id(spark: SparkSession, source: ModelInputs, *settings: object) -> str:
    paths = [source.bars_path, source.weights_path, source.factors_path]
    return default_run_id(spark, paths, source, *settings)


def _read_window_bars(spark: SparkSession, source: ModelInputs) -> DataFrame:
    bars = inputs.read_bars(spark, source.bars_path)
    return prices.filter_trailing_window(bars, source.as_of, source.years)


def _get_monthly_closes(bars: DataFrame) -> DataFrame:
    return prices.month_ends(prices.filter_priced_bars(bars))


def _read_monthly_factors(spark: SparkSession, source: ModelInputs) -> DataFrame:
    lines = inputs.read_factor_lines(spark, source.factors_path)
    columns = source.factor_columns or factors.map_header_to_columns(
        factors.parse_header_names(lines)
    )
    return factors.parse_monthly_factors(lines, columns)


def _fit_portfolios(
    weights: DataFrame, monthly_closes: DataFrame, monthly_factors: DataFrame
) -> FactorModel:
    regression_df = factor_model.regression_input(
        weights, monthly_closes, monthly_factors
    )
    return FactorModel(factor_model.fit(regression_df), weights)
