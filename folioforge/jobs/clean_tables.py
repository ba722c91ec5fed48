"""Jobs that publish the clean Parquet tables and load, merge and compact daily prices."""

from __future__ import annotations

import logging
import posixpath
from datetime import date
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge import schemas
from folioforge.jobs.holdings import read_priced_positions
from folioforge.jobs.stages import default_run_id, run_stages, run_concurrently
from folioforge.operators import macro, prices, universe, valuation
from folioforge.operators.validation import ValidationError, raise_if_invalid
from folioforge.session import configured
from folioforge.sources import footers, inputs, outputs
from folioforge.sources.csv_files import write_csv
from folioforge.sources.keyed import KeyedTable
from folioforge.sources.lease import exclusive
from folioforge.sources.scratch import materialize, release

_log = logging.getLogger(__name__)

PRICES_DAILY = "prices_daily"
PRICE_CHANGES = "price_changes"
PRICE_FILES = "price_files"
QUARANTINED_FILES = "quarantined_files.csv"
HOLDINGS = "holdings"
UNIVERSE = "universe"
UNIVERSE_QUARANTINE = "universe_quarantine.csv"
MACRO = "macro"

# Stored closes expand about 10x when sorted, so keep input partitions small to avoid spilling.
_SMALL_PARTITION_CONF = ("spark.sql.files.maxPartitionBytes", "16m")


def write_prices(
    spark: SparkSession,
    bars_path: str,
    output_dir: str,
    *,
    fetched_before: date | None = None,
) -> DataFrame:
    """Overwrite the daily prices table and read it back.

    ``fetched_before`` excludes bars fetched on or after that UTC date.
    """
    bars = inputs.read_bars(spark, bars_path)
    table = outputs.prices_daily(spark, f"{output_dir}/{PRICES_DAILY}")
    partitioned_bars = table.arrange(
        prices.filter_fetched_between(bars, None, fetched_before)
    )
    closes = prices.get_daily_closes(partitioned_bars, [table.base.partition])
    with exclusive(spark, output_dir):
        table.base.overwrite(closes)
    return table.read()


def ingest_price_files(
    spark: SparkSession, landing_dir: str, output_dir: str, *, strict: bool = False
) -> DataFrame:
    """Overwrite the daily prices table from the input files that pass ``footers.audit_files``.

    All files are validated before any prices are written. Rejected files are left in place and
    listed in the quarantine report; with ``strict`` they fail the run. If no file is valid and the
    table already exists, the run fails without overwriting it.

    Returns each file's audit result and ``n_kept``, the number of stored rows that came from it.
    A bar duplicated across files is attributed to the last file in name order.
    """
    schema = schemas.PRICE_BARS
    audit_results = materialize(
        footers.audit_files(spark, landing_dir, schema, read_pages=True)
    )
    rejected = audit_results.filter("status <> 'ok'")
    table = outputs.prices_daily(spark, f"{output_dir}/{PRICES_DAILY}")
    if strict:
        raise_if_invalid("price files", audit_results, rejected)
    if not table.base.is_new() and audit_results.filter("status = 'ok'").isEmpty():
        raise ValidationError(
            f"No file in {landing_dir} is usable, so the stored prices stay."
        )

    priced_bars = footers.read_valid_files(
        spark, landing_dir, schema, audit_results
    ).filter(prices.IS_PRICED)
    n_bars = audit_results.filter("status = 'ok'").agg(F.sum("n_rows")).first()[0] or 0
    partitioned_bars = table.base.arrange(priced_bars, table.keys, n_bars)
    grouped_bars = partitioned_bars.groupBy(table.base.partition, *table.keys)
    latest_bar = F.expr(
        "max(struct(fetched_at, file_name, adj_close AS close, volume)) AS last"
    )
    closes = grouped_bars.agg(latest_bar).select("*", "last.*").drop("last")
    # An extra column's name may differ from a schema column's only by case.
    with configured(spark, "spark.sql.caseSensitive", "true"):
        closes = materialize(closes)
    counts_by_file = closes.groupBy("file_name").agg(F.count("*").alias("n_kept"))
    report = audit_results.join(counts_by_file, "file_name", "left").fillna(
        {"n_kept": 0}
    )
    quarantine = rejected.withColumn("bad_columns", F.to_json("bad_columns"))
    with exclusive(spark, output_dir), configured(spark, *_SMALL_PARTITION_CONF):
        report, *_ = run_concurrently(
            spark,
            lambda: outputs.write_parquet(report, f"{output_dir}/{PRICE_FILES}"),
            lambda: write_csv(quarantine, f"{output_dir}/{QUARANTINED_FILES}"),
            lambda: table.base.overwrite(closes),
        )
    release(audit_results, closes)
    return report


def merge_prices(
    spark: SparkSession,
    bars_path: str,
    output_dir: str,
    *,
    fetched_since: date | None = None,
    fetched_before: date | None = None,
    run_id: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert bars into the daily prices table and return the inserted or updated closes.

    Bars may be split, reordered or replayed across runs, and only changed rows are written. The
    change set is persisted before the merge, so an interrupted run resumed on the same bars still
    returns every change. Reusing the ``run_id`` of a completed run returns its changes again.
    Plain Parquet readers only see the new rows after compaction, via ``compact`` or
    ``compact_table``.
    """
    bars = prices.filter_fetched_between(
        inputs.read_bars(spark, bars_path), fetched_since, fetched_before
    )
    incoming = materialize(prices.get_daily_closes(bars))
    table = outputs.prices_daily(spark, f"{output_dir}/{PRICES_DAILY}")
    changes_path = f"{output_dir}/{PRICE_CHANGES}"

    @cache
    def get_existing_closes() -> DataFrame:
        return materialize(table.matching(incoming))

    stages = {
        "changes": lambda: outputs.write_parquet(
            prices.detect_close_changes(get_existing_closes(), incoming), changes_path
        ),
        "merge": lambda: table.merge(
            incoming, prices.last_downloads, get_existing_closes()
        ),
    }
    resolved_run_id = run_id or default_run_id(
        spark, [bars_path], fetched_since, fetched_before
    )
    with exclusive(spark, output_dir):
        table.base.recover()
        # Keep progress markers inside the table so that overwriting it also resets merge progress.
        progress_dir = f"{table.base.path}/_progress"
        run_stages(
            spark, progress_dir, resolved_run_id, stages, repeat_finished=run_id is None
        )
        if compact:
            table.compact()
    if table.has_changes():
        _log.warning(
            "Other tools see the changes to %s once it is compacted.", table.base.path
        )
    return inputs.read_parquet(spark, changes_path, schemas.PRICE_CHANGES)


def compact_table(spark: SparkSession, path: str) -> None:
    """Compact a table's appended changes into its partitions, replacing their old files.

    Requires only the table itself. An interrupted compaction is completed by the next run.
    """
    with exclusive(spark, posixpath.dirname(path.rstrip("/")) or "."):
        if table := KeyedTable.with_changes_at(spark, path):
            table.compact()


def write_holdings(
    spark: SparkSession,
    positions_path: str,
    bars_path: str,
    output_dir: str,
    as_of: date,
) -> DataFrame:
    """Overwrite the current holdings table and read it back."""
    priced = read_priced_positions(spark, positions_path, bars_path, as_of).drop(
        "name", "sector"
    )
    holdings = valuation.holdings(materialize(priced)).select(
        *schemas.columns(schemas.HOLDINGS)
    )
    return outputs.write_parquet(holdings, f"{output_dir}/{HOLDINGS}")


def write_universe(
    spark: SparkSession, universe_path: str, output_dir: str
) -> DataFrame:
    """Overwrite the universe table and read it back, quarantining rows with an unknown role."""
    raw_universe = inputs.read_universe(spark, universe_path)
    write_csv(
        universe.find_unknown_roles(raw_universe), f"{output_dir}/{UNIVERSE_QUARANTINE}"
    )
    return outputs.write_parquet(
        universe.clean_universe(raw_universe), f"{output_dir}/{UNIVERSE}"
    )


def write_macro(
    spark: SparkSession, macro_path: str, output_dir: str, as_of: date
) -> DataFrame:
    """Overwrite the macro table with the observations known at ``as_of`` and read it back."""
    releases = inputs.read_parquet(spark, macro_path, schemas.MACRO_OBSERVATIONS)
    return outputs.write_parquet(
        macro.get_latest_observations(releases, as_of), f"{output_dir}/{MACRO}"
    )


def publish(
    spark: SparkSession,
    bars_path: str,
    positions_path: str,
    universe_path: str,
    macro_path: str,
    output_dir: str,
    as_of: date,
) -> DataFrame:
    """Overwrite all four tables and return summary statistics for each written table.

    Every table is fully rebuilt from its inputs, so an interrupted run can simply be rerun.
    """

    def summarize_table(
        table_name: str, df: DataFrame, symbol_col: str, date_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            "count(*) AS n_rows",
            f"count(DISTINCT {symbol_col}) AS n_symbols",
            f"min({date_expr}) AS first_date",
            f"max({date_expr}) AS last_date",
        )

    prices_df, holdings_df, universe_df, macro_df = run_concurrently(
        spark,
        lambda: write_prices(spark, bars_path, output_dir),
        lambda: write_holdings(spark, positions_path, bars_path, output_dir, as_of),
        lambda: write_universe(spark, universe_path, output_dir),
        lambda: write_macro(spark, macro_path, output_dir, as_of),
    )
    summaries = [
        summarize_table(PRICES_DAILY, prices_df, "ticker", "trade_date"),
        summarize_table(HOLDINGS, holdings_df, "ticker", "price_date"),
        summarize_table(UNIVERSE, universe_df, "ticker", "date(NULL)"),
        summarize_table(MACRO, macro_df, "series_code", "obs_date"),
    ]
    return reduce(DataFrame.union, summaries)
