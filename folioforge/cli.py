"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from folioforge.jobs import (
    clean_tables,
    dashboard,
    end_to_end,
    holdings,
    models,
    position_files,
    positions,
)
from folioforge.operators.exposure import top_holdings
from folioforge.operators.factors import FILE_COLUMNS
from folioforge.operators.prices import HISTORY_YEARS
from folioforge.operators.sheets import FIELDS, REQUIRED_FIELDS, ColumnMapping
from folioforge.operators.validation import ValidationError
from folioforge.plans import catalog
from folioforge.session import build_session
from folioforge.sources.files import OutOfReach
from folioforge.sources.inputs import BAR_COLUMNS, require_columns
from folioforge.sources.lease import LeaseError
from folioforge.sources.outputs import write_parquet
from folioforge.sources.scratch import CHECKPOINT_SETTING
from folioforge.streaming import feed_monitor
from folioforge.streaming import positions as position_stream
from folioforge.streaming import prices as price_streams
from folioforge.streaming.runner import Feed

Command = Callable[[SparkSession, Namespace], DataFrame]

_PREVIEW_ROWS = 20

# Required columns of each Parquet input, keyed by CLI option.
_REQUIRED_COLUMNS = {
    "sheets": ("portfolio_id", "pulled_at", "row_no", "cells"),
    "exports": ("portfolio_id", "exported_on", "csv_text"),
    "mappings": ("portfolio_id", "ticker_header", "shares_header"),
    "portfolios": ("portfolio_id",),
    "positions": ("portfolio_id", "snapshot_date", "row_no", "ticker", "shares"),
    "snapshots": ("portfolio_id", "snapshot_date", "row_no", "ticker", "shares"),
    "weights": ("portfolio_id", "ticker", "weight"),
    "bars": BAR_COLUMNS,
    "factors": ("line_no", "line_text"),
    "universe": ("portfolio_id", "ticker", "ticker_role"),
    "macro": ("series_code", "obs_date", "released_on", "obs_value"),
}


def _path_option(help_text: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": help_text}


def _date_option(help_text: str, default: date | None = None) -> dict:
    return {
        "type": date.fromisoformat,
        "default": default,
        "metavar": "YYYY-MM-DD",
        "help": help_text,
    }


def _mappings(text: str) -> str | ColumnMapping:
    """Parse an inline ``ticker=TICKER;shares=SHARES;...`` mapping; treat other values as paths."""
    if not text.startswith("ticker="):
        return text
    settings = dict(setting.partition("=")[::2] for setting in text.split(";"))
    include_as_of = settings.pop("include_as_of", "true").lower() != "false"
    if not set(REQUIRED_FIELDS) <= settings.keys() <= set(FIELDS):
        raise ArgumentTypeError("map ticker and shares, and optionally name and sector")
    headers = {f"{field}_header": header for field, header in settings.items()}
    return ColumnMapping(**headers, include_as_of=include_as_of)


_OPTIONS = {
    "sheets": _path_option("Parquet table of sheet rows"),
    "exports": _path_option(
        "CSV file, folder of <portfolio_id>.csv, or Parquet table of file texts"
    ),
    "mappings": {
        "required": True,
        "type": _mappings,
        "help": "Parquet table of portfolios, or 'ticker=H;shares=H[;name=H][;sector=H]"
        "[;include_as_of=false]' with the header H of each field",
    },
    "portfolios": _path_option("Parquet table of portfolios"),
    "positions": _path_option("positions CSV, or Parquet table of snapshots"),
    "snapshots": _path_option("Parquet table of snapshots"),
    "weights": _path_option("holdings CSV, or Parquet table of weights"),
    "bars": _path_option("Parquet table of price bars"),
    "deliveries": _path_option("folder of delivered Parquet files of price bars"),
    "factors": _path_option("factor text file, or Parquet table of its lines"),
    "universe": _path_option("CSV or Parquet list of tracked tickers"),
    "macro": _path_option("Parquet table of economic releases"),
    "data": _path_option("folder with the input tables as <name>.parquet"),
    "table": _path_option("a table that a merge, a refresh or a stream maintains"),
    "output": _path_option("folder to write to"),
    "name": {
        "required": True,
        "choices": catalog.QUERIES,
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "as-of": _date_option("the run date; by default today in UTC"),
    "first-day": _date_option("first snapshot date to value", date.min),
    "last-day": _date_option("last snapshot date to value", date.max),
    "fetched-since": _date_option("ignore bars downloaded before this UTC day"),
    "window-end": _date_option("keep only the five years before this day"),
    "years": {
        "type": int,
        "default": HISTORY_YEARS,
        "help": "years of history to fit on",
    },
    "factor-columns": {
        "nargs": "+",
        "metavar": "NAME",
        "help": f"the values on a line of the factor file, such as {' '.join(FILE_COLUMNS)}; "
        "by default its header names them",
    },
    "portfolio": {"type": int, "metavar": "ID", "help": "the one portfolio to export"},
    "run-id": {
        "help": "repeat it to resume a run; by default, one that stopped is resumed"
    },
    "strict": {
        "action": "store_true",
        "help": "fail on any invalid portfolio, before writing",
    },
    "compact": {
        "action": "store_true",
        "help": "leave plain Parquet that any tool reads rightly",
    },
    "interval": {
        "help": "keep polling at this interval, such as '1 minute', instead of stopping"
    },
}

_MODEL_OPTIONS = (
    "weights",
    "bars",
    "factors",
    "output",
    "as-of",
    "years",
    "factor-columns",
)

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def decorator(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return decorator


@_register_command("sheets", "mappings", "output", "strict")
def sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sync positions from sheet pulls."""
    paths = positions.PositionFolders.under(args.output)
    return positions.sync_positions(
        spark, args.sheets, args.mappings, paths, strict=args.strict
    )


@_register_command("exports", "mappings", "output", "as-of", "strict")
def sync_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sync positions from CSV exports of the sheets."""
    paths = positions.PositionFolders.under(args.output)
    return positions.sync_positions_from_csv(
        spark,
        args.exports,
        args.mappings,
        paths,
        exported_on=args.as_of,
        strict=args.strict,
    )


@_register_command("sheets", "mappings", "output", "portfolio", "strict")
def publish_positions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sync sheet pulls into each portfolio's dated and latest CSV files under <output>/<id>."""
    position_files.publish_positions(
        spark,
        args.sheets,
        args.mappings,
        args.output,
        args.portfolio,
        strict=args.strict,
    )
    return position_files.read_positions(spark, args.output, args.portfolio)


@_register_command("snapshots", "output")
def import_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import archived positions into the snapshot history."""
    paths = positions.PositionFolders.under(args.output)
    positions.import_archive(spark, args.snapshots, paths.snapshots)
    return positions.read_history(spark, paths.snapshots)


@_register_command("positions", "bars", "output", "as-of", "strict")
def value(spark: SparkSession, args: Namespace) -> DataFrame:
    """Value the latest positions and show the largest holdings."""
    holdings_df = holdings.build_holdings(
        spark, args.positions, args.bars, args.output, args.as_of, strict=args.strict
    )
    return top_holdings(holdings_df).orderBy("portfolio_id", "rank")


@_register_command("snapshots", "bars", "output", "first-day", "last-day")
def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Value each historical snapshot as of its snapshot date."""
    return holdings.backfill_holdings(
        spark, args.snapshots, args.bars, args.output, args.first_day, args.last_day
    )


@_register_command("positions", "bars", "portfolios", "output", "as-of")
def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the two dashboard CSVs."""
    holdings.export_positions(spark, args.positions, args.bars, args.output, args.as_of)
    return holdings.export_summary(
        spark, args.positions, args.bars, args.portfolios, args.output, args.as_of
    )


@_register_command("positions", "bars", "portfolios", "output", "as-of", "strict")
def publish_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the two dashboard CSVs as single files and reconcile them."""
    input_paths = (args.positions, args.bars, args.portfolios)
    dashboard.publish_dashboard(
        spark, *input_paths, args.output, args.as_of, strict=args.strict
    )
    return dashboard.reconcile_exports(spark, args.output)


@_register_command("positions", "bars", "output", "as-of", "portfolio")
def export_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each portfolio's holdings as the one file <output>/<id>/holdings_latest.csv."""
    return holdings.export_holdings_files(
        spark, args.positions, args.bars, args.output, args.as_of, args.portfolio
    )


@_register_command(*_MODEL_OPTIONS, "strict")
def fit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit the three-factor model and write its coefficients, fit statistics and diagnostics."""
    model = models.fit_factor_model(
        spark, _build_model_inputs(args), strict=args.strict
    )
    return model.write(args.output)


@_register_command(*_MODEL_OPTIONS)
def store_fits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit the three-factor model into a store that refresh-fits can update."""
    models.store_fits(spark, _build_model_inputs(args), args.output)
    return models.get_coefficients_table(spark, args.output).read()


@_register_command(*_MODEL_OPTIONS, "fetched-since", "run-id")
def refresh_fits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refit the stored portfolios whose prices, weights or factors have changed."""
    model_inputs = _build_model_inputs(args)
    return models.refresh_fits(
        spark,
        model_inputs,
        args.output,
        fetched_since=args.fetched_since,
        run_id=args.run_id,
    )


@_register_command(*_MODEL_OPTIONS, "fetched-since")
def advance_fits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll the stored fits' window forward to the run date, reading only the new bars."""
    model_inputs = _build_model_inputs(args)
    return models.advance_fits(
        spark, model_inputs, args.output, fetched_since=args.fetched_since
    )


@_register_command("sheets", "mappings", "bars", "factors", "output", "as-of", "run-id")
def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sync, value and fit in one resumable run."""
    inputs = (args.sheets, args.mappings, args.bars, args.factors)
    return end_to_end.run_factor_model_pipeline(
        spark, *inputs, args.output, args.as_of, run_id=args.run_id
    )


@_register_command("bars", "positions", "universe", "macro", "output", "as-of")
def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the clean prices, holdings, universe and macro tables."""
    return clean_tables.publish(
        spark,
        args.bars,
        args.positions,
        args.universe,
        args.macro,
        args.output,
        args.as_of,
    )


@_register_command("deliveries", "output", "strict")
def ingest_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild daily prices from delivered files, quarantining any with schema drift or corruption."""
    return clean_tables.ingest_price_files(
        spark, args.deliveries, args.output, strict=args.strict
    )


@_register_command("bars", "output", "fetched-since", "run-id", "compact")
def merge_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert downloaded bars into the daily prices and list the changes."""
    options = {
        "fetched_since": args.fetched_since,
        "run_id": args.run_id,
        "compact": args.compact,
    }
    return clean_tables.merge_prices(spark, args.bars, args.output, **options)


@_register_command("sheets", "portfolios", "output", "interval")
def stream_positions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the latest positions as sheet rows arrive."""
    source = Feed(args.sheets, args.interval)
    position_stream.start_positions(
        spark, source, args.portfolios, args.output
    ).awaitTermination()
    return position_stream.read_positions(spark, args.output)


@_register_command("bars", "output", "interval")
def stream_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the daily prices as bars arrive."""
    price_streams.start_daily_prices(
        spark, _build_bars_feed(args), args.output
    ).awaitTermination()
    return price_streams.read_daily_prices(spark, args.output)


@_register_command("bars", "output", "window-end", "interval")
def stream_returns(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the monthly closes and returns as bars arrive."""
    stream = price_streams.start_monthly_closes(
        spark, _build_bars_feed(args), args.output, args.window_end
    )
    stream.awaitTermination()
    return price_streams.read_monthly_returns(spark, args.output)


@_register_command("bars", "snapshots", "output", "as-of", "interval")
def stream_values(spark: SparkSession, args: Namespace) -> DataFrame:
    """Mark the current portfolios to market as bars arrive."""
    price_streams.start_portfolio_values(
        spark, _build_bars_feed(args), args.snapshots, args.output, args.as_of
    ).awaitTermination()
    return price_streams.read_portfolio_values(spark, args.output)


@_register_command("bars", "output", "interval")
def stream_freshness(spark: SparkSession, args: Namespace) -> DataFrame:
    """Track price feed freshness with counts per download day."""
    feed_monitor.start_freshness(
        spark, _build_bars_feed(args), args.output
    ).awaitTermination()
    return feed_monitor.read_freshness(spark, args.output)


@_register_command("bars", "output", "interval")
def stream_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Raise and retract alerts for closing prices revised by later downloads."""
    feed_monitor.start_revision_alerts(
        spark, _build_bars_feed(args), args.output
    ).awaitTermination()
    return feed_monitor.read_revision_alerts(spark, args.output)


@_register_command("table")
def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a table's appended changes into its partitions so that other tools can read them."""
    clean_tables.compact_table(spark, args.table)
    return spark.read.parquet(args.table)


@_register_command("name", "data", "output", "as-of")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a catalog query and write the result to the Parquet table <output>/<name>."""
    result_df = catalog.run(args.name, spark, args.data, args.as_of)
    return write_parquet(result_df, f"{args.output}/{args.name}")


def _build_model_inputs(args: Namespace) -> models.ModelInputs:
    factor_columns = tuple(args.factor_columns) if args.factor_columns else None
    input_paths = (args.weights, args.bars, args.factors)
    return models.ModelInputs(*input_paths, args.as_of, args.years, factor_columns)


def _build_bars_feed(args: Namespace) -> Feed:
    return Feed(args.bars, args.interval)


def _validate_inputs(spark: SparkSession, args: Namespace) -> None:
    """Fail fast on missing columns, before a job overwrites valid output using null inputs."""
    for option, required_columns in _REQUIRED_COLUMNS.items():
        path = getattr(args, option, None)
        if isinstance(path, str):
            require_columns(spark, path, required_columns)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and show the first rows of its result."""
    parser = ArgumentParser(
        prog="folioforge", description="Portfolio data jobs for Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.add_argument(
            "--scratch",
            metavar="PATH",
            help=f"shared folder for intermediate results; by default {CHECKPOINT_SETTING}",
        )
        # Resolve the current date only here, so that every step of a run uses the same date.
        subparser.set_defaults(run=command, as_of=datetime.now(timezone.utc).date())
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("folioforge").setLevel(logging.INFO)
    spark = build_session(
        settings={CHECKPOINT_SETTING: args.scratch} if args.scratch else None
    )
    try:
        _validate_inputs(spark, args)
        args.run(spark, args).show(_PREVIEW_ROWS)
    except (ValidationError, FileNotFoundError, LeaseError, OutOfReach) as error:
        parser.exit(1, f"{error}\n")
