"""Sync positions from spreadsheets into a snapshot history and a latest-positions file."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge import schemas
from folioforge.functions.dates import utc_date
from folioforge.jobs.stages import run_concurrently
from folioforge.operators import sheets, snapshots
from folioforge.operators.sheets import ColumnMapping
from folioforge.operators.skew import lookup
from folioforge.operators.validation import raise_if_invalid
from folioforge.sources import files, inputs, outputs
from folioforge.sources.csv_files import read_csv, replace_portfolio, write_csv
from folioforge.sources.lease import Lease, exclusive
from folioforge.sources.scratch import materialize

_IN_SYNC_MARKER = "in step with the history"


@dataclass(frozen=True)
class PositionFolders:
    """Output paths for the history, latest positions, rejected pulls and rejection report."""

    snapshots: str
    latest: str
    rejected: str
    report: str

    @classmethod
    def under(cls, folder: str) -> PositionFolders:
        """Return the default output paths under ``folder``."""
        return cls(
            f"{folder}/position_snapshots",
            f"{folder}/positions_latest.csv",
            f"{folder}/rejected_pulls.csv",
            f"{folder}/rejection_report.csv",
        )


def sync_positions(
    spark: SparkSession,
    sheets_path: str,
    mappings: str | ColumnMapping,
    output: PositionFolders,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate sheet pulls, store the accepted ones, and return the latest stored positions.

    ``mappings`` is either the path of a per-portfolio column mapping table or a single mapping for
    all portfolios. A portfolio with no new accepted pull keeps its existing positions. With
    ``strict``, any rejected pull raises an error identifying the invalid header, ticker or row,
    and nothing is written. Concurrent syncs to the same history are serialized.
    """
    sheet_rows = inputs.read_parquet(spark, sheets_path, schemas.SHEET_ROWS)
    rows = materialize(
        sheets.clean_rows(sheet_rows, load_mapping_table(mappings, sheet_rows))
    )
    return _write_sync_outputs(rows, sheets.compute_pull_status(rows), output, strict)


def sync_positions_from_csv(
    spark: SparkSession,
    exports_path: str,
    mappings: str | ColumnMapping,
    output: PositionFolders,
    *,
    exported_on: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Sync positions from CSV exports like ``sync_positions``, parsing each by its own header.

    ``exports_path`` is a Parquet table of dated file contents, a single CSV file, or a folder of
    ``<portfolio_id>.csv`` files. CSV files are all assigned the date ``exported_on``.
    """
    if files.has_format(spark, exports_path, "parquet"):
        exports = inputs.read_parquet(spark, exports_path, schemas.SHEET_EXPORTS)
        sheet_rows, unreadable = sheets.parse_exports(exports)
        mapping_table = load_mapping_table(mappings, exports)
    elif exported_on is None:
        raise ValueError("CSV files carry no date, so exported_on is required.")
    else:
        sheet_rows, unreadable = inputs.read_sheet_files(
            spark, exports_path, exported_on
        )
        sheet_rows = materialize(sheet_rows)
        mapping_table = load_mapping_table(mappings, sheet_rows)
    rows = materialize(sheets.clean_rows(sheet_rows, mapping_table))
    return _write_sync_outputs(
        rows, sheets.compute_pull_status(rows).unionByName(unreadable), output, strict
    )


def import_archive(spark: SparkSession, archive_path: str, snapshots_dir: str) -> None:
    """Backfill the history from archived position files without overwriting synced days."""
    archive = snapshots.to_history_schema(inputs.read_snapshots(spark, archive_path))
    with exclusive(spark, snapshots_dir) as lease:
        _merge_snapshots(archive, archive, snapshots_dir, lease)


def upsert_snapshots(
    spark: SparkSession,
    sheets_path: str,
    mappings: str | ColumnMapping,
    snapshots_dir: str,
) -> DataFrame:
    """Upsert snapshots from accepted pulls by portfolio and date, and return the full history."""
    sheet_rows = inputs.read_parquet(spark, sheets_path, schemas.SHEET_ROWS)
    rows = materialize(
        sheets.clean_rows(sheet_rows, load_mapping_table(mappings, sheet_rows))
    )
    status = materialize(sheets.compute_pull_status(rows))
    with exclusive(spark, snapshots_dir) as lease:
        _merge_accepted(rows, status, snapshots_dir, lease)
    return read_history(spark, snapshots_dir)


def read_history(spark: SparkSession, snapshots_dir: str) -> DataFrame:
    """Read all stored snapshots."""
    return outputs.open_snapshot_history(spark, snapshots_dir).read()


def read_rejection_report(spark: SparkSession, output: PositionFolders) -> DataFrame:
    """Read the last sync's rejection report (see ``sheets.build_rejection_report``)."""
    schema = schemas.REJECTION_REPORT.replace("array<string>", "string")
    report = read_csv(spark, output.report, schema)
    return report.withColumn("available", F.from_json("available", "array<string>"))


def load_mapping_table(mappings: str | ColumnMapping, pulls: DataFrame) -> DataFrame:
    """Read the mapping table from a path, or apply one mapping to every portfolio in ``pulls``."""
    if isinstance(mappings, ColumnMapping):
        return mappings.for_portfolios(pulls)
    return inputs.read_parquet(pulls.sparkSession, mappings, schemas.PORTFOLIOS)


def write_rejects(
    rows: DataFrame,
    status: DataFrame,
    output: PositionFolders,
    portfolio_id: int | None = None,
) -> None:
    """Overwrite the rejected pulls and the rejection report for one or all portfolios."""
    replace_portfolio(status.filter("status <> 'ok'"), output.rejected, portfolio_id)
    report = sheets.build_rejection_report(rows, status).withColumn(
        "available", F.to_json("available")
    )
    replace_portfolio(report, output.report, portfolio_id)


def _write_sync_outputs(
    rows: DataFrame, status: DataFrame, output: PositionFolders, strict: bool
) -> DataFrame:
    spark, status = rows.sparkSession, materialize(status)
    if strict:
        raise_if_invalid("sheets", status, sheets.build_rejection_report(rows, status))

    def write_positions() -> None:
        # Write the history first, since the latest positions can always be rebuilt from it.
        history = outputs.open_snapshot_history(spark, output.snapshots)
        history.recover()
        is_initial_load = history.is_new()
        latest_dates = _merge_accepted(rows, status, output.snapshots, lease)
        if is_initial_load:
            latest = sheets.get_latest_positions(rows, status)
        else:
            latest = lookup(
                history.read_near(latest_dates), latest_dates, snapshots.SNAPSHOT_KEYS
            )
        lease.check()
        write_csv(
            latest.select(*schemas.columns(schemas.LATEST_POSITIONS)), output.latest
        )

    with exclusive(spark, output.snapshots) as lease:
        run_concurrently(
            spark, write_positions, lambda: write_rejects(rows, status, output)
        )
    return read_csv(spark, output.latest, schemas.LATEST_POSITIONS)


def _merge_accepted(
    rows: DataFrame, status: DataFrame, snapshots_dir: str, lease: Lease
) -> DataFrame:
    incoming_dates = status.filter("status = 'ok'").withColumn(
        "snapshot_date", utc_date("pulled_at")
    )
    return _merge_snapshots(
        sheets.build_daily_snapshots(rows, status), incoming_dates, snapshots_dir, lease
    )


def _merge_snapshots(
    incoming: DataFrame, incoming_dates: DataFrame, snapshots_dir: str, lease: Lease
) -> DataFrame:
    """Upsert snapshots into the history and return each portfolio's latest snapshot date.

    The latest dates are persisted and updated incrementally from ``incoming_dates``, so looking up
    the latest positions never scans superseded snapshots. They are recomputed from the full
    history only after an interrupted merge.
    """
    spark = incoming.sparkSession
    marker_path = f"{snapshots_dir}/_latest_dates/_state"
    history = outputs.open_snapshot_history(spark, snapshots_dir)
    dates_table = outputs.open_latest_snapshot_dates(spark, snapshots_dir)
    in_sync = history.is_new()
    if not in_sync:
        in_sync = files.read_marker(spark, marker_path) == _IN_SYNC_MARKER
        files.write_marker(spark, marker_path, "")
    lease.check()
    history.merge(incoming, snapshots.upsert_snapshots)
    lease.check()
    dates_table.merge(
        snapshots.latest_dates(incoming_dates if in_sync else history.read()),
        snapshots.latest_dates,
    )
    files.write_marker(spark, marker_path, _IN_SYNC_MARKER)
    return dates_table.read()
