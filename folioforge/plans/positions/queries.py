"""Queries for position syncing, validation and history."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from folioforge.jobs import position_files
from folioforge.jobs import positions as jobs
from folioforge.jobs.stages import run_concurrently
from folioforge.operators import sheets, snapshots
from folioforge.plans.tables import AS_OF, Tables
from folioforge.sources.scratch import materialize, create_scratch_folder


def sync_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and store all sheet pulls, and return each portfolio's latest positions."""
    data = Tables(spark, data_dir)
    output_paths = jobs.PositionFolders.under(create_scratch_folder(spark, "positions"))
    latest_positions = jobs.sync_positions(
        spark, data.path("sheet_rows"), data.path("portfolios"), output_paths
    )
    return latest_positions.drop("row_no")


def sync_positions_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync positions from CSV exports instead of sheet pulls."""
    data = Tables(spark, data_dir)
    output_paths = jobs.PositionFolders.under(create_scratch_folder(spark, "positions"))
    return jobs.sync_positions_from_csv(
        spark, data.path("sheet_exports"), data.path("portfolios"), output_paths
    ).drop("row_no")


def publish_position_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all pulls to each portfolio's dated and latest CSV files, and read them back."""
    table_path = Tables(spark, data_dir).path
    output_dir = create_scratch_folder(spark, "positions")
    position_files.publish_positions(
        spark, table_path("sheet_rows"), table_path("portfolios"), output_dir
    )
    return position_files.read_positions(spark, output_dir)


def upsert_position_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the history from the archive, upsert accepted pulls, and return the full history."""
    data = Tables(spark, data_dir)
    snapshots_dir = jobs.PositionFolders.under(
        create_scratch_folder(spark, "positions")
    ).snapshots
    jobs.import_archive(spark, data.path("position_snapshots"), snapshots_dir)
    history = jobs.upsert_snapshots(
        spark, data.path("sheet_rows"), data.path("portfolios"), snapshots_dir
    )
    return history.drop("as_of", "pulled_at")


def sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's validation status: accepted, or the first rule it fails."""
    data = Tables(spark, data_dir)
    return sheets.compute_pull_status(
        sheets.clean_rows(data.sheet_rows, data.portfolios)
    )


def sync_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync CSV exports and sheet pulls, and report the validation errors of each rejected input."""
    data = Tables(spark, data_dir)

    def sync_and_report(
        source: str, sync_fn: Callable[..., DataFrame], table: str
    ) -> DataFrame:
        output_paths = jobs.PositionFolders.under(
            create_scratch_folder(spark, "positions")
        )
        sync_fn(spark, data.path(table), data.path("portfolios"), output_paths)
        return jobs.read_rejection_report(spark, output_paths).selectExpr(
            f"'{source}' AS source", "*"
        )

    csv_report, sheet_report = run_concurrently(
        spark,
        lambda: sync_and_report("csv", jobs.sync_positions_from_csv, "sheet_exports"),
        lambda: sync_and_report("sheet", jobs.sync_positions, "sheet_rows"),
    )
    return csv_report.union(sheet_report)


def sheet_column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between each portfolio's column mapping and its sheet header."""
    data = Tables(spark, data_dir)
    return sheets.find_column_violations(data.sheet_rows, data.portfolios)


def sheet_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheet rows with unparseable shares, negative shares or a duplicate ticker."""
    data = Tables(spark, data_dir)
    return sheets.find_row_violations(
        materialize(sheets.clean_rows(data.sheet_rows, data.portfolios))
    )


def stored_position_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived rows that violate a position rule; valuation does not revalidate them."""
    return snapshots.find_archive_violations(Tables(spark, data_dir).archive)


def held_tickers(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the sorted list of tickers that are held in any portfolio and so need prices."""
    return snapshots.build_ticker_list(Tables(spark, data_dir, as_of).current_tickers)


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer trades from each portfolio's consecutive snapshots."""
    return snapshots.position_changes(Tables(spark, data_dir).archive)


def position_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the archive into validity intervals during which each position is unchanged."""
    return snapshots.position_intervals(Tables(spark, data_dir).archive)


def approx_holder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct portfolios holding each ticker, per quarter and cumulatively."""
    return snapshots.estimate_holder_counts(Tables(spark, data_dir).archive)
