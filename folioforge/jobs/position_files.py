"""Publish each portfolio's daily and latest positions as named, human-readable CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge import schemas
from folioforge.functions.dates import utc_date
from folioforge.jobs.positions import PositionFolders, load_mapping_table, write_rejects
from folioforge.jobs.stages import run_concurrently
from folioforge.operators import sheets
from folioforge.operators.sheets import PULL_KEYS, ColumnMapping
from folioforge.operators.skew import lookup
from folioforge.operators.snapshots import SNAPSHOT_KEYS
from folioforge.operators.validation import raise_if_invalid
from folioforge.sources import csv_records, files, inputs, named_files, outputs
from folioforge.sources.keyed import KeyedTable
from folioforge.sources.lease import exclusive
from folioforge.sources.scratch import materialize

DATED_FOLDER = "raw/positions"
LATEST_FILE = "processed/positions_latest.csv"
_POSITIONS_FILE_GLOB = "positions_*.csv"
_PUBLISHED_SCHEMA = "portfolio_id bigint, snapshot_date date, pulled_at timestamp"


def publish_positions(
    spark: SparkSession,
    sheets_path: str,
    mappings: str | ColumnMapping,
    folder: str,
    portfolio_id: int | None = None,
    *,
    strict: bool = False,
) -> None:
    """Publish the pulls of one or all portfolios as files under ``<folder>/<portfolio_id>``.

    The latest accepted pull of each UTC day is written to ``raw/positions/positions_<day>.csv``,
    unless a later pull for that day is already published. The most recent day is copied to
    ``processed/positions_latest.csv``. Rejected pulls are reported and leave the position files
    unchanged; with ``strict``, they fail the run. Each file is replaced atomically, so a failed
    run leaves either its old or its new version. Concurrent runs are serialized.
    """
    sheet_rows = inputs.read_parquet(spark, sheets_path, schemas.SHEET_ROWS)
    if portfolio_id is not None:
        sheet_rows = sheet_rows.filter(F.col("portfolio_id") == portfolio_id)
    mapping_table = load_mapping_table(mappings, sheet_rows)
    rows = materialize(sheets.clean_rows(sheet_rows, mapping_table))
    status = materialize(sheets.compute_pull_status(rows))
    if strict:
        raise_if_invalid("sheets", status, sheets.build_rejection_report(rows, status))
    accepted = status.filter("status = 'ok'").withColumn(
        "snapshot_date", utc_date("pulled_at")
    )

    with exclusive(spark, folder) as lease:
        hashed_table = outputs.open_hashed_table(
            spark, f"{folder}/_published", _PUBLISHED_SCHEMA, "portfolio_id"
        )
        hashed_table.recover()
        published = KeyedTable(hashed_table, tuple(SNAPSHOT_KEYS))
        incoming = _get_latest_daily_pulls(accepted)
        latest_pulls = _get_latest_daily_pulls(
            incoming.union(published.matching(incoming))
        )
        pulls_to_publish = materialize(incoming.intersect(latest_pulls))

        def write_positions() -> None:
            positions = sheets.extract_dated_positions(
                lookup(rows, pulls_to_publish, PULL_KEYS, "left_semi")
            )
            named_files.write_files(
                _format_daily_lines(positions, mapping_table), folder, lease
            )
            copy_paths = pulls_to_publish.selectExpr(
                f"concat(portfolio_id, '/{DATED_FOLDER}') AS source",
                f"concat(portfolio_id, '/{LATEST_FILE}') AS file_path",
            )
            named_files.copy_latest_files(
                copy_paths.distinct(), folder, _POSITIONS_FILE_GLOB, lease
            )
            lease.check()
            published.merge(pulls_to_publish, _get_latest_daily_pulls)

        report_paths = PositionFolders.under(folder)
        run_concurrently(
            spark,
            write_positions,
            lambda: write_rejects(rows, status, report_paths, portfolio_id),
        )


def read_positions(
    spark: SparkSession, folder: str, portfolio_id: int | None = None
) -> DataFrame:
    """Read all records from the published files, parsing each file by its own ``header``.

    Missing columns and empty share values are returned as null.
    """
    input_dir = folder if portfolio_id is None else f"{folder}/{portfolio_id}"
    if not files.exists(spark, input_dir):
        return spark.createDataFrame([], schemas.POSITION_FILES)
    parsed = csv_records.split_files(
        spark, input_dir, name_pattern=_POSITIONS_FILE_GLOB
    )
    parsed.refuse_broken()
    headers = parsed.records.filter("record_no = 0").select(
        "file",
        F.col("cells").alias("names"),
        files.relative_path(spark, folder, "file").alias("file_path"),
    )

    def cell_expr(name: str) -> str:
        return f"get(cells, int(array_position(names, '{name}')) - 1)"

    return lookup(parsed.records.filter("record_no > 0"), headers, ["file"]).selectExpr(
        "bigint(substring_index(file_path, '/', 1)) AS portfolio_id",
        "file_path",
        "record_no",
        "array_join(names, ',') AS header",
        f"date({cell_expr('as_of')}) AS as_of",
        f"{cell_expr('ticker')} AS ticker",
        f"double({cell_expr('shares')}) AS shares",
        f"{cell_expr('name')} AS name",
        f"{cell_expr('sector')} AS sector",
    )


def _get_latest_daily_pulls(pulls: DataFrame) -> DataFrame:
    return pulls.groupBy(*SNAPSHOT_KEYS).agg(F.max("pulled_at").alias("pulled_at"))


def _format_daily_lines(positions: DataFrame, mapping_table: DataFrame) -> DataFrame:
    """Format each position as a CSV line of its daily file, with only the configured columns."""
    column_flags = {
        "as_of": F.expr("coalesce(include_as_of, true)"),
        "ticker": F.lit(True),
        "shares": F.lit(True),
        "name": F.isnotnull("name_header"),
        "sector": F.isnotnull("sector_header"),
    }
    names = (F.when(is_present, name) for name, is_present in column_flags.items())
    fields = (
        F.when(is_present, named_files.csv_field(name))
        for name, is_present in column_flags.items()
    )
    path_expr = (
        f"concat(portfolio_id, '/{DATED_FOLDER}/positions_', snapshot_date, '.csv')"
    )
    return lookup(positions, mapping_table, ["portfolio_id"]).select(
        F.expr(path_expr).alias("file_path"),
        F.concat_ws(",", *names).alias("header"),
        F.concat_ws(",", *fields).alias("line"),
        "row_no",
    )
