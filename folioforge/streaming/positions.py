"""Streaming job that maintains each portfolio's latest valid positions from sheet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from folioforge import schemas
from folioforge.jobs.stages import run_concurrently
from folioforge.operators import sheets
from folioforge.operators.skew import lookup
from folioforge.sources import inputs, outputs
from folioforge.sources.keyed import KeyedTable
from folioforge.streaming.runner import Feed, start

_PORTFOLIO_KEY = "portfolio_id"


def start_positions(
    spark: SparkSession, source: Feed, mappings_path: str, output_dir: str
) -> StreamingQuery:
    """Start a stream that updates portfolios' positions and rejected pulls as sheet rows arrive.

    A pull has no end marker, and a late row can invalidate it and reinstate an older pull. Raw
    rows are therefore appended to a log, from which each batch's portfolios are revalidated.
    Positions are stored as a snapshot table so that valuation can read them.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        log_table = outputs.open_append_log(
            spark, f"{output_dir}/received_rows", schemas.SHEET_ROWS, _PORTFOLIO_KEY
        )
        portfolio_ids_df = batch_df.select(_PORTFOLIO_KEY).distinct()
        existing_df = lookup(
            log_table.read_near(batch_df), portfolio_ids_df, [_PORTFOLIO_KEY]
        )
        existing_df = log_table.stage(existing_df, "earlier")
        new_df = batch_df.distinct().join(
            existing_df, [*sheets.PULL_KEYS, "row_no"], "left_anti"
        )
        log_table.append(new_df)

        mappings_df = inputs.read_parquet(spark, mappings_path, schemas.PORTFOLIOS)
        cleaned_df = log_table.stage(
            sheets.clean_rows(existing_df.unionByName(new_df), mappings_df), "rows"
        )
        status_df = log_table.stage(sheets.compute_pull_status(cleaned_df), "status")
        latest_df = sheets.get_latest_positions(cleaned_df, status_df)
        rejected_df = status_df.filter("status <> 'ok'")
        run_concurrently(
            spark,
            lambda: _open_rejected_pulls_table(spark, output_dir).replace(
                status_df, rejected_df
            ),
            lambda: _open_latest_positions_table(
                spark, output_dir, source.path
            ).replace(status_df, latest_df),
        )

    return start(
        spark, source, schemas.SHEET_ROWS, output_dir, "positions", process_batch
    )


def read_positions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the positions from each portfolio's latest currently valid pull."""
    return (
        _open_latest_positions_table(spark, output_dir)
        .read()
        .select(*schemas.columns(schemas.LATEST_POSITIONS))
    )


def read_rejected_pulls(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the currently rejected pulls, with the rejection reason in ``status``."""
    return _open_rejected_pulls_table(spark, output_dir).read()


def _open_latest_positions_table(
    spark: SparkSession, output_dir: str, sized_like: str | None = None
) -> KeyedTable:
    path = f"{output_dir}/positions_latest"
    return outputs.open_keyed_table(
        spark, path, schemas.SNAPSHOT_HISTORY, _PORTFOLIO_KEY, sized_like
    )


def _open_rejected_pulls_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return outputs.open_keyed_table(
        spark, f"{output_dir}/rejected_pulls", schemas.PULL_STATUS, _PORTFOLIO_KEY
    )
