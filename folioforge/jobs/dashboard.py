"""Jobs that publish the two dashboard CSV files together at fixed paths and reconcile them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge import schemas
from folioforge.functions.exact_sum import exact_total
from folioforge.jobs.holdings import (
    PORTFOLIO_SUMMARY,
    POSITIONS_CURRENT,
    REJECTED_PORTFOLIOS,
    read_priced_positions,
)
from folioforge.jobs.stages import run_concurrently
from folioforge.operators import exposure, valuation
from folioforge.operators.validation import raise_if_invalid
from folioforge.sources import csv_records, inputs, named_files
from folioforge.sources.csv_files import write_csv
from folioforge.sources.lease import exclusive
from folioforge.sources.scratch import materialize, release


def publish_dashboard(
    spark: SparkSession,
    positions_path: str,
    bars_path: str,
    portfolios_path: str,
    export_dir: str,
    as_of: date,
    *,
    strict: bool = False,
) -> None:
    """Replace ``positions_current.csv`` and ``portfolio_summary.csv``, each one sorted file.

    A run that fails before both are complete leaves both old ones, and no reader ever finds half a
    file. Rejected portfolios are reported and left out, or with ``strict`` stop the run.
    """
    priced = materialize(read_priced_positions(spark, positions_path, bars_path, as_of))
    rejected = valuation.find_violations(priced)
    if strict:
        raise_if_invalid("positions", priced, rejected)
    portfolios = inputs.read_parquet(spark, portfolios_path, schemas.PORTFOLIOS)
    positions = exposure.add_holding_details(valuation.holdings(priced))
    tables = {
        POSITIONS_CURRENT: positions.orderBy("portfolio_id", "row_no"),
        PORTFOLIO_SUMMARY: exposure.portfolio_summary(priced, portfolios).orderBy(
            "portfolio_id"
        ),
    }
    with exclusive(spark, export_dir) as lease:
        named_files.replace_sorted_files(tables, export_dir, lease)
        write_csv(rejected, f"{export_dir}/{REJECTED_PORTFOLIOS}")
    release(priced)


def reconcile_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read both exports and join each summary row to its portfolio's position totals.

    ``first_record`` and ``last_record`` give the portfolio's record range in the positions file,
    and ``file_value`` is the exact sum of those records' values. This is a full outer join, so a
    portfolio missing from one file has nulls in that file's columns.
    """

    def read_export(file_name: str, schema: str) -> DataFrame:
        return csv_records.read_file(spark, f"{export_dir}/{file_name}", schema)

    def compute_position_totals() -> DataFrame:
        records = read_export(POSITIONS_CURRENT, schemas.POSITIONS_CURRENT)
        records = materialize(
            records.select(*valuation.VALUATION_KEYS, "record_no", "value")
        )
        return records.groupBy(*valuation.VALUATION_KEYS).agg(
            F.min("record_no").alias("first_record"),
            F.max("record_no").alias("last_record"),
            exact_total(records, "value").alias("file_value"),
        )

    summary, totals = run_concurrently(
        spark,
        lambda: read_export(PORTFOLIO_SUMMARY, schemas.PORTFOLIO_SUMMARY),
        compute_position_totals,
    )
    return summary.join(totals, valuation.VALUATION_KEYS, "full").selectExpr(
        "as_of",
        "portfolio_id",
        "nullif(portfolio_name, '') AS portfolio_name",
        "n_positions",
        "total_value",
        "first_record",
        "last_record",
        "file_value",
    )
