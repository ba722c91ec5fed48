"""Resumable end-to-end pipeline from position spreadsheets to factor loadings."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge import schemas
from folioforge.jobs.holdings import HOLDINGS_LATEST, build_holdings
from folioforge.jobs.models import ModelInputs, fit_factor_model
from folioforge.jobs.positions import PositionFolders, sync_positions
from folioforge.jobs.stages import default_run_id, run_stages
from folioforge.operators.least_squares import COEFFICIENTS, TERMS
from folioforge.operators.sheets import ColumnMapping
from folioforge.sources.csv_files import read_csv, write_csv
from folioforge.sources.inputs import read_parquet
from folioforge.sources.outputs import write_parquet

TOTALS = "portfolio_totals"
MODEL = "factor_model"
OUTCOMES = "outcomes"
FAILURES = "failures.csv"


def run_factor_model_pipeline(
    spark: SparkSession,
    sheets_path: str,
    mappings: str | ColumnMapping,
    bars_path: str,
    factors_path: str,
    output_dir: str,
    as_of: date,
    *,
    factor_columns: tuple[str, ...] | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Sync positions, value holdings, fit the factor model and return each portfolio's outcome.

    Each stage reads the previous stage's persisted output. An interrupted run resumes after its
    last completed stage, unless an input file has changed. Pass ``run_id`` to control this
    explicitly: the same ID skips completed stages and a new ID starts from scratch.
    """
    position_paths = PositionFolders.under(output_dir)
    model_input_paths = (f"{output_dir}/{HOLDINGS_LATEST}", bars_path, factors_path)
    model_inputs = ModelInputs(*model_input_paths, as_of, factor_columns=factor_columns)

    def run_holdings_stage() -> None:
        totals_path = f"{output_dir}/{TOTALS}"
        build_holdings(
            spark,
            position_paths.latest,
            bars_path,
            output_dir,
            as_of,
            totals_path=totals_path,
        )

    def run_report_stage() -> None:
        outcomes = write_parquet(
            _summarize_outcomes(spark, output_dir), f"{output_dir}/{OUTCOMES}"
        )
        failures = outcomes.filter("outcome <> 'ok'").selectExpr(
            "portfolio_id", "replace(outcome, '_failed') AS stage", "reason"
        )
        write_csv(failures, f"{output_dir}/{FAILURES}")

    stages = {
        "sync": lambda: sync_positions(spark, sheets_path, mappings, position_paths),
        "holdings": run_holdings_stage,
        "model": lambda: fit_factor_model(spark, model_inputs).write(
            f"{output_dir}/{MODEL}"
        ),
        "report": run_report_stage,
    }
    input_paths = [sheets_path, bars_path, factors_path]
    if isinstance(mappings, str):
        input_paths.append(mappings)
    resolved_run_id = f"{as_of} {run_id or default_run_id(spark, input_paths, mappings, factor_columns)}"
    run_stages(
        spark,
        f"{output_dir}/_progress",
        resolved_run_id,
        stages,
        repeat_finished=run_id is None,
    )
    return read_parquet(spark, f"{output_dir}/{OUTCOMES}", schemas.OUTCOMES)


def _summarize_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Derive each portfolio's outcome and any failure ``reason`` from the stage outputs.

    The tables are unioned instead of joined, so only one shuffle of partial aggregates is needed.
    """
    position_paths = PositionFolders.under(output_dir)
    model_dir = f"{output_dir}/{MODEL}"
    positions = read_csv(spark, position_paths.latest, schemas.LATEST_POSITIONS)
    rejected_pulls = read_csv(spark, position_paths.rejected, schemas.PULL_STATUS)
    totals = read_parquet(spark, f"{output_dir}/{TOTALS}", schemas.PORTFOLIO_TOTALS)
    coefficients = read_parquet(
        spark, f"{model_dir}/coefficients", schemas.COEFFICIENTS
    )
    fit_statistics = read_parquet(
        spark, f"{model_dir}/fit_statistics", schemas.FIT_STATISTICS
    )
    tables = [
        positions.selectExpr("portfolio_id", "1L AS n_positions"),
        rejected_pulls.selectExpr("portfolio_id", "pulled_at", "status AS sync_fault"),
        totals.selectExpr(
            "portfolio_id", "rule", "nvl2(rule, NULL, total_value) AS total_value"
        ),
        coefficients.select("portfolio_id", "status", "n_obs", "term", "coef"),
        fit_statistics.select("portfolio_id", "r_squared"),
    ]
    aggregates = [
        "sum(n_positions) AS n_positions",
        "max_by(sync_fault, pulled_at) AS sync_fault",
        "min(rule) AS valuation_fault",
        *(
            f"min({name}) AS {name}"
            for name in ("total_value", "status", "n_obs", "r_squared")
        ),
        *(
            f"min(coef) FILTER (WHERE term = '{term}') AS {name}"
            for term, name in zip(TERMS, COEFFICIENTS)
        ),
    ]
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
        .groupBy("portfolio_id")
        .agg(*map(F.expr, aggregates))
        .selectExpr(
            "*",
            """CASE WHEN n_positions IS NULL THEN 'sync_failed'
                    WHEN total_value IS NULL THEN 'holdings_failed'
                    WHEN status <> 'ok' THEN 'model_failed' ELSE 'ok' END AS outcome""",
            "if(n_positions IS NULL, sync_fault, coalesce(valuation_fault, nullif(status, 'ok')))"
            " AS reason",
        )
        .select(*schemas.columns(schemas.OUTCOMES))
    )
