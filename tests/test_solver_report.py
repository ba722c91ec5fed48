"""Test that every allocation or robust fit without a result reports a failure reason."""

from __future__ import annotations

from math import inf

import pytest

from folioforge.functions import mix_objectives
from folioforge.operators import allocation, ticker_models
from folioforge.plans.catalog import QUERIES
from folioforge.plans.tables import Tables
from folioforge.sources.scratch import materialize
from tests.compare import assert_rows, run_sql

MIXES_SCHEMA = "portfolio_id bigint, ticker string, n_tickers bigint"
MODEL_SCHEMA = "ticker string, g0 double, g1 double, g2 double, d double"


@pytest.mark.parametrize("block_size", [allocation.BLOCK_SIZE, 1])
def test_allocation_solver_reports_each_termination_status(
    frame, monkeypatch, block_size
):
    monkeypatch.setattr(mix_objectives, "MAX_STEPS", 2)
    model = [("A", 0.04, 0, 0, 0.01), ("B", 0.9, 0, 0, 0.01), ("X", 1e200, 0, 0, inf)]
    # B is still active in the first iteration, then drops out of the allocation.
    holdings = {1: "A", 2: "AB", 3: "AX", 4: "AZ", 5: "Z"}
    mixes = [
        (id_, ticker, len(tickers))
        for id_, tickers in holdings.items()
        for ticker in tickers
    ]
    status_df = allocation.get_solver_status(
        frame(MIXES_SCHEMA, mixes),
        frame(MODEL_SCHEMA, model),
        mix_objectives.least_variance,
        block_size,
    )
    unmodelled = [(id_, "unmodelled_ticker", 0) for id_ in (4, 5)]
    assert_rows(
        status_df, [(1, "ok", 2), (2, "step_limit", 2), (3, "overflow", 1), *unmodelled]
    )


def test_robust_fit_reports_each_termination_status(spark, awkward_dir, monkeypatch):
    def collect_statuses(fits_df):
        robust_df = ticker_models.robust_betas(fits_df)
        return set(robust_df.selectExpr("status", "n_steps", "alpha IS NULL").collect())

    monkeypatch.setattr(ticker_models, "HUBER_MAX_STEPS", 1)
    fits_df = materialize(
        ticker_models.filter_reliable_fits(Tables(spark, awkward_dir).ticker_fits)
    )
    assert collect_statuses(fits_df) - {("ok", 0, False), ("ok", 1, False)} == {
        ("step_limit", 1, True)
    }
    assert collect_statuses(fits_df.withColumn("alpha", fits_df.alpha + inf)) == {
        ("overflow", 0, True)
    }


def test_solver_report_covers_every_portfolio_and_modelled_ticker(spark, awkward_dir):
    fits = run_sql("ticker_factor_betas", awkward_dir).to_pandas()
    modelled_tickers = set(fits.query("n_obs >= 24").ticker)
    holdings = (
        run_sql("net_weights", awkward_dir).to_pandas().groupby("portfolio_id").ticker
    )
    expected = {("robust_betas", None, ticker, "ok") for ticker in modelled_tickers} | {
        (
            solver,
            id_,
            None,
            "ok" if set(tickers) <= modelled_tickers else "unmodelled_ticker",
        )
        for id_, tickers in holdings
        for solver in ("min_variance", "risk_parity")
    }
    report = QUERIES["solver_report"](spark, awkward_dir).collect()
    assert {row[:4] for row in report} == expected and len(report) == len(expected)
    assert max(row.n_steps for row in report) < 100
