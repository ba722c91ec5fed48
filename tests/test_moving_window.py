"""Incremental rolling-window fits match a full refit without rereading processed bars."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from folioforge import schemas
from folioforge.functions.dates import add_months
from folioforge.jobs import models
from folioforge.operators.least_squares import TERMS
from folioforge.operators.validation import ValidationError
from folioforge.sources import outputs
from folioforge.sources.keyed import KeyedTable
from tests.tables import make_bar, utc, write_table

RNG = random.Random(1)
MONTHS = [add_months(date(2023, 12, 1), n) for n in range(17)]
FACTORS = {month: [round(RNG.gauss(0, 2), 2) for _ in range(4)] for month in MONTHS}
FIRST_RUN_DATE = date(2025, 1, 20)
DAYS = [month.replace(day=day) for month in MONTHS for day in (9, 20)]
BARS = [
    *(make_bar(ticker, day, RNG.uniform(9, 11)) for ticker in "AB" for day in DAYS),
    make_bar("A", date(2024, 6, 20), 12.0, utc(FIRST_RUN_DATE, 5)),
    make_bar("B", date(2024, 8, 25), 8.0, utc(date(2025, 2, 1))),
    # fetched_at precedes trade_date, so this bar is only picked up when its date enters the window.
    make_bar("B", date(2025, 1, 28), 7.0, utc(date(2025, 1, 2))),
]


def fit_from_scratch(ticker, as_of):
    """Return the sample size and coefficients of a one-year fit for a single-ticker portfolio."""
    available_bars = [bar for bar in BARS if bar[0] == ticker and bar[-1] < utc(as_of)]
    in_window = sorted(
        (bar[1], bar[-1], bar[5])
        for bar in available_bars
        if add_months(as_of, -12) <= bar[1] < as_of
    )
    closes = {day.replace(day=1): close for day, _, close in in_window}
    prices = np.array([*closes.values()])
    factors = np.array([FACTORS[month] for month in closes])[1:] / 100
    design = np.column_stack([np.ones(len(factors)), factors[:, :3]])
    return (
        len(factors),
        np.linalg.lstsq(design, prices[1:] / prices[:-1] - 1 - factors[:, 3])[0],
    )


def assert_matches_full_refit(coefficients_df, as_of):
    actual = {
        (row.portfolio_id, row.term): (row.n_obs, row.coef)
        for row in coefficients_df.collect()
    }
    assert coefficients_df.count() == len(actual)
    assert actual == {
        (portfolio_id, term): (n_obs, pytest.approx(coef))
        for portfolio_id, (n_obs, coefs) in enumerate(
            fit_from_scratch(ticker, as_of) for ticker in "AB"
        )
        for term, coef in zip(TERMS, coefs)
    }


@pytest.fixture
def source(tmp_path):
    lines = [
        f"{month:%Y%m},{','.join(map(str, values))}"
        for month, values in FACTORS.items()
    ]
    factors_path = tmp_path / "factors.txt"
    factors_path.write_text("\n".join(["\n\n\n,Mkt-RF,SMB,HML,RF", *lines]))
    allocations = [(0, "A", 1.0), (1, "B", 1.0)]
    weights_path = write_table(
        tmp_path / "weights.parquet", schemas.PORTFOLIO_WEIGHTS, allocations
    )
    bars_path = write_table(tmp_path / "bars.parquet", schemas.PRICE_BARS, BARS)
    return models.ModelInputs(
        weights_path, bars_path, str(factors_path), FIRST_RUN_DATE, years=1
    )


def test_advancing_by_day_and_month_skips_processed_bars(spark, source, tmp_path):
    store_path, last_run = str(tmp_path / "store"), FIRST_RUN_DATE
    assert_matches_full_refit(
        models.advance_fits(spark, source, store_path), FIRST_RUN_DATE
    )
    for as_of in (date(2025, 1, 21), date(2025, 2, 21)):
        # Give processed bars a bad price and a later fetched_at, so rereading them would corrupt the fit.
        processed = [
            bar for bar in BARS if bar[1] < last_run and bar[-1] < utc(last_run)
        ]
        corrupted = [
            make_bar(bar[0], bar[1], 1e6, bar[-1].replace(minute=1))
            for bar in processed
        ]
        write_table(
            tmp_path / "bars.parquet",
            schemas.PRICE_BARS,
            [*{*BARS} - {*processed}, *corrupted],
        )
        assert_matches_full_refit(
            models.advance_fits(spark, replace(source, as_of=as_of), store_path), as_of
        )
        last_run = as_of
    stored_df = outputs.monthly_closes(spark, f"{store_path}/monthly_closes").read()
    assert stored_df.selectExpr("min(period)", "count(*)").first() == (
        date(2024, 3, 1),
        24,
    )


def test_interrupted_advance_recovers_at_later_date_and_rejects_earlier_date(
    spark, source, tmp_path, monkeypatch
):
    store_path = str(tmp_path / "store")
    original_put = KeyedTable.put

    def fail_on_coefficients_write(table, scope, df):
        if table.base.path.endswith("coefficients"):
            raise InterruptedError
        original_put(table, scope, df)

    models.advance_fits(spark, source, store_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "put", fail_on_coefficients_write)
        models.advance_fits(spark, replace(source, as_of=date(2025, 2, 21)), store_path)
    with pytest.raises(ValidationError, match="2025-02-21"):
        models.advance_fits(spark, replace(source, as_of=date(2025, 2, 1)), store_path)
    as_of = date(2025, 2, 22)
    assert_matches_full_refit(
        models.advance_fits(spark, replace(source, as_of=as_of), store_path), as_of
    )
    assert spark.read.parquet(f"{store_path}/last_refresh/portfolios").count() == 0
