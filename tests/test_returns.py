"""Tests for monthly closes, portfolio returns and factor file parsing."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.errors import PySparkException

from folioforge import schemas
from folioforge.operators import factors, mixes, prices, returns
from folioforge.sources import inputs
from tests.tables import make_bar

# Synthetic factor file with an invalid value, a space-padded key, annual data and a footer.
FACTOR_FILE = """line one
line two, with comma

,Mkt-RF,SMB,HML,RF
202401,   1.50,  -0.25,   0.75,   0.40
202402, x,1,1,1
 202403,1,1,1,1

 Annual
,Mkt-RF,SMB,HML,RF
  2024,1,1,1,1
footer
"""


def test_monthly_close_uses_last_trade_date_regardless_of_fetch_order(frame):
    earliest, latest = (datetime(year, 6, 1, tzinfo=timezone.utc) for year in (1, 9999))
    bars = [
        make_bar("A", date(2024, 1, 1), 1.0, earliest),
        make_bar("A", date(2024, 1, 30), 2.0, latest),
        make_bar("A", date(2024, 1, 31), 3.0, earliest),
        make_bar("A", date(2024, 1, 31), 4.0, earliest.replace(microsecond=1)),
        make_bar("A", date(2024, 3, 31), 5.0, latest),
        make_bar("A", date(2024, 4, 1), 6.0),
    ]
    closes_df = prices.monthly_closes(
        frame(schemas.PRICE_BARS, bars), as_of=date(2024, 4, 1)
    )
    assert {row.period.month: row.close for row in closes_df.collect()} == {
        1: 4.0,
        3: 5.0,
    }


def test_latest_closes_extend_lookback_for_sparse_tickers(frame):
    days = [
        date(2020, 1, 1),
        date(2021, 1, 1),
        *(date(2024, 1, day) for day in (2, 3, 4, 5)),
    ]
    bars = [
        make_bar(ticker, day, 1.0) for ticker in ("DENSE", "UNWANTED") for day in days
    ]
    bars += [make_bar("SPARSE", day, 1.0) for day in days[:3]] * 2
    tickers_df = frame("ticker string", [("DENSE",), ("SPARSE",)])
    latest_df = prices.get_latest_closes(
        frame(schemas.PRICE_BARS, bars), tickers_df, days[4], count=2
    )
    assert [row.trade_date for row in sorted(latest_df.collect())] == days[3:5] + days[
        1:3
    ]


@pytest.mark.parametrize("keep_empty_bars", [True, False])
def test_one_missing_close_drops_two_months_for_all_tickers(frame, keep_empty_bars):
    closes = {
        "AAA": [100, 110, None, 121, 133.1, 133.1, 146.41],
        "BBB": [50, 45, None, 54, None, 60, 57],
    }
    bars = [
        make_bar(ticker, date(2024, month, 15), close)
        for ticker, series in closes.items()
        for month, close in enumerate(series, start=1)
        if close is not None or keep_empty_bars
    ]
    weights = [
        (1, "AAA", 0.4),
        (1, "BBB", 0.3),
        (1, "BBB", 0.3),
        (2, "AAA", 0.4),
        (2, "BBB", 0.59),
    ]
    closes_df = prices.monthly_closes(frame(schemas.PRICE_BARS, bars), date(2024, 8, 1))
    returns_df = mixes.portfolio_returns(
        mixes.get_valid_allocations(frame(schemas.PORTFOLIO_WEIGHTS, weights)),
        returns.histories(closes_df),
    )
    assert {
        (id_, period.month): value for id_, period, value in returns_df.collect()
    } == pytest.approx({(1, 2): -0.02, (1, 4): 0.16, (1, 7): 0.01})


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_factor_parser_keeps_only_valid_monthly_lines(spark, tmp_path, ending):
    path = tmp_path / "factors.csv"
    path.write_text(FACTOR_FILE, newline=ending)
    lines_df = inputs.read_factor_lines(spark, str(path))
    assert lines_df.count() == 12
    assert factors.parse_monthly_factors(lines_df).collect() == [
        (date(2024, 1, 1), 0.015, -0.0025, 0.0075, 0.004)
    ]


def test_parses_file_with_extra_factors_using_explicit_columns(frame):
    lines = [
        *FACTOR_FILE.splitlines()[:4],
        "202401,100,200,300,400,500",
        "202402,1,2,3,bad,5",
    ]
    lines_df = frame(schemas.FACTOR_LINES, list(enumerate(lines)))
    factors_df = factors.parse_monthly_factors(
        lines_df, ("smb", "mkt_rf", "hml", "momentum", "rf")
    )
    assert factors_df.collect() == [(date(2024, 1, 1), 2, 1, 3, 5)]


@pytest.mark.parametrize("line", ["202413,1,1,1,1", "202400,bad", "000001,1,1,1,1"])
def test_invalid_month_raises_in_model_and_is_reported_by_audit(frame, line):
    lines_df = frame(
        schemas.FACTOR_LINES, list(enumerate([*FACTOR_FILE.splitlines(), line]))
    )
    returns_df = frame("period date, gain double", [(date(2024, 1, 1), 0.1)])
    with pytest.raises(PySparkException, match="Impossible month"):
        factors.compute_excess_returns(
            returns_df, "gain", factors.parse_monthly_factors(lines_df)
        ).count()
    assert factors.audit_lines(lines_df).filter("line_no = 12").collect() == [
        (12, "bad_month", None)
    ]


def test_missing_factor_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        inputs.read_factor_lines(spark, str(tmp_path / "absent.csv"))
