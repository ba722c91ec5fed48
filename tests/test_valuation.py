"""Test valuation rules on cases small enough to verify by hand."""

from __future__ import annotations

import math
from datetime import date

import pytest

from folioforge import schemas
from folioforge.operators import exposure, valuation
from tests.tables import make_bar, utc

AS_OF = date(2024, 1, 8)
THURSDAY = date(2024, 1, 4)
FRIDAY = date(2024, 1, 5)
POSITIONS_SCHEMA = "portfolio_id bigint, ticker string, shares double"
BARS = [
    make_bar("AAA", THURSDAY, 19.0),
    make_bar("AAA", FRIDAY, 20.0),
    make_bar("AAA", FRIDAY, math.nan, utc(AS_OF)),
    make_bar("AAA", AS_OF, None),
    make_bar("BBB", FRIDAY, 10.0),
    make_bar("CCC", FRIDAY, 5.0),
    make_bar("HALTED", THURSDAY, 9.0),
]


@pytest.fixture
def price(frame):
    return lambda positions, bars=BARS: valuation.price_positions(
        frame(POSITIONS_SCHEMA, positions), frame(schemas.PRICE_BARS, bars), AS_OF
    )


def test_weights_skip_missing_shares_and_are_scale_invariant(price):
    positions = [
        (scale, ticker, shares * scale)
        for scale in (1, 1000)
        for ticker, shares in [(" aaa", 10), ("BBB", 30), ("CCC", math.nan)]
    ]
    holdings = (
        valuation.holdings(price(positions)).orderBy("portfolio_id", "ticker").collect()
    )
    assert [row.value for row in holdings[:3]] == [200, 300, None]
    assert [row.weight for row in holdings] == [0.4, 0.6, None] * 2
    assert {(row.as_of, row.price_date) for row in holdings} == {(AS_OF, FRIDAY)}


def test_price_date_is_determined_per_portfolio(price):
    priced_df = price([(1, "AAA", 10), (1, "HALTED", None), (2, "HALTED", 30)])
    assert valuation.find_violations(priced_df).collect() == [
        (1, AS_OF, "HALTED", "missing_price", FRIDAY)
    ]
    assert valuation.holdings(priced_df).select("portfolio_id", "value").collect() == [
        (2, 270)
    ]


def test_requires_positive_total_but_allows_shorts_and_duplicate_tickers(price):
    priced_df = price(
        [(1, "AAA", 0), (2, "AAA", None), (3, "AAA", 3), (3, "AAA", -1), (4, None, 1)]
    )
    assert dict(
        valuation.find_violations(priced_df).select("portfolio_id", "rule").collect()
    ) == {
        1: "non_positive_total",
        2: "non_positive_total",
        4: "no_prices",
    }
    assert sorted(row.weight for row in valuation.holdings(priced_df).collect()) == [
        -0.5,
        1.5,
    ]


def test_top_holdings_break_ties_by_ticker_then_row_and_sort_null_weights_last(frame):
    weights = [("A", None), ("C", 0.3), ("B", 0.3), ("B", 0.3), ("D", -0.4), ("E", 0.5)]
    holdings_df = frame(
        "row_no bigint, ticker string, weight double",
        [(n, *row) for n, row in enumerate(weights)],
    ).selectExpr(
        "1L AS portfolio_id", "*", "row_no AS shares", "1d AS price", "1d AS value"
    )
    top_rows = sorted(exposure.top_holdings(holdings_df, count=5).collect())
    assert [(row.rank, row.shares) for row in top_rows] == [
        (1, 5),
        (2, 2),
        (3, 3),
        (4, 1),
        (5, 4),
    ]


@pytest.mark.parametrize(
    ("last_close", "later_market_days", "is_recent"),
    [
        (date(2023, 12, 26), 0, True),
        (date(2023, 12, 25), 0, False),
        (date(2024, 1, 1), 4, True),
        (date(2024, 1, 1), 5, False),
    ],
)
def test_close_becomes_stale_after_five_trading_days_or_two_weeks(
    frame, price, last_close, later_market_days, is_recent
):
    bars = [make_bar("OLD", last_close, 1.0)]
    bars += [
        make_bar("AAA", date(2024, 1, 2 + day), 1.0) for day in range(later_market_days)
    ]
    archive_df = frame(
        f"{POSITIONS_SCHEMA}, snapshot_date date", [(1, "OLD", 1, AS_OF)]
    )
    historical_df = valuation.price_archive(archive_df, frame(schemas.PRICE_BARS, bars))
    for priced_df in (price([(1, "OLD", 1)], bars), historical_df):
        assert (priced_df.first().price is not None) == is_recent
