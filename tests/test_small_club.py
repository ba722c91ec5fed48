"""Test queries against hand-computed results for a synthetic club with three portfolios."""

from __future__ import annotations

from datetime import date, timedelta
from math import inf, nan

import pytest

from folioforge.plans.catalog import QUERIES
from tests.compare import assert_rows
from tests.tables import make_bar, make_pull_rows, utc, write_dataset

MARCH, APRIL, MAY, JUNE = (date(2025, month, 1) for month in (3, 4, 5, 6))
THURSDAY = date(2025, 6, 26)
FRIDAY = date(2025, 6, 27)
FIRST_DAY = date(2020, 6, 30)
NOON = utc(FRIDAY, 12)
CLOSES = [
    *(("A", *quote) for quote in zip((MARCH, APRIL, MAY, FRIDAY), (10, 12, 9, 18))),
    *(("B", *quote) for quote in zip((MARCH, MAY, FRIDAY), (4, 5, 6))),
    ("OLD", FIRST_DAY, 1),
]


@pytest.fixture(scope="module")
def club(tmp_path_factory):
    """Write the club's dataset and return its directory.

    B has no close in April, and OLD has none after the first day of the five-year window.
    On Friday, the market values of A and B are 54 and 6 in portfolio 1, 18 and 42 in portfolio 2.
    """
    excluded_closes = [
        ("OLD", FIRST_DAY - timedelta(1), 2),
        ("X", FRIDAY, 3),
        ("B", APRIL, nan),
    ]
    positions = [(1, THURSDAY, 1, "A", 5, None), (1, THURSDAY, 2, "C", inf, None)]
    positions += [(1, FRIDAY, 1, "A", 3, " tech"), (1, FRIDAY, 2, "b", 1, "")]
    positions += [(2, FRIDAY, 1, "A", 1, "Tech"), (2, FRIDAY, 2, "B", 7, "TECH")]
    weights = [
        (1, "A", 0.25),
        (1, "A", 0.25),
        (1, "B", 0.5),
        (2, "A", 0.9),
        (2, "OLD", nan),
    ]
    universe = [
        ("A", "HOLDING"),
        ("X", "HOLDING"),
        ("B", "WATCHLIST"),
        ("OLD", "WATCHLIST"),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("club"),
        price_bars=[make_bar(*close) for close in [*CLOSES, *excluded_closes]],
        position_snapshots=[(*row[:5], None, row[5]) for row in positions],
        portfolio_weights=weights,
        universe_rows=[(1, *row) for row in universe],
        portfolios=[(id_, None, "T", "Q", None, None, None) for id_ in (1, 2)]
        + [(3, None, None, "Q", "N", None, None)],
        sheet_rows=[
            *make_pull_rows(1, NOON, [" T", "Q\t"], ["z", "1,000"]),
            *make_pull_rows(2, NOON, ["T", "Q"], ["a", "ten"], ["A", "-1"]),
            *make_pull_rows(3, NOON, ["Q", "Q"]),
        ],
    )


EXPECTED = {
    "recent_prices": [("A", FRIDAY, 18), ("B", FRIDAY, 6)],
    "held_prices": [("A", FRIDAY, 18), ("B", FRIDAY, 6)],
    "price_history": CLOSES,
    "check_weight_sum": [(1, 3, 2, 0, 1, True), (2, 2, 2, 1, 0.9, False)],
    "asset_returns": [
        ("A", APRIL, MARCH, 1, 0.2),
        ("A", MAY, APRIL, 1, -0.25),
        ("A", JUNE, MAY, 1, 1),
        ("B", MAY, MARCH, 2, 0.25),
        ("B", JUNE, MAY, 1, 0.2),
    ],
    "complete_periods": [
        (1, MARCH, False),
        (1, APRIL, False),
        (1, MAY, False),
        (1, JUNE, True),
    ],
    "weighted_returns": [(1, "A", JUNE, 0.5, 1, 0.5), (1, "B", JUNE, 0.5, 0.2, 0.1)],
    "history_coverage": [(1, 2, 4, 1, "B", 2)],
    "sector_factors": [
        (APRIL, "TECH", 1, 0.2, 0),
        (MAY, "TECH", 1, -0.25, 0),
        (JUNE, "TECH", 2, 0.6, 0),
    ],
    "position_changes": [
        (1, FRIDAY, "A", THURSDAY, 5, 3, "reduced"),
        (1, FRIDAY, "B", THURSDAY, 0, 1, "opened"),
    ],
    "upsert_position_snapshots": [
        (1, THURSDAY, 1, "A", 5, None, None),
        (1, THURSDAY, 2, "C", None, None, None),
        (1, FRIDAY, 3, "Z", 1000, None, None),
        (2, FRIDAY, 1, "A", 1, None, "Tech"),
        (2, FRIDAY, 2, "B", 7, None, "TECH"),
    ],
    "trim_headers": [
        (id_, NOON, column_no, header)
        for id_, headers in enumerate(["TQ", "TQ", "QQ"], 1)
        for column_no, header in enumerate(headers, 1)
    ],
    "sheet_column_violations": [
        (3, NOON, "name", "absent", "N"),
        (3, NOON, "shares", "repeated", "Q"),
        (3, NOON, "ticker", "unmapped", None),
    ],
    "sheet_row_violations": [
        (2, NOON, 3, "bad_shares", "A", "ten"),
        (2, NOON, 5, "duplicate_ticker", "A", "-1"),
        (2, NOON, 5, "negative_shares", "A", "-1"),
    ],
    "sector_exposure": [
        (1, "TECH", 1, 54, 0.9, 0.95),
        (1, "UNKNOWN", 1, 6, 0.1, 0.05),
        (2, "TECH", 2, 60, 1, 0.95),
    ],
    "ticker_exposure": [("A", 2, 4, 72, 1, 0.004), ("B", 2, 8, 48, 2, 0.008)],
    "rebalance_to_target": [(1, "A", 3, 0.9, 0.5, 30 / 18), (1, "B", 1, 0.1, 0.5, 5)],
    "universe_reconciliation": [
        (1, "B", "not_listed", True),
        (1, "X", "not_held", False),
        (2, "A", "not_listed", False),
        (2, "B", "not_listed", False),
    ],
    "watchlist_performance": [
        (1, "B", FRIDAY, 6, 0.2, 0.5, None, None),
        (1, "OLD", FIRST_DAY, 1, 0, 0, 0, 1),
    ],
    "approx_similar_portfolios": [(1, 2, 2, 1)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, club, name):
    assert_rows(QUERIES[name](spark, club), EXPECTED[name])


def test_annualized_volatility_is_twice_the_only_nonzero_return_in_window(
    spark, tmp_path
):
    # One 10% return and 62 zero returns have a variance of 0.01 / 63, and 252 / 63 is 4.
    days = [MARCH + timedelta(n) for n in range(65)]
    bars = [make_bar("A", day, 10 if day == MARCH else 11) for day in days]
    actual_df = QUERIES["daily_returns_volatility"](
        spark, write_dataset(tmp_path, price_bars=bars)
    )
    expected = zip(
        days, [10] + [11] * 64, [None, 0.1] + [0] * 63, [None] * 63 + [0.2, 0]
    )
    assert_rows(actual_df, [("A", *row) for row in expected])
