"""Tests that compare queries on two small synthetic datasets with hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta
from math import nan, sqrt

import pytest

from folioforge.functions.dates import add_months
from folioforge.operators.least_squares import TERMS
from folioforge.plans.catalog import QUERIES
from tests.compare import assert_rows
from tests.tables import make_bar, utc, write_dataset

MON, TUE, WED, THU, FRI = (date(2025, 6, day) for day in range(23, 28))
AS_OF = date(2025, 6, 30)
MARCH, APRIL, MAY = (date(2025, month, 1) for month in (3, 4, 5))


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    """Write a dataset with one week of prices and positions.

    A closes at 10, 11, 12, 9, 10 and B at 20, missing, missing, 20, 25. C's only close is 5 on
    Monday. A's Wednesday close is first reported as 13 and corrected on Friday. Portfolio 1 holds
    10 A on Monday, 15 A on Wednesday, and 3 A and 2 B on Friday. Portfolio 2 has invalid rows.
    """
    bars = [
        make_bar("A", *quote)
        for quote in zip((MON, TUE, WED, THU, FRI), (10, 11, 13, 9, 10))
    ]
    bars += [
        make_bar("A", WED, 12, utc(FRI)),
        make_bar("C", MON, 5),
        make_bar("C", FRI, None),
    ]
    bars += [
        make_bar("B", MON, 20),
        make_bar("B", TUE, nan),
        make_bar("B", THU, 20),
        make_bar("B", FRI, 25),
    ]
    bars += [("B", THU, 1.0, 2.0, 1.0, 0.0, 1, utc(THU, 1))]
    positions = [
        (1, MON, 1, "A", 10),
        (1, WED, 1, "A", 15),
        (1, FRI, 1, " a", 3),
        (1, FRI, 4, "B", 2),
    ]
    positions += [
        (2, FRI, 1, "b", -1),
        (2, FRI, 2, " ", 1),
        (2, FRI, 3, "B", 2),
        (2, FRI, 4, "C", 1),
    ]
    releases = [
        ("S", MARCH, date(2025, 3, 31), "1"),
        ("S", APRIL, date(2025, 5, 2), " 2.5"),
        ("S", MARCH, date(2025, 5, 9), "7"),
        ("S", APRIL, date(2025, 6, 2), "."),
        ("S", APRIL, date(2025, 7, 2), "9"),
    ]
    lines = [
        "",
        "",
        "",
        ",Mkt-RF,SMB,HML,RF",
        *(f"20250{m},{m},0,-1,0.5" for m in (3, 4, 5)),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("week"),
        price_bars=bars,
        position_snapshots=[(*row, ' x,"y"\n', "") for row in positions],
        portfolios=[(1, "Growth", None, None, None, None, None)],
        universe_rows=[
            (1, "a", "holding"),
            (1, "A ", "HOLDING"),
            (1, "A", "Benchmark"),
        ],
        macro_observations=releases,
        factor_lines=enumerate(lines),
    )


EXPECTED_WEEK_RESULTS = {
    "held_tickers": [("A", 1, 1), ("B", 2, 2), ("C", 1, 3)],
    "last_valid_close": [("A", FRI, 10, 0), ("B", FRI, 25, 0), ("C", MON, 5, 4)],
    "factor_head_tail": [
        (side, month, month.month / 100, 0, -0.01, 0.005)
        for side in ("head", "tail")
        for month in (MARCH, APRIL, MAY)
    ],
    "stored_position_violations": [
        (2, FRI, 1, "negative_shares", "B"),
        (2, FRI, 2, "blank_ticker", None),
        (2, FRI, 3, "duplicate_ticker", "B"),
    ],
    "publish_clean_tables": [
        ("prices_daily", 9, 3, MON, FRI),
        ("holdings", 2, 2, FRI, FRI),
        ("universe", 2, 1, None, None),
        ("macro", 2, 1, MARCH, APRIL),
    ],
    "export_positions_current": [
        (1, 1, AS_OF, "A", 3, FRI, 10, 30, 0.375, ' x,"y"\n', None),
        (1, 4, AS_OF, "B", 2, FRI, 25, 50, 0.625, ' x,"y"\n', None),
    ],
    "export_portfolio_summary": [(1, "Growth", AS_OF, FRI, 2, 80, 0.625)],
    # A fell 25% on Thursday, and the position in A has a market value of 30.
    "value_at_risk": [(1, 5, 80, 7.5, 7.5, 7.5)],
    "daily_portfolio_value": [
        (1, MON, MON, 100, 1, 0, 0),
        (1, TUE, MON, 110, 1, 0, 0),
        (1, WED, WED, 180, 1, 0, 0),
        (1, THU, WED, 135, 1, 0, 0),
        (1, FRI, FRI, 80, 2, 0, 0),
        (2, FRI, FRI, 30, 2, 1, 0),
    ],
    # Only A is held overnight, and its last close equals its first.
    "realised_returns": [(1, date(2025, 6, 1), 4, 1.0)],
    # Bought 5 A at 12 and 2 B at 25, sold 12 A at 10; the snapshots are worth 100, 180 and 80.
    "portfolio_turnover": [(1, 2025, 3, 0, 110, 120, 110 / 120)],
    "valuation_restatements": [(1, WED, 0, 1, 195, 180)],
    "position_intervals": [
        (1, "A", MON, WED, 10),
        (1, "A", WED, FRI, 15),
        (1, "A", FRI, None, 3),
        (1, "B", FRI, None, 2),
        (2, "B", FRI, None, 1),
        (2, "C", FRI, None, 1),
    ],
    "lot_gains": [
        (1, "A", MON, FRI, True, 10, 100, 100, 0),
        (1, "A", WED, FRI, True, 2, 24, 20, -4),
        (1, "A", WED, AS_OF, False, 3, 36, 30, -6),
        (1, "B", FRI, AS_OF, False, 2, 50, 50, 0),
        (2, "B", FRI, AS_OF, False, 1, 25, 25, 0),
        (2, "C", FRI, AS_OF, False, 1, 5, 5, 0),
    ],
    "price_gaps": [("B", TUE, WED, 2, 20, 20)],
    "price_bar_violations": [
        ("B", THU, utc(THU, 1), "below_low", 0, 1, 2, False),
        ("B", THU, utc(THU, 1), "non_positive_close", 0, 1, 2, False),
    ],
    "clean_macro_series": [
        ("S", MARCH, 7, date(2025, 5, 9), 2),
        ("S", APRIL, None, date(2025, 6, 2), 2),
    ],
    "macro_known_by_month": [
        ("S", MARCH, MARCH, date(2025, 3, 31), 1),
        ("S", APRIL, MARCH, date(2025, 3, 31), 1),
        ("S", MAY, APRIL, date(2025, 5, 2), 2.5),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_WEEK_RESULTS)
def test_query_matches_expected_on_one_week_dataset(spark, week, name):
    assert_rows(QUERIES[name](spark, week), EXPECTED_WEEK_RESULTS[name])


def test_price_outliers_flags_single_spike(spark, tmp_path):
    # The median return and the median absolute deviation (MAD) are both 1%.
    close, bars = 100.0, []
    for day, daily_return in enumerate([0, -0.01, 0, 0.01, 0.02, 0.5]):
        close *= 1 + daily_return
        bars.append(make_bar("A", MON + timedelta(day), close))
    outliers_df = QUERIES["price_outliers"](
        spark, write_dataset(tmp_path, price_bars=bars)
    )
    assert_rows(outliers_df, [("A", bars[-1][1], close, 0.5, 49 / 1.4826)])


MONTHS = [add_months(date(2022, 7, 1), n) for n in range(32)]


def _orthogonal_sign(month_index, pattern):
    """Return a Walsh function value (+1 or -1).

    Patterns 1 to 7 are orthogonal over any eight consecutive months.
    """
    return (-1) ** (month_index & pattern).bit_count()


@pytest.fixture(scope="module")
def square_waves(tmp_path_factory):
    """Write a 32-month dataset with orthogonal factor returns and a zero risk-free rate.

    Factor returns are 2% times patterns 1, 2 and 4. Each ticker's return is 1% alpha, plus its
    beta-weighted factor returns, plus a residual of 1% times pattern 7.
    Portfolio 1 holds only ONE and is benchmarked against NIL. Portfolio 2 is half ONE, half NIL.
    """
    loadings = {"NIL": (0, 0, 0), "ONE": (1, 0, 0), "TWO": (2, 0, 0)}
    loadings |= {"S": (0, 1, 0), "H": (0, 0, 1)}
    factor_returns = [
        [0.02 * _orthogonal_sign(n, pattern) for pattern in (1, 2, 4)]
        for n in range(32)
    ]
    bars, releases, level = [], [], 0
    for ticker, betas in loadings.items():
        bars.append(make_bar(ticker, date(2022, 6, 1), close := 100.0))
        for n, month in enumerate(MONTHS):
            close *= (
                1.01
                + sum(b * ret for b, ret in zip(betas, factor_returns[n]))
                + 0.01 * _orthogonal_sign(n, 7)
            )
            bars.append(make_bar(ticker, month, close))
    for n, month in enumerate([date(2022, 6, 1), *MONTHS], -1):
        level += 3 * _orthogonal_sign(n, 1) - 4 * _orthogonal_sign(n, 2)
        releases.append(("S", month, month, str(level)))
    lines = ["", "", "", ",Mkt-RF,SMB,HML,RF", "202206,5,0,0,1"]
    for month, month_returns in zip(MONTHS, factor_returns):
        lines.append(
            f"{month:%Y%m},{','.join(str(100 * ret) for ret in month_returns)},0"
        )
    return write_dataset(
        tmp_path_factory.mktemp("square_waves"),
        price_bars=bars,
        factor_lines=enumerate(lines),
        macro_observations=releases,
        portfolio_weights=[(1, "ONE", 1.0), (2, "ONE", 0.5), (2, "NIL", 0.5)],
        universe_rows=[(1, "NIL", "BENCHMARK")],
        position_snapshots=[
            (1, date(2022, 6, 1), *position, None, None)
            for position in [(1, "TWO", 3), (2, "S", 1)]
        ],
    )


def _expected_newey_west_error(pattern, amplitude):
    """Compute the expected Newey-West standard error of one coefficient.

    With orthogonal regressors, it depends only on the autocovariances of that term's score.
    """
    score = [_orthogonal_sign(n, pattern ^ 7) for n in range(32)]
    weighted_autocov = sum(
        (1 - j / 4) * sum(a * b for a, b in zip(score, score[j:])) for j in (1, 2, 3)
    )
    return 0.01 / amplitude * sqrt(32 + 2 * weighted_autocov) / 32


EXPECTED_SQUARE_WAVE_RESULTS = {
    "rolling_factor_betas": [
        (id_, MONTHS[n - 1], n, 0.01, beta, 0, 0)
        for id_, beta in [(1, 1), (2, 0.5)]
        for n in (24, 32)
    ],
    "factor_model_holdout": [
        (1, 24, 8, 0.01, 0.01, sqrt(5e-4)),
        (2, 24, 8, 0.01, 0.01, sqrt(2e-4)),
    ],
    "factor_model_hac_errors": [
        (id_, term, coef, _expected_newey_west_error(pattern, 0.02 if pattern else 1))
        for id_, beta in [(1, 1), (2, 0.5)]
        for term, coef, pattern in zip(TERMS, (0.01, beta, 0, 0), (0, 1, 2, 4))
    ],
    # Each cross-sectional regression fits exactly, so it recovers that month's factor returns.
    "factor_premia": [
        ("const", 32, 0.01, 0.01 / sqrt(31), sqrt(31)),
        *((term, 32, 0, 0.02 / sqrt(31), 0) for term in ("mkt_rf", "smb", "hml")),
    ],
    "fill_missing_returns": [
        (ticker, date(2022, 6, 1), 0.02 + 0.05 * beta, True)
        for ticker, beta in [("NIL", 0), ("ONE", 1), ("S", 0), ("H", 0), ("TWO", 2)]
    ],
    "benchmark_comparison": [(1, "NIL", 32, 0, 0.02 * sqrt(12 * 32 / 31), 0, 1)],
    # The covariance with portfolio 2's return is 3 for ONE and 1 for NIL, in squared percent.
    "risk_contributions": [
        (1, "ONE", 1, 0.01, 1),
        (2, "NIL", 0.5, 0.005, 0.25),
        (2, "ONE", 0.5, 0.005, 0.75),
    ],
    # Percentage returns repeat every eight months: 4, -2, 2, 0, 2, 0, 4, -2 for portfolio 1
    # and 3, -1, 1, 1, 1, 1, 3, -1 for portfolio 2.
    "performance_summary": [
        (
            id_,
            32,
            growth**8,
            volatility * sqrt(12),
            0.01 * sqrt(12) / volatility,
            drawdown,
            MONTHS[1],
        )
        for id_, growth, volatility, drawdown in [
            (1, 1.04 * 0.98 * 1.02, sqrt(5e-4 * 32 / 31), 0.02),
            (2, 1.03 * 0.99 * 1.01**2, sqrt(2e-4 * 32 / 31), 0.01),
        ]
    ],
    "macro_factor_correlations": [("S", 32, 0.6, -0.8, 0)],
    "factor_exposure_history": [(1, date(2022, 6, 1), 1, 1.5, 0.25, 0)],
    "factor_attribution": [
        (id_, month, 0.01 + market + residual, 0.01, market, 0, 0, residual)
        for id_ in (1, 2)
        for n, month in enumerate(MONTHS)
        for market, residual in [
            (0.02 * _orthogonal_sign(n, 1) / id_, 0.01 * _orthogonal_sign(n, 7))
        ]
    ],
}


@pytest.mark.parametrize("name", EXPECTED_SQUARE_WAVE_RESULTS)
def test_query_matches_expected_on_square_wave_dataset(spark, square_waves, name):
    result_df = QUERIES[name](spark, square_waves)
    if name == "rolling_factor_betas":
        # The residual is orthogonal to the factors only over complete eight-month cycles.
        assert result_df.count() == 2 * 9
        result_df = result_df.filter("n_obs % 8 = 0")
    assert_rows(result_df, EXPECTED_SQUARE_WAVE_RESULTS[name])


def test_tied_alphas_have_same_rank_and_q_value(spark, square_waves):
    # Both have t = sqrt(28) with 28 degrees of freedom, so the p-value reduces to a finite sum.
    term, series_sum = 1.0, 0.0
    for k in range(14):
        series_sum = series_sum + term
        term = term * (2 * k + 1) / (2 * k + 2) / 2
    p_value = 1 - series_sum / sqrt(2)
    result_df = QUERIES["alpha_screen"](spark, square_waves)
    assert_rows(result_df, [(id_, 0.01, p_value, 1, p_value, True) for id_ in (1, 2)])
