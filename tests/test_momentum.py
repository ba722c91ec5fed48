"""Tests for momentum deciles on synthetic market data with known regression results."""

from __future__ import annotations

from datetime import date
from itertools import accumulate, product

from folioforge.functions.dates import add_months
from folioforge.plans.catalog import QUERIES
from tests.compare import assert_rows
from tests.tables import make_bar, write_dataset

# Over eight months the three factors take every combination of signs. The factors and the product
# of their signs are therefore zero-mean and uncorrelated, so that product is a pure residual.
SIGNS = list(product((1, -1), repeat=3))
FIRST_CLOSE = date(2023, 9, 15)
FIRST_FACTORS = date(2024, 10, 15)


def _make_bars(ticker, start_date, monthly_returns):
    closes = accumulate(
        monthly_returns, lambda close, ret: close * (1 + ret), initial=100.0
    )
    return [
        make_bar(ticker, add_months(start_date, n), close)
        for n, close in enumerate(closes)
    ]


def _make_returns(rank):
    """Build monthly returns with alpha and residual magnitude rank / 1000 and market beta rank / 20."""
    return [rank / 1000] * 12 + [
        0.003
        + rank / 1000 * (1 + mkt * smb * hml)
        + rank / 20 * 0.02 * mkt
        + 0.005 * smb
        - 0.0025 * hml
        for mkt, smb, hml in SIGNS
    ]


def test_each_decile_fit_equals_mean_of_its_two_tickers(spark, tmp_path):
    # Ticker names sort in reverse rank order. LATE has too little history for a momentum signal.
    bars = [
        bar
        for n in range(1, 21)
        for bar in _make_bars(f"T{40 - n}", FIRST_CLOSE, _make_returns(n))
    ]
    bars += _make_bars("LATE", date(2024, 5, 15), [0.5] * 12)
    lines = ["", "", "", ",Mkt-RF,SMB,HML,RF"] + [
        f"{add_months(FIRST_FACTORS, n):%Y%m},{2 * mkt},{smb},{hml},0.3"
        for n, (mkt, smb, hml) in enumerate(SIGNS)
    ]
    data_dir = write_dataset(tmp_path, price_bars=bars, factor_lines=enumerate(lines))

    # With eight equal-magnitude residuals and four degrees of freedom, alpha's standard error is
    # half that magnitude.
    mean_ranks = {f"D{decile}": 2 * decile - 0.5 for decile in range(1, 11)}
    expected = [
        (series, 8, rank / 1000, rank / 1000, rank / 2000, rank / 20, 0.5, -0.25)
        for series, rank in mean_ranks.items()
    ]
    expected.append(("spread", 8, 0.018, 0.018, 0.009, 0.9, 0, 0))
    assert_rows(QUERIES["momentum_deciles"](spark, data_dir), expected)
