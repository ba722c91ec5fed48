"""Tests that backtests match a share-based simulation, even for portfolios split across tasks."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from folioforge.functions import packed_series
from folioforge.operators import backtest
from folioforge.plans.catalog import QUERIES
from folioforge.plans.tables import AS_OF, Tables
from tests.compare import assert_rows, run_sql
from tests.tables import make_bar, write_dataset


def _reference_backtest(target_weights, prices, month_ends, policy):
    shares = target_weights / prices.iloc[0].to_numpy()
    drifts = [0.0]
    turnovers = []
    for day, day_prices in zip(prices.index[1:], prices.to_numpy()[1:]):
        total_value = shares @ day_prices
        drifts.append(
            round(abs(shares * day_prices / total_value - target_weights).sum() / 2, 9)
        )
        if {"never": False, "monthly": day in month_ends, "drift": drifts[-1] > 0.05}[
            policy
        ]:
            shares = target_weights * total_value / day_prices
            turnovers.append(drifts[-1])
    return (
        prices.index[0],
        len(turnovers),
        sum(turnovers),
        shares @ prices.iloc[-1],
        max(drifts),
    )


@pytest.mark.parametrize("block_size", [2_000, 3])
def test_all_policies_match_reference_on_edge_case_data(spark, awkward_dir, block_size):
    closes = run_sql("clean_prices_daily", awkward_dir).to_pandas()
    in_window = closes.trade_date.between(date(2020, 6, 30), AS_OF, inclusive="left")
    closes = closes[in_window & (closes.close > 0)]
    pivoted_closes = closes.pivot(
        index="trade_date", columns="ticker", values="close"
    ).ffill()
    month_ends = set({day.replace(day=1): day for day in pivoted_closes.index}.values())
    expected = []
    for id_, portfolio in (
        run_sql("net_weights", awkward_dir).to_pandas().groupby("portfolio_id")
    ):
        holdings = portfolio[portfolio.weight != 0]
        prices = pivoted_closes.reindex(columns=holdings.ticker).dropna()
        target_weights = holdings.weight.to_numpy() / holdings.weight.sum()
        for policy in (
            ("never", "monthly", "drift")
            if target_weights.min() > 0 and len(prices)
            else ()
        ):
            expected.append(
                (
                    id_,
                    policy,
                    *_reference_backtest(target_weights, prices, month_ends, policy),
                )
            )

    tables = Tables(spark, awkward_dir)
    assert len(expected) > 30
    assert_rows(
        backtest.run_backtest(tables.mixes, tables.bars, AS_OF, block_size), expected
    )


def test_price_reversal_yields_gain_only_with_rebalancing(spark, tmp_path):
    days = [date(2025, 1, 30), date(2025, 1, 31), date(2025, 2, 3)]
    bars = [make_bar("A", day, close) for day, close in zip(days, (1.0, 3.0, 1.0))]
    weights = [
        (1, "A", 0.5),
        (1, "B", 0.5),
        (2, "A", 1.5),
        (2, "B", -0.5),
        (3, "NEVER", 1.0),
    ]
    data_dir = write_dataset(
        tmp_path,
        price_bars=[*bars, make_bar("B", days[0], 7.0)],
        portfolio_weights=weights,
    )
    assert_rows(
        QUERIES["backtest_rebalancing"](spark, data_dir),
        [
            (1, "never", days[0], 0, 0.0, 1.0, 0.25),
            (1, "monthly", days[0], 2, 0.5, 4 / 3, 0.25),
            (1, "drift", days[0], 2, 0.5, 4 / 3, 0.25),
        ],
    )


def test_packed_series_round_trip_is_bit_exact():
    series = np.array(
        [
            [101.25, 99.07, 99.07, 0.01, 4e6],
            [3.0, 2.0, 1.0, 0.0, -7.0],
            [1.0, 2.0, -0.0, 3.0, 4.0],
            [0.1 + 0.2, 1 / 3, 5e-324, 1.0, 2.5],
            [1.7e308, -1.7e308, np.nan, np.inf, 1.0],
        ]
    )
    assert (
        packed_series.unpack_series([*map(packed_series.pack, series)]).tobytes()
        == series.tobytes()
    )
