"""Test sketch error bounds, money-weighted returns and rebalancing constraints."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from folioforge import schemas
from folioforge.operators import price_quality, rebalancing, snapshots, track_record
from folioforge.operators.least_squares import BETAS
from folioforge.operators.rebalancing import TradingLimits
from folioforge.plans.catalog import QUERIES
from folioforge.plans.tables import Tables
from tests.compare import run_sql
from tests.tables import make_bar


def _assert_quantiles(row, values):
    sorted_values, n = np.sort(values), len(values)
    assert row.n_returns == n
    for name, q in price_quality.RETURN_QUANTILES.items():
        min_rank = max(math.floor((q - 0.001) * n), 1)
        max_rank = min(math.ceil((q + 0.001) * n) + 1, n)
        assert sorted_values[min_rank - 1] <= row[name] <= sorted_values[max_rank - 1]


def test_return_quantiles_on_edge_case_data(spark, awkward_dir):
    daily_returns = run_sql("daily_returns_volatility", awkward_dir).to_pandas()
    daily_returns = daily_returns.dropna(subset="daily_return")
    by_month = daily_returns.groupby(
        daily_returns.trade_date.map(lambda day: day.replace(day=1))
    ).daily_return
    result = QUERIES["approx_return_quantiles"](spark, awkward_dir).collect()
    assert len(result) == len(by_month)
    for row in result:
        _assert_quantiles(row, by_month.get_group(row.period))


def test_return_quantiles_stay_within_error_bound_when_sketches_merge(spark):
    returns = spark.range(0, 400_000, 1, 16).selectExpr(
        "DATE '2025-01-02' AS trade_date",
        "if(id % 3 = 0, 0, tan(id) + id / 1e5) AS daily_return",
    )
    _assert_quantiles(
        price_quality.compute_return_quantiles(returns).first(),
        returns.toArrow()["daily_return"],
    )


def test_holder_counts_on_edge_case_data(spark, awkward_dir):
    positions = run_sql("stored_positions", awkward_dir).to_pandas()
    positions = positions[positions.ticker.fillna("") != ""]
    positions["quarter"] = pd.PeriodIndex(
        positions.snapshot_date, freq="Q"
    ).start_time.date
    expected = [
        (
            ticker,
            quarter,
            group.portfolio_id.nunique(),
            positions[
                (positions.ticker == ticker) & (positions.quarter <= quarter)
            ].portfolio_id.nunique(),
        )
        for (ticker, quarter), group in positions.groupby(["ticker", "quarter"])
    ]
    assert (
        sorted(QUERIES["approx_holder_counts"](spark, awkward_dir).collect())
        == expected
    )


def test_holder_counts_stay_within_error_bound_at_high_cardinality(spark):
    archive = spark.range(150_000).selectExpr(
        "id % 100000 AS portfolio_id",
        "if(id < 60000, DATE '2025-01-05', DATE '2025-04-05') AS snapshot_date",
        "'FUND' AS ticker",
        "1d AS shares",
    )
    counts = [
        count
        for row in sorted(snapshots.estimate_holder_counts(archive).collect())
        for count in row[2:]
    ]
    assert counts == pytest.approx([60_000, 60_000, 90_000, 100_000], rel=0.03)


def test_deposit_does_not_count_as_return(frame):
    days = [date(2021, 1, 1), date(2022, 1, 1), date(2023, 1, 1)]
    bars = [
        make_bar("A", day, close) for day, close in zip(days, [100.0, 110.0, 121.0])
    ]
    archive = [
        (1, day, 1, "A", shares, None, None) for day, shares in zip(days, [1.0, 50.0])
    ]
    result = track_record.compute_money_weighted_returns(
        frame(schemas.POSITION_SNAPSHOTS, archive),
        frame(schemas.PRICE_BARS, bars),
        days[-1],
    )
    assert result.collect() == [
        (1, days[0], 100.0, 6050.0, pytest.approx(0.1, abs=1e-8))
    ]


def test_money_weighted_returns_on_edge_case_data(spark, awkward_dir):
    daily_values = (
        run_sql("daily_portfolio_value", awkward_dir)
        .to_pandas()
        .sort_values("trade_date")
    )
    histories = {
        id_: rows
        for id_, rows in daily_values.groupby("portfolio_id")
        if len(rows) >= 2
    }
    changes = run_sql("priced_changes", awkward_dir).to_pylist()
    result = QUERIES["money_weighted_return"](spark, awkward_dir).collect()
    assert sorted(row.portfolio_id for row in result) == sorted(histories)
    assert {row.annual_rate is None for row in result} == {True, False}

    for row in result:
        first, last = (
            histories[row.portfolio_id].iloc[0],
            histories[row.portfolio_id].iloc[-1],
        )
        assert row.start_date == first.trade_date
        assert (row.start_value, row.end_value) == pytest.approx(
            (first.total_value, last.total_value)
        )
        cash_flows = [
            (first.trade_date, first.total_value),
            (last.trade_date, -last.total_value),
        ]
        cash_flows += [
            (change["snapshot_date"], change["amount"] or 0)
            for change in changes
            if change["portfolio_id"] == row.portfolio_id
            and first.trade_date < change["snapshot_date"] <= last.trade_date
        ]
        years = np.array([(last.trade_date - day).days / 365 for day, _ in cash_flows])
        amounts = np.array([amount for _, amount in cash_flows])
        has_root = (amounts @ 0.01**years) * (amounts @ 11**years) < 0
        assert has_root == (row.annual_rate is not None)
        if has_root:
            residual_below, residual_above = (
                amounts @ (1 + row.annual_rate + step) ** years
                for step in (-1e-7, 1e-7)
            )
            assert residual_below * residual_above <= 0


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_proportional_rebalance_respects_all_limits(spark, request, data):
    data_dir = request.getfixturevalue(data)
    tolerance = 1e-9
    trades = QUERIES["proportional_rebalance"](spark, data_dir).toPandas()
    portfolio_ids = spark.createDataFrame(trades[["portfolio_id"]].drop_duplicates())
    limits = TradingLimits().unless_set(
        portfolio_ids, Tables(spark, data_dir).trading_limits
    )
    limits = limits.toPandas().set_index("portfolio_id").sort_index()
    assert len(trades) == run_sql("rebalance_to_target", data_dir).num_rows
    trades = trades.merge(
        run_sql("ticker_factor_betas", data_dir).to_pandas(), how="left"
    )
    trade_weight = trades.new_weight - trades.current_weight
    target_delta = trades.target_weight - trades.current_weight
    group_key = trades.portfolio_id

    assert (trades.trade_shares % 1 == 0).all()
    assert (trade_weight * target_delta >= 0).all() and (
        trade_weight.abs() <= target_delta.abs() + tolerance
    ).all()
    assert (
        (-trade_weight)
        .groupby(group_key)
        .sum()
        .between(-tolerance, limits.max_idle_cash + tolerance)
        .all()
    )
    assert (
        (-trade_weight.clip(upper=0)).groupby(group_key).sum()
        <= limits.max_turnover + tolerance
    ).all()
    sector_weights = trades.groupby(["portfolio_id", "sector"])[
        ["current_weight", "new_weight"]
    ].sum()
    sector_caps = sector_weights.join(limits)[
        ["current_weight", "max_sector_weight"]
    ].max(axis=1)
    assert (sector_weights.new_weight <= sector_caps + tolerance).all()
    beta_shifts = trades[list(BETAS)].mul(trade_weight, axis=0).groupby(group_key).sum()
    assert (beta_shifts.abs().max(axis=1) <= limits.max_beta_shift + tolerance).all()
    assert trades.limited_by.notna().all()
    assert (trade_weight != 0).groupby(group_key).any().mean() > 0.5


def test_each_limit_is_enforced_and_reported_as_binding_constraint(frame):
    # Each case: (turnover, sector weight, beta shift, idle cash) limits, price of C, expected result.
    cases = [
        ((None, math.nan, -1, None), 10, ([-50, 30, 20], "target")),
        ((25, 1, 9, 0.01), 10, ([-25, 15, 10], "turnover")),
        ((0, 1, 9, 0.01), 10, ([0, 0, 0], "turnover")),
        ((1, 0.1, 9, 0.015), 10, ([-31, 10, 20], "sector_weight")),
        ((1, 1, 0.355, 0.015), 10, ([-35, 21, 14], "beta_shift")),
        ((1, 1, 9, 0.025), 500, ([-5, 3, 0], "idle_cash")),
    ]
    targets = frame(
        """portfolio_id bigint, ticker string, current_shares double, current_weight double,
        target_weight double, price double""",
        [
            (id_, *position)
            for id_, (_, price, _) in enumerate(cases)
            for position in [
                ("A", 100, 1, 0.5, 10),
                ("B", 0, 0, 0.3, 10),
                ("C", 0, 0, 0.2, price),
            ]
        ],
    ).selectExpr("*", "1000d AS total_value")
    sectors = frame("ticker string, known_sector string", [("B", "TECH")])
    betas = frame(
        "ticker string, beta_mkt double, beta_smb double, beta_hml double",
        [("A", 1, 0, 0)],
    )
    limit_overrides = frame(
        schemas.TRADING_LIMITS, [(id_, *case[0]) for id_, case in enumerate(cases)]
    )
    trades = rebalancing.compute_constrained_trades(
        targets, sectors, betas, limit_overrides, TradingLimits(1, 1, 9)
    )
    by_portfolio = trades.orderBy("ticker").toPandas().groupby("portfolio_id")
    actual = [
        (rows.trade_shares.tolist(), rows.limited_by.iloc[0])
        for _, rows in by_portfolio
    ]
    assert actual == [expected for *_, expected in cases]
