"""Tests that large jobs limit shuffle and broadcast volume and keep task sizes bounded."""

from __future__ import annotations

import shutil
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from folioforge import schemas
from folioforge.jobs import clean_tables
from folioforge.operators import rebalancing, skew
from folioforge.plans.catalog import QUERIES
from tests.compare import assert_same_table, run_sql
from tests.scans import collect_plan_metrics, rows_broadcast, rows_shuffled
from tests.tables import make_bar, utc, write_dataset

N_TICKERS, N_DAYS, N_PORTFOLIOS = 20, 300, 100
N_BARS = (N_TICKERS + 1) * N_DAYS
N_HOLDINGS = N_TICKERS * N_PORTFOLIOS


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Write a dataset where every portfolio holds every ticker and all T0 closes are corrected."""
    days = [date(2025, 6, 27) - timedelta(3 * n) for n in range(N_DAYS)]
    bars = [
        make_bar(f"T{t}", day, (5_000 + (t + 3) * n * n % 701) / 100)
        for t in range(N_TICKERS)
        for n, day in enumerate(days)
    ]
    holdings = [(id_, t) for id_ in range(N_PORTFOLIOS) for t in range(N_TICKERS)]
    return write_dataset(
        tmp_path_factory.mktemp("market"),
        price_bars=[
            *bars,
            *(make_bar("T0", day, 40.0 + day.day, utc(day, 23)) for day in days),
        ],
        portfolio_weights=[(id_, f"T{t}", 1 / N_TICKERS) for id_, t in holdings],
        position_snapshots=[
            (id_, days[1], t, f"T{t}", 1.0 + (id_ + 7 * t) % 31, None, f"S{t % 3}")
            for id_, t in holdings
        ],
    )


@pytest.fixture
def watch_writes(monkeypatch):
    """Return a function that records the query metrics of subsequent Parquet writes in a list."""

    def start_recording(get_metrics):
        metrics = []
        original_write = DataFrameWriter.parquet

        def write_with_metrics(writer, *args, **kwargs):
            metrics.extend(get_metrics(writer._df))
            original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
        return metrics

    return start_recording


def test_clean_prices_daily_shuffles_bars_once(
    spark, market, watch_writes, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    shuffle_counts = watch_writes(rows_shuffled)
    stored_df = QUERIES["clean_prices_daily"](spark, market)
    assert shuffle_counts == [N_BARS]
    assert_same_table(stored_df, run_sql("clean_prices_daily", market))


def test_backtest_shuffles_under_four_bytes_per_holding_per_day(spark, market):
    result_df = QUERIES["backtest_rebalancing"](spark, market)
    assert (
        sum(collect_plan_metrics(result_df, "ShuffleExchangeExec", "dataSize"))
        < 4 * N_HOLDINGS * N_DAYS
    )
    assert len(result_df.collect()) == 3 * N_PORTFOLIOS


def test_weighted_returns_avoids_shuffling_monthly_rows(spark, market, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = QUERIES["weighted_returns"](spark, market)
    expected = run_sql("weighted_returns", market)
    assert max(rows_shuffled(result_df)) < expected.num_rows / 10
    assert_same_table(result_df, expected)


def test_price_file_ingestion_shuffles_bars_once(spark, market, tmp_path, watch_writes):
    (landing_dir := tmp_path / "delivered").mkdir()
    shutil.copy(f"{market}/price_bars.parquet", landing_dir)
    shuffle_counts = watch_writes(rows_shuffled)
    report_df = clean_tables.ingest_price_files(spark, str(landing_dir), str(tmp_path))
    assert N_BARS <= sum(shuffle_counts) < N_BARS + 10
    assert report_df.collect() == [
        ("price_bars.parquet", "ok", [], N_BARS, N_TICKERS * N_DAYS)
    ]
    stored_df = spark.read.parquet(f"{tmp_path}/{clean_tables.PRICES_DAILY}").drop(
        "month"
    )
    assert_same_table(stored_df, run_sql("clean_prices_daily", market))


def test_constrained_trades_do_not_shuffle_candidate_paces(
    spark, frame, watch_writes, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10_000)
    # Each portfolio's target replaces its OLD tickers with NEW ones. The last is the largest.
    tickers_per_side = [*[N_TICKERS // 2] * (N_PORTFOLIOS - 1), N_TICKERS]
    targets_df = frame(
        """portfolio_id bigint, ticker string, current_shares double, current_weight double,
        target_weight double, price double, total_value double""",
        [
            (
                id_,
                f"{side}{t}",
                is_held * 1e6 / n,
                is_held / n,
                (1 - is_held) / n,
                1.0,
                1e6,
            )
            for id_, n in enumerate(tickers_per_side)
            for side, is_held in (("OLD", 1), ("NEW", 0))
            for t in range(n)
        ],
    )
    sectors_df = frame("ticker string, known_sector string", [("OLD0", "ENERGY")])
    betas_df = frame(
        "ticker string, beta_mkt double, beta_smb double, beta_hml double",
        [(f"NEW{t}", 1, 0, 0) for t in range(N_TICKERS)],
    )
    limits = frame(schemas.TRADING_LIMITS, []), rebalancing.TradingLimits(1, 1, 0.3)
    monkeypatch.setattr(rebalancing, "LANE_SIZE", N_TICKERS)
    shuffle_counts = watch_writes(rows_shuffled)
    trades_df = rebalancing.compute_constrained_trades(
        targets_df, sectors_df, betas_df, *limits, pace_tolerance=0.01
    )
    assert max(shuffle_counts) <= 2 * sum(tickers_per_side)
    paces_df = trades_df.selectExpr("round(pace, 12)", "limited_by").distinct()
    assert paces_df.collect() == [(76 / 256, "beta_shift")]


def test_price_stream_shuffles_backlog_once(spark, market, watch_writes):
    shuffle_counts = watch_writes(rows_shuffled)
    stored_df = QUERIES["stream_prices_daily"](spark, market)
    assert shuffle_counts == [N_BARS]
    assert_same_table(stored_df, run_sql("stream_prices_daily", market))


def test_valuation_stream_does_not_broadcast_prices_or_holdings(
    spark, market, watch_writes, monkeypatch
):
    monkeypatch.setattr("folioforge.streaming.prices.BROADCAST_MARKS_BYTES", 0)
    broadcast_counts = watch_writes(rows_broadcast)
    values_df = QUERIES["stream_portfolio_value"](spark, market)
    # Only each portfolio's latest snapshot date is broadcast, once at startup.
    assert sum(broadcast_counts) <= N_PORTFOLIOS
    assert_same_table(values_df, run_sql("stream_portfolio_value", market))


def test_value_at_risk_scales_partitions_with_row_count(
    spark, market, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2_000)
    result_df = QUERIES["value_at_risk"](spark, market)
    partition_counts = collect_plan_metrics(
        result_df, "ShuffleExchangeExec", "numPartitions"
    )
    assert (
        max(
            n_rows / n_partitions
            for n_rows, n_partitions in zip(rows_shuffled(result_df), partition_counts)
        )
        < 2_500
    )
    assert_same_table(result_df, run_sql("value_at_risk", market))
