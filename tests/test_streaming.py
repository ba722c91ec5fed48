"""Test that streams match batch results regardless of order, batching, restarts and replays."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from folioforge import schemas
from folioforge.jobs.holdings import build_holdings
from folioforge.plans.tables import AS_OF
from folioforge.sources import keyed
from folioforge.streaming import feed_monitor, positions, prices
from folioforge.streaming.runner import Feed
from tests.compare import assert_same_table, run_sql
from tests.tables import make_bar, list_data_files, make_pull_rows, utc, write_table

MONDAY = date(2025, 6, 23)
TUESDAY = date(2025, 6, 24)
ARRIVAL_COLUMNS = {"price_bars": "trade_date", "sheet_rows": "pulled_at"}
# Directories that hold only per-batch staging data or the static positions read at startup.
TRANSIENT_FOLDERS = {"_staged", "marked_positions", "holders"}

# Stream name -> (input table, start(spark, source, output_dir, data_dir), output reader).
STREAMS = {
    "stream_prices_daily": (
        "price_bars",
        lambda spark, source, output_dir, _: prices.start_daily_prices(
            spark, source, output_dir
        ),
        prices.read_daily_prices,
    ),
    "stream_monthly_returns": (
        "price_bars",
        lambda spark, source, output_dir, _: prices.start_monthly_closes(
            spark, source, output_dir, AS_OF
        ),
        prices.read_monthly_returns,
    ),
    "stream_portfolio_value": (
        "price_bars",
        lambda spark, source, output_dir, data_dir: prices.start_portfolio_values(
            spark, source, f"{data_dir}/position_snapshots.parquet", output_dir, AS_OF
        ),
        prices.read_portfolio_values,
    ),
    "stream_feed_freshness": (
        "price_bars",
        lambda spark, source, output_dir, _: feed_monitor.start_freshness(
            spark, source, output_dir
        ),
        feed_monitor.read_freshness,
    ),
    "stream_price_revision_alerts": (
        "price_bars",
        lambda spark, source, output_dir, _: feed_monitor.start_revision_alerts(
            spark, source, output_dir
        ),
        feed_monitor.read_revision_alerts,
    ),
    "stream_sync_positions": (
        "sheet_rows",
        lambda spark, source, output_dir, data_dir: positions.start_positions(
            spark, source, f"{data_dir}/portfolios.parquet", output_dir
        ),
        lambda spark, output_dir: positions.read_positions(spark, output_dir).drop(
            "row_no"
        ),
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_overlapping_batches_with_restarts_and_replays(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    table_name, start_stream, read_output = STREAMS[name]
    rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()

    def ingest_batch(file_name, batch):
        pq.write_table(batch, input_dir / file_name)
        start_stream(
            spark, Feed(str(input_dir)), str(output_dir), awkward_dir
        ).awaitTermination()

    def delete_commit(batch_id):
        """Delete a batch's commit file to force a replay, simulating a crash just before commit."""
        for commit_file in output_dir.glob(f"_streams/*/commits/*{batch_id}*"):
            commit_file.unlink()

    def list_persistent_files():
        return {
            path
            for path in list_data_files(output_dir)
            if not TRANSIENT_FOLDERS & set(path.parts)
        }

    latest_index = pc.sort_indices(rows, [(ARRIVAL_COLUMNS[table_name], "descending")])[
        0
    ].as_py()
    remaining_rows = pa.concat_tables(
        [rows.slice(0, latest_index), rows.slice(latest_index + 1)]
    )
    ingest_batch("first.parquet", remaining_rows.slice(len(rows) // 2))
    delete_commit(0)
    ingest_batch("second.parquet", remaining_rows.slice(0, len(rows) * 6 // 10))
    files_before = list_persistent_files()
    delete_commit(1)
    monkeypatch.setattr(keyed, "MAX_CHANGE_SHARE", 100)
    ingest_batch("third.parquet", rows.slice(latest_index, 1))
    assert_same_table(read_output(spark, str(output_dir)), run_sql(name, awkward_dir))
    # Replaying the second batch is a no-op, and the single-row batch writes only affected rows.
    assert all(
        "_changes" in path.parts for path in files_before - list_persistent_files()
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_persistent_files() - files_before
        )
        < len(rows) / 20
    )


def test_late_invalid_row_rejects_pull_and_restores_previous_pull(spark, tmp_path):
    header = ["Ticker", "Shares"]
    portfolios = [(id_, None, *header, None, None, None) for id_ in (1, 2)]
    portfolios_path = write_table(
        tmp_path / "portfolios.parquet", schemas.PORTFOLIOS, portfolios
    )

    def ingest_batch(file_name, rows):
        write_table(tmp_path / "inbox" / file_name, schemas.SHEET_ROWS, rows)
        source = Feed(str(tmp_path / "inbox"))
        positions.start_positions(
            spark, source, portfolios_path, str(tmp_path)
        ).awaitTermination()
        return sorted(
            row.ticker
            for row in positions.read_positions(spark, str(tmp_path)).collect()
        )

    newer_pull = make_pull_rows(1, utc(TUESDAY), header, ["NEW", "1"], ["new", "1"])
    only_pull = make_pull_rows(2, utc(TUESDAY), header, ["ONLY", "1"], ["X", "ten"])
    older_pull = make_pull_rows(1, utc(MONDAY), header, ["OLD", "1"])
    assert ingest_batch("1.parquet", older_pull + newer_pull[:2] + only_pull[:2]) == [
        "NEW",
        "ONLY",
    ]
    assert ingest_batch("2.parquet", newer_pull[2:] + only_pull[2:]) == ["OLD"]
    rejected_pulls = sorted(
        positions.read_rejected_pulls(spark, str(tmp_path)).collect()
    )
    assert [row.status for row in rejected_pulls] == ["duplicate_ticker", "bad_shares"]

    bars_path = write_table(
        tmp_path / "bars.parquet", schemas.PRICE_BARS, [make_bar("OLD", MONDAY, 7.0)]
    )
    holdings_df = build_holdings(
        spark, f"{tmp_path}/positions_latest", bars_path, str(tmp_path), TUESDAY
    )
    assert holdings_df.select("ticker", "value").collect() == [("OLD", 7.0)]


def test_revision_alert_clears_when_close_returns_within_threshold(spark, tmp_path):
    def ingest_batch(file_name, bars):
        write_table(tmp_path / "inbox" / file_name, schemas.PRICE_BARS, bars)
        source = Feed(str(tmp_path / "inbox"))
        feed_monitor.start_revision_alerts(
            spark, source, str(tmp_path)
        ).awaitTermination()
        return [
            row[2:4]
            for row in feed_monitor.read_revision_alerts(spark, str(tmp_path)).collect()
        ]

    above_threshold = [
        make_bar("A", MONDAY, 100.0),
        make_bar("A", MONDAY, 105.0, utc(TUESDAY, 1)),
    ]
    within_threshold = [
        make_bar("B", MONDAY, -100.0),
        make_bar("B", MONDAY, -100.5, utc(TUESDAY, 1)),
    ]
    assert ingest_batch("1.parquet", above_threshold + within_threshold) == [
        (100.0, 105.0)
    ]
    assert ingest_batch(
        "2.parquet", [make_bar("A", MONDAY, None, utc(TUESDAY, 2))]
    ) == [(100.0, 105.0)]
    assert (
        ingest_batch("3.parquet", [make_bar("A", MONDAY, 101.0, utc(TUESDAY, 3))]) == []
    )
