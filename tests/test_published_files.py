"""Tests that failed writes leave outputs intact and that leases serialize writes to a folder."""

from __future__ import annotations

import csv
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import functions as F

from folioforge import schemas
from folioforge.jobs import clean_tables, dashboard, holdings, position_files, positions
from folioforge.operators import exposure
from folioforge.operators.sheets import ColumnMapping
from folioforge.sources import files, keyed, lease, named_files
from folioforge.sources.csv_files import read_csv, write_csv
from folioforge.sources.partitioned import PartitionedTable
from folioforge.streaming import prices
from folioforge.streaming.runner import Feed
from tests.tables import make_bar, make_pull_rows, utc, write_table

MONDAY = date(2025, 6, 23)
TUESDAY = date(2025, 6, 24)
HEADER = ["Ticker", "Shares", "Name"]
MAPPING = ColumnMapping(*HEADER)


def read_visible_files(folder, pattern="**/*.csv"):
    paths = (path for path in folder.glob(pattern) if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes().decode() for path in paths}


def test_write_csv_preserves_data_on_failure_and_allows_empty_overwrite(
    spark, tmp_path
):
    path = str(tmp_path / "rows.csv")
    write_csv(spark.range(3), path)
    failing_df = spark.range(0, 4000, 1, 4).selectExpr(
        "if(id = 3500, raise_error('stop'), id) AS id"
    )
    with pytest.raises(Exception, match="stop"):
        write_csv(failing_df, path)
    assert sorted(read_csv(spark, path, "id bigint").collect()) == [(0,), (1,), (2,)]
    write_csv(spark.range(3).filter("id < 0"), path)
    assert read_csv(spark, path, "id bigint").collect() == []


def test_position_files_use_latest_accepted_pull_per_day(spark, tmp_path):
    folder = tmp_path / "for people"

    def publish(*pulls, only=None):
        sheets_path = write_table(
            tmp_path / "pulls.parquet", schemas.SHEET_ROWS, sum(pulls, [])
        )
        position_files.publish_positions(spark, sheets_path, MAPPING, str(folder), only)
        return read_visible_files(folder, "[0-9]/**/*")

    initial_files = publish(
        make_pull_rows(1, utc(TUESDAY, 8), HEADER, ["EARLY", "1"]),
        make_pull_rows(
            1, utc(TUESDAY, 9), HEADER, ["na", "1,200.5", ' a,"b"\r\nc'], ["x", ""]
        ),
        make_pull_rows(1, utc(TUESDAY, 10), HEADER, ["A", "ten"]),
        make_pull_rows(2, utc(TUESDAY, 9), HEADER, ["A", "-1"]),
    )
    tuesday_csv = 'as_of,ticker,shares,name\n2025-06-24,NA,1200.5," a,""b""\r\nc"\n2025-06-24,X,,""\n'
    latest_path = "1/processed/positions_latest.csv"
    assert initial_files == {
        "1/raw/positions/positions_2025-06-24.csv": tuesday_csv,
        latest_path: tuesday_csv,
    }

    updated_files = publish(
        make_pull_rows(1, utc(MONDAY), HEADER, ["OLDER", "1", "n"]),
        make_pull_rows(1, utc(TUESDAY, 7), HEADER, ["LANDED LATE", "1"]),
        make_pull_rows(2, utc(TUESDAY, 11), HEADER, ["NOT CHOSEN", "1"]),
        only=1,
    )
    monday_csv = "as_of,ticker,shares,name\n2025-06-23,OLDER,1.0,n\n"
    assert updated_files == initial_files | {
        "1/raw/positions/positions_2025-06-23.csv": monday_csv
    }
    rejected_df = read_csv(spark, f"{folder}/rejected_pulls.csv", schemas.PULL_STATUS)
    assert rejected_df.select("portfolio_id", "status").collect() == [
        (2, "negative_shares")
    ]
    latest_df = position_files.read_positions(spark, str(folder)).filter(
        F.col("file_path") == latest_path
    )
    assert sorted(latest_df.drop("portfolio_id", "file_path", "header").collect()) == [
        (1, TUESDAY, "NA", 1200.5, ' a,"b"\r\nc', None),
        (2, TUESDAY, "X", None, "", None),
    ]


def test_dashboard_exports_reconcile_exactly_and_survive_failed_run(
    spark, tmp_path, monkeypatch
):
    share_counts = [(1, 1, 1e16), (1, 2, 1.0), (1, 3, -1e16), (0, 1, 2.0), (2, 1, 0.0)]
    rows = [
        (id_, MONDAY, row_no, "A", n, "two\nlines", None)
        for id_, row_no, n in share_counts
    ]
    folder = tmp_path / "dashboard"
    job_args = (
        spark,
        write_table(tmp_path / "archive.parquet", schemas.POSITION_SNAPSHOTS, rows),
        write_table(
            tmp_path / "bars.parquet", schemas.PRICE_BARS, [make_bar("A", MONDAY, 1.0)]
        ),
        write_table(
            tmp_path / "names.parquet", schemas.PORTFOLIOS, [(1, 'a,"b', *[None] * 5)]
        ),
        str(folder),
    )
    dashboard.publish_dashboard(*job_args, MONDAY)
    assert sorted(dashboard.reconcile_exports(spark, str(folder)).collect()) == [
        (MONDAY, 0, None, 1, 2, 1, 1, 2),
        (MONDAY, 1, 'a,"b', 3, 1, 2, 4, 1),
    ]
    with (folder / holdings.POSITIONS_CURRENT).open(newline="") as file:
        records = [
            (x["portfolio_id"], x["row_no"], x["name"]) for x in csv.DictReader(file)
        ]
    assert records == [
        (id_, row_no, "two\nlines") for id_, row_no in ("01", "11", "12", "13")
    ]

    files_before = read_visible_files(folder, "*.csv")
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('stop')) AS portfolio_id"
    )
    monkeypatch.setattr(exposure, "portfolio_summary", lambda *_: failing_df)
    with pytest.raises(Exception, match="stop"):
        dashboard.publish_dashboard(*job_args, TUESDAY)
    assert (
        len(files_before) == 2 and read_visible_files(folder, "*.csv") == files_before
    )
    assert not list(folder.glob("_drafts*"))


def test_no_files_are_replaced_when_any_target_is_a_directory(spark, tmp_path):
    (tmp_path / "first.csv").write_text("old\n")
    write_csv(spark.range(1), f"{tmp_path}/second.csv")
    dfs_by_filename = {name: spark.range(2) for name in ("first.csv", "second.csv")}
    with pytest.raises(IsADirectoryError), lease.exclusive(
        spark, str(tmp_path)
    ) as active_lease:
        named_files.replace_sorted_files(dfs_by_filename, str(tmp_path), active_lease)
    assert read_visible_files(tmp_path, "*.csv") == {"first.csv": "old\n"}


def test_single_portfolio_export_preserves_other_portfolio_rejections(spark, tmp_path):
    bars_path = write_table(
        tmp_path / "bars.parquet", schemas.PRICE_BARS, [make_bar("A", MONDAY, 1.0)]
    )
    for shares, portfolio_id in [(0.0, None), (1.0, 1)]:
        rows = [(id_, MONDAY, 1, "A", shares, None, None) for id_ in (1, 2)]
        archive_path = write_table(
            tmp_path / "archive.parquet", schemas.POSITION_SNAPSHOTS, rows
        )
        holdings.export_holdings_files(
            spark, archive_path, bars_path, f"{tmp_path}/out", MONDAY, portfolio_id
        )
    report_path = f"{tmp_path}/out/{holdings.REJECTED_PORTFOLIOS}"
    assert read_csv(spark, report_path, schemas.VALUATION_VIOLATIONS).collect() == [
        (2, MONDAY, "", "non_positive_total", MONDAY)
    ]


def test_path_inaccessible_to_executors_fails_fast(spark, monkeypatch):
    monkeypatch.setattr(files, "qualified", lambda _, path: f"madeup://host/{path}")
    with pytest.raises(files.OutOfReach, match="madeup://host/out"):
        files.resolve_arrow_filesystem(spark, "out")


def test_concurrent_syncs_do_not_lose_rows(spark, tmp_path):
    output_paths = positions.PositionFolders.under(str(tmp_path / "out"))

    def sync(portfolio_id):
        rows = make_pull_rows(portfolio_id, utc(MONDAY), HEADER, ["A", "1"])
        sheets_path = write_table(
            tmp_path / f"{portfolio_id}.parquet", schemas.SHEET_ROWS, rows
        )
        positions.sync_positions(spark, sheets_path, MAPPING, output_paths)

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(sync, (1, 2)))
    latest_df = read_csv(spark, output_paths.latest, schemas.LATEST_POSITIONS)
    for df in (latest_df, positions.read_history(spark, output_paths.snapshots)):
        assert sorted(row.portfolio_id for row in df.collect()) == [1, 2]


def test_batch_arriving_during_compaction_is_not_lost(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "out")
    original_update = PartitionedTable.update
    queries = []

    def start_ingest(ticker):
        bars = [make_bar(ticker, MONDAY, 1.0)]
        write_table(tmp_path / "inbox" / f"{ticker}.parquet", schemas.PRICE_BARS, bars)
        queries.append(
            prices.start_daily_prices(spark, Feed(str(tmp_path / "inbox")), folder)
        )
        return queries[-1]

    def update_and_ingest(*args):
        original_update(*args)
        start_ingest("C").awaitTermination(timeout=6)

    monkeypatch.setattr(keyed, "MAX_CHANGE_SHARE", 100)
    for ticker in "AB":
        start_ingest(ticker).awaitTermination()
    monkeypatch.setattr(PartitionedTable, "update", update_and_ingest)
    clean_tables.compact_table(spark, f"{folder}/{clean_tables.PRICES_DAILY}")
    queries[-1].awaitTermination()
    stored_rows = prices.read_daily_prices(spark, folder).collect()
    assert sorted(row.ticker for row in stored_rows) == ["A", "B", "C"]


def test_lease_serializes_concurrent_writers(spark, tmp_path):
    active_writers, writer_counts = [], []

    def write(writer_id):
        with lease.exclusive(spark, str(tmp_path)):
            active_writers.append(writer_id)
            time.sleep(0.2)
            writer_counts.append(len(active_writers))
            active_writers.remove(writer_id)

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(write, range(5)))
    assert writer_counts == [1] * 5
    assert not list((tmp_path / "_lease").iterdir())


def test_active_lease_is_renewed_and_second_writer_times_out(
    spark, tmp_path, configure
):
    configure({lease.LIFETIME_SETTING: "4", lease.WAIT_SETTING: "5"})
    with lease.exclusive(spark, str(tmp_path)):
        with pytest.raises(lease.LeaseError, match="Another run"):
            lease.exclusive(spark, str(tmp_path)).__enter__()


def test_writer_with_expired_lease_is_fenced_and_leaves_file_intact(
    spark, frame, tmp_path, configure
):
    folder = str(tmp_path)
    configure({lease.LIFETIME_SETTING: "3600"})

    def write(text, writer_lease):
        schema = "file_path string, header string, line string, row_no bigint"
        named_files.write_files(
            frame(schema, [("1/a.csv", "h", text, 1)]), folder, writer_lease
        )

    with pytest.raises(lease.LeaseError, match="taken"), lease.exclusive(
        spark, folder
    ) as stale_lease:
        lease._renew(stale_lease, stale_lease.claim, lifetime=0)
        with lease.exclusive(spark, folder) as new_lease:
            write("new", new_lease)
        with pytest.raises(Exception, match="taken over"):
            write("stale", stale_lease)
    assert read_visible_files(tmp_path, "1/*") == {"1/a.csv": "h\nnew\n"}
