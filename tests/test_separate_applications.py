"""Test locking and crash recovery between Spark applications that share only a directory."""

from __future__ import annotations

import os
import signal
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from folioforge import schemas
from folioforge.jobs import positions
from folioforge.operators.sheets import ColumnMapping
from folioforge.session import build_session
from folioforge.sources import lease
from folioforge.sources.keyed import KeyedTable
from tests.tables import make_pull_rows, utc, write_table

HEADER = ["Ticker", "Shares"]
PARTIAL_SYNC_MARKER = "halfway"


def run_sync(spark, base_dir, portfolio_id):
    rows = make_pull_rows(portfolio_id, utc(date(2025, 6, 23)), HEADER, ["A", "1"])
    sheets_path = write_table(
        base_dir / f"{portfolio_id}.parquet", schemas.SHEET_ROWS, rows
    )
    output_paths = positions.PositionFolders.under(str(base_dir))
    return positions.sync_positions(
        spark, sheets_path, ColumnMapping(*HEADER), output_paths
    )


def run_partial_sync_and_hang(base_dir):
    """Write a snapshot, then hang before its date or the latest positions are written."""

    def hang(*_):
        print(PARTIAL_SYNC_MARKER, flush=True)
        sys.stdin.read()

    KeyedTable.merge = hang
    spark_conf = {
        lease.LIFETIME_SETTING: "12",
        "spark.checkpoint.dir": str(base_dir / "scratch"),
        "spark.local.dir": str(base_dir / "local"),
        "spark.sql.shuffle.partitions": "1",
    }
    run_sync(build_session("local[2]", spark_conf), base_dir, 1)


def test_sync_waits_for_lease_and_recovers_after_holder_is_killed(
    spark, tmp_path, configure
):
    with subprocess.Popen(
        [sys.executable, "-m", __name__, tmp_path],
        cwd=Path(__file__).parents[1],
        stdin=subprocess.PIPE,
        stdout=subprocess.PIPE,
        text=True,
        start_new_session=True,
    ) as process:
        try:
            assert PARTIAL_SYNC_MARKER in map(str.strip, process.stdout)
            configure({lease.WAIT_SETTING: "1"})
            with pytest.raises(lease.LeaseError, match="Another run"):
                run_sync(spark, tmp_path, 2)
        finally:
            os.killpg(process.pid, signal.SIGKILL)

    configure({lease.WAIT_SETTING: "60"})
    latest_df = run_sync(spark, tmp_path, 2)
    history_df = positions.read_history(
        spark, positions.PositionFolders.under(tmp_path).snapshots
    )
    for df in (latest_df, history_df):
        assert sorted(row.portfolio_id for row in df.collect()) == [1, 2]


if __name__ == "__main__":
    run_partial_sync_and_hang(Path(sys.argv[1]))
