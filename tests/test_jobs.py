"""Test batch job outputs, idempotent reruns and recovery after interruption."""

from __future__ import annotations

from datetime import date

import pytest

from folioforge import schemas
from folioforge.jobs import clean_tables, end_to_end, holdings, models, positions
from folioforge.jobs.stages import default_run_id, run_stages
from folioforge.operators.sheets import ColumnMapping
from folioforge.operators.validation import ValidationError
from folioforge.plans.tables import AS_OF, Tables
from folioforge.sources import outputs
from folioforge.sources.csv_files import read_csv
from folioforge.sources.keyed import KeyedTable
from tests.compare import assert_same_table, run_sql
from tests.tables import make_bar, list_data_files, make_pull_rows, utc, write_table

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 6, day) for day in (23, 24, 25))
HEADER = ["Ticker", "Shares"]
MAPPING = ColumnMapping(*HEADER)


def _raise_interrupted(*_, **__):
    raise InterruptedError


@pytest.fixture
def sync(spark, tmp_path):
    def run_sync(*pulls, strict=False):
        pulls_path = write_table(
            tmp_path / "pulls.parquet", schemas.SHEET_ROWS, sum(pulls, [])
        )
        output_paths = positions.PositionFolders.under(str(tmp_path / "out"))
        latest = positions.sync_positions(
            spark, pulls_path, MAPPING, output_paths, strict=strict
        )
        history = positions.read_history(spark, output_paths.snapshots)
        rejected = read_csv(spark, output_paths.rejected, schemas.PULL_STATUS)
        return (
            sorted(latest.select("portfolio_id", "ticker").collect()),
            sorted(history.select("portfolio_id", "snapshot_date", "ticker").collect()),
            rejected.select("portfolio_id", "status").collect(),
        )

    return run_sync


def test_incremental_sync_overwrites_only_matching_portfolio_dates(sync):
    sync(
        make_pull_rows(1, utc(MONDAY, 9), HEADER, ["OLD", "1"]),
        make_pull_rows(1, utc(TUESDAY, 9), HEADER, ["SOLD", "1"], ["KEPT", "1"]),
        make_pull_rows(2, utc(TUESDAY, 9), HEADER, ["OTHER", "1"]),
        make_pull_rows(3, utc(TUESDAY, 9), HEADER, ["NEWER", "1"]),
    )
    second_batch = [
        make_pull_rows(1, utc(TUESDAY, 15), HEADER, ["KEPT", "2"]),
        make_pull_rows(2, utc(TUESDAY, 15), HEADER, ["OTHER", "ten"]),
        make_pull_rows(3, utc(TUESDAY, 8), HEADER, ["LANDED LATE", "1"]),
    ]
    latest, history, rejected = sync(*second_batch)
    assert latest == [(1, "KEPT"), (2, "OTHER"), (3, "NEWER")]
    assert history == [
        (1, MONDAY, "OLD"),
        *((id_, TUESDAY, ticker) for id_, ticker in latest),
    ]
    assert rejected == [(2, "bad_shares")]
    assert sync(*second_batch) == (latest, history, rejected)


def test_strict_sync_fails_before_writing(sync, tmp_path):
    pulls = [
        make_pull_rows(1, utc(MONDAY), HEADER, ["A", "1"]),
        make_pull_rows(2, utc(MONDAY), HEADER, ["A", "-1"]),
    ]
    with pytest.raises(ValidationError, match="negative_shares"):
        sync(*pulls, strict=True)
    assert not (tmp_path / "out").exists()


def test_valuation_rejects_non_numeric_stored_shares(spark, tmp_path):
    positions_path = tmp_path / "positions.csv"
    positions_path.write_text("portfolio_id,ticker,shares\n1,a,2\n2,a,2\n2,a,ten\n")
    bars_path = write_table(
        tmp_path / "bars.parquet", schemas.PRICE_BARS, [make_bar("A", MONDAY, 5.0)]
    )
    job_args = (spark, str(positions_path), bars_path, str(tmp_path / "out"), TUESDAY)
    with pytest.raises(ValidationError, match="bad_shares"):
        holdings.build_holdings(*job_args, strict=True)
    assert not (tmp_path / "out").exists()

    assert holdings.build_holdings(*job_args).collect() == [
        (1, 1, TUESDAY, "A", 2, MONDAY, 5, 10, 1)
    ]
    rejected_path = f"{tmp_path}/out/{holdings.REJECTED_PORTFOLIOS}"
    assert read_csv(spark, rejected_path, schemas.VALUATION_VIOLATIONS).collect() == [
        (2, TUESDAY, "", "bad_shares", MONDAY)
    ]


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    bars_path = write_table(
        tmp_path / "bars.parquet", schemas.PRICE_BARS, [make_bar("A", MONDAY, 1.0)]
    )

    def backfill(shares, *date_range):
        rows = [
            (1, day, 1, "A", n, None, None)
            for day, n in zip((MONDAY, TUESDAY, WEDNESDAY), shares)
        ]
        archive_path = write_table(
            tmp_path / "archive.parquet", schemas.POSITION_SNAPSHOTS, rows
        )
        holdings.backfill_holdings(
            spark, archive_path, bars_path, str(tmp_path), *date_range
        )

    backfill([-1, 2, -3])
    backfill([10, 0, 30], TUESDAY, WEDNESDAY)
    history = outputs.holdings_history(
        spark, f"{tmp_path}/{holdings.HOLDINGS_HISTORY}"
    ).read()
    assert history.select("as_of", "value").collect() == [(WEDNESDAY, 30)]
    rejected_table = outputs.rejected_snapshots(
        spark, f"{tmp_path}/{holdings.REJECTED_SNAPSHOTS}"
    )
    assert sorted(rejected_table.read().select("as_of", "rule").collect()) == [
        (MONDAY, "non_positive_total"),
        (TUESDAY, "non_positive_total"),
    ]

    backfill([1, 2, 3], MONDAY, MONDAY)
    history = outputs.holdings_history(
        spark, f"{tmp_path}/{holdings.HOLDINGS_HISTORY}"
    ).read()
    assert sorted(history.select("as_of", "value").collect()) == [
        (MONDAY, 1),
        (WEDNESDAY, 30),
    ]
    assert rejected_table.read().select("as_of").collect() == [(TUESDAY,)]


def test_write_universe_reads_csv_and_quarantines_unknown_roles(spark, tmp_path):
    path = tmp_path / "universe.csv"
    path.write_text(
        "role,ticker\n holding ,na\nHOLDING,NA\nWatch,B\n,C\nBENCHMARK,\nWATCHLIST,007\n"
    )
    universe = clean_tables.write_universe(spark, str(path), str(tmp_path))
    assert sorted(universe.collect()) == [(0, "007", "WATCHLIST"), (0, "NA", "HOLDING")]
    quarantine = read_csv(
        spark, f"{tmp_path}/{clean_tables.UNIVERSE_QUARANTINE}", schemas.UNIVERSE_ROWS
    )
    assert sorted(quarantine.collect()) == [(0, "B", "Watch"), (0, "C", None)]


def test_resumed_price_merge_returns_all_changes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job_args = (spark, f"{awkward_dir}/price_bars.parquet", str(tmp_path))
    clean_tables.write_prices(*job_args, fetched_before=WEDNESDAY)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "_mark", _raise_interrupted)
        clean_tables.merge_prices(*job_args, fetched_since=WEDNESDAY)
    changes = clean_tables.merge_prices(*job_args, fetched_since=WEDNESDAY)
    assert_same_table(changes, run_sql("merge_price_updates", awkward_dir))

    assert clean_tables.merge_prices(*job_args).collect() == []
    stored_prices = outputs.prices_daily(
        spark, f"{tmp_path}/{clean_tables.PRICES_DAILY}"
    ).read()
    assert_same_table(stored_prices, run_sql("clean_prices_daily", awkward_dir))


def test_resumed_model_refresh_matches_full_run(
    spark, awkward_dir, tmp_path, monkeypatch
):
    get_path = Tables(spark, awkward_dir).path
    store_dir = str(tmp_path)
    inputs = models.ModelInputs(
        get_path("portfolio_weights"),
        get_path("price_bars"),
        get_path("factor_lines"),
        AS_OF,
    )
    models.store_fits(spark, inputs, store_dir, fetched_before=date(2025, 7, 10))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "_mark", _raise_interrupted)
        models.refresh_fits(spark, inputs, store_dir)
    assert models.refresh_fits(spark, inputs, store_dir).count() > 0
    table = models.get_coefficients_table(spark, store_dir)
    assert_same_table(table.read(), run_sql("factor_model", awkward_dir))

    files_before = sorted(table.read().inputFiles())
    assert models.refresh_fits(spark, inputs, store_dir, run_id="again").collect() == []
    assert sorted(table.read().inputFiles()) == files_before


def test_pipeline_resumes_without_rerunning_completed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table_names = ("sheet_rows", "portfolios", "price_bars", "factor_lines")
    job_args = (
        spark,
        *map(Tables(spark, awkward_dir).path, table_names),
        str(tmp_path),
        AS_OF,
    )

    def simulate_partial_write(*_, **__):
        # Leave a truncated holdings file, as an interrupted write could.
        (tmp_path / holdings.HOLDINGS_LATEST).mkdir()
        (tmp_path / holdings.HOLDINGS_LATEST / "part-0.csv").write_text(
            "ticker,weight\nT0,0."
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "build_holdings", simulate_partial_write)
        end_to_end.run_factor_model_pipeline(*job_args)
    latest_path = positions.PositionFolders.under(str(tmp_path)).latest
    synced_files = list_data_files(latest_path)

    outcomes = end_to_end.run_factor_model_pipeline(*job_args)
    assert list_data_files(latest_path) == synced_files
    assert_same_table(
        outcomes.drop("reason"), run_sql("sheet_to_factor_model", awkward_dir)
    )
    failures = spark.read.csv(
        f"{tmp_path}/{end_to_end.FAILURES}", header=True
    ).collect()
    assert len(failures) == outcomes.filter("outcome <> 'ok'").count()
    assert {row.stage for row in failures} >= {"sync", "holdings"}
    assert all(row.reason for row in failures)


def test_pipeline_reports_exact_total_used_for_weights(spark, awkward_dir, tmp_path):
    # A naive floating-point sum in sheet order would lose both small positions to rounding.
    position_rows = [["A", "10,000,000,000,000,000"], ["B", "1"], ["C", "1"]]
    pulls = make_pull_rows(1, utc(MONDAY), HEADER, *position_rows) + make_pull_rows(
        2, utc(MONDAY), HEADER, position_rows[1], ["X", "1"]
    )
    outcomes = end_to_end.run_factor_model_pipeline(
        spark,
        write_table(tmp_path / "pulls.parquet", schemas.SHEET_ROWS, pulls),
        MAPPING,
        write_table(
            tmp_path / "bars",
            schemas.PRICE_BARS,
            [make_bar(t, MONDAY, 1.0) for t in "ABC"],
        ),
        Tables(spark, awkward_dir).path("factor_lines"),
        str(tmp_path / "out"),
        MONDAY,
    )
    totals = dict(outcomes.select("outcome", "total_value").collect())
    assert totals == {"model_failed": 1e16 + 2, "holdings_failed": None}


def test_stages_rerun_when_input_changes(spark, tmp_path):
    input_file = tmp_path / "input" / "first.txt"
    executed = []
    stages = {"one": lambda: executed.append(1), "two": lambda: executed.append(2)}

    def run_pipeline():
        run_stages(
            spark,
            str(tmp_path / "progress"),
            default_run_id(spark, [str(input_file.parent)]),
            stages,
        )

    input_file.parent.mkdir()
    input_file.write_text("x")
    run_pipeline()
    run_pipeline()
    assert executed == [1, 2]
    input_file.with_name("second.txt").write_text("y")
    run_pipeline()
    assert executed == [1, 2, 1, 2]
