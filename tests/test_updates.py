"""Test that incremental updates write only changed data and reruns leave no stale results."""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

import pytest

from folioforge import schemas
from folioforge.functions.dates import add_months
from folioforge.jobs import clean_tables, models, positions
from folioforge.operators.sheets import ColumnMapping
from folioforge.operators.validation import ValidationError
from folioforge.sources import files, keyed, outputs
from folioforge.sources.partitioned import PartitionedTable
from tests.compare import assert_same_table
from tests.tables import (
    make_bar,
    list_data_files,
    make_pull_rows,
    count_written_rows,
    utc,
    write_table,
)

LEDGER_SCHEMA = "account bigint, amount double"
DAYS = [date(2024, 1, 1) + timedelta(days) for days in range(0, 360, 3)]
LATER_FETCHED_AT = utc(date(2025, 1, 1))


def _raise_interrupted(*_):
    raise InterruptedError


@pytest.fixture
def ledger(spark, frame, tmp_path, monkeypatch, configure):
    monkeypatch.setattr(keyed, "MAX_CHANGE_SHARE", 100)
    configure({outputs.BUCKETS_SETTING: "3"})
    table = outputs.open_keyed_table(spark, str(tmp_path), LEDGER_SCHEMA, "account")
    table.base.overwrite(frame(LEDGER_SCHEMA, [(1, 1), (1, 2), (2, 3), (3, 4)]))
    return table


def test_replace_by_key_survives_change_log_merge_and_interrupted_compaction(
    spark, frame, ledger, monkeypatch
):
    def replace_accounts(accounts, rows):
        ledger.replace(
            frame("account bigint", zip(accounts)), frame(LEDGER_SCHEMA, rows)
        )

    monkeypatch.setattr(keyed, "MAX_CHANGE_FOLDERS", 2)
    replace_accounts([1, 2], [(1, 5)])
    replace_accounts([1, 4], [(1, 6), (1, 6), (4, 7)])
    replace_accounts([4], [])
    replace_accounts([2], [(2, 8)])
    expected = [(1, 6), (1, 6), (2, 8), (3, 4)]
    assert sorted(ledger.read().collect()) == expected
    assert sum("/_changes/" in path for path in ledger.read().inputFiles()) == 2

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace_partitions", _raise_interrupted)
        ledger.compact()
    keyed.KeyedTable.with_changes_at(spark, ledger.base.path).compact()
    base_df = spark.read.parquet(ledger.base.path).select("account", "amount")
    assert sorted(base_df.collect()) == sorted(ledger.read().collect()) == expected


def test_existing_table_keeps_original_bucket_count(spark, ledger, configure):
    configure({outputs.BUCKETS_SETTING: "50"})
    assert (
        outputs.open_keyed_table(spark, ledger.base.path, LEDGER_SCHEMA, "account")
        == ledger
    )


def test_marker_survives_interrupted_rewrite(spark, tmp_path):
    files.write_marker(spark, f"{tmp_path}/marker", "whole")
    (tmp_path / "marker").write_text("")
    assert files.read_marker(spark, f"{tmp_path}/marker") == "whole"


def test_correcting_one_percent_of_closes_writes_under_ten_percent_of_rows(
    spark, tmp_path
):
    keys = [(f"T{n}", day) for n in range(300) for day in DAYS]
    output_dir = tmp_path / "out"
    bars_path = write_table(
        tmp_path / "bars.parquet", schemas.PRICE_BARS, [make_bar(*k, 1.0) for k in keys]
    )
    clean_tables.write_prices(spark, bars_path, str(output_dir))
    files_before = list_data_files(output_dir)

    corrected_keys = random.Random(1).sample(keys, len(keys) // 100)
    assert len({day.month for _, day in corrected_keys}) == 12
    write_table(
        Path(bars_path),
        schemas.PRICE_BARS,
        [make_bar(*key, 2.0, LATER_FETCHED_AT) for key in corrected_keys],
    )
    assert clean_tables.merge_prices(spark, bars_path, str(output_dir)).count() == len(
        corrected_keys
    )
    assert files_before < list_data_files(output_dir)
    assert count_written_rows(output_dir, since=files_before) < len(keys) / 10
    stored_df = outputs.prices_daily(
        spark, f"{output_dir}/{clean_tables.PRICES_DAILY}"
    ).read()
    assert stored_df.selectExpr("count(*)", "sum(close)").first() == (
        len(keys),
        1.01 * len(keys),
    )


def test_merges_corrected_file_with_unchanged_size(spark, tmp_path):
    path = tmp_path / "bars" / "download.parquet"
    file_sizes = set()
    for close, hour in [(10.5, 1), (11.5, 2)]:
        write_table(
            path,
            schemas.PRICE_BARS,
            [make_bar("A", DAYS[0], close, utc(DAYS[1], hour))],
        )
        file_sizes.add(path.stat().st_size)
        changes_df = clean_tables.merge_prices(spark, str(path.parent), str(tmp_path))
    assert len(file_sizes) == 1
    assert changes_df.collect() == [("A", DAYS[0], "update", 10.5, 11.5)]


def test_sync_skips_superseded_partitions_and_keeps_portfolios_without_new_pull(
    spark, tmp_path, monkeypatch
):
    header = ["Ticker", "Shares"]
    output_paths = positions.PositionFolders.under(str(tmp_path))

    def run_sync(*pulls):
        rows = [
            row
            for id_, day, t in pulls
            for row in make_pull_rows(id_, utc(day), header, [t, "1"])
        ]
        path = write_table(tmp_path / "pulls.parquet", schemas.SHEET_ROWS, rows)
        latest_df = positions.sync_positions(
            spark, path, ColumnMapping(*header), output_paths
        )
        return sorted(latest_df.select("portfolio_id", "ticker").collect())

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed.KeyedTable, "merge", _raise_interrupted)
        run_sync((1, DAYS[0], "OLD"), (2, DAYS[1], "B"))
    assert run_sync((1, DAYS[1], "A")) == [(1, "A"), (2, "B")]
    for superseded_file in Path(output_paths.snapshots).glob(
        f"snapshot_date={DAYS[0]}/part-*"
    ):
        superseded_file.write_text("made-up damage, which any read would trip over")
    assert run_sync((1, DAYS[2], "NEW")) == [(1, "NEW"), (2, "B")]


def test_refresh_applies_new_factors_and_weights_and_rejects_different_window(
    spark, tmp_path
):
    rng = random.Random(1)
    store_dir = str(tmp_path / "store")
    months = [add_months(date(2024, 1, 15), n) for n in range(12)]
    bars = [
        make_bar(ticker, day, rng.uniform(9, 11)) for ticker in "AB" for day in months
    ]
    bars_path = write_table(tmp_path / "bars.parquet", schemas.PRICE_BARS, bars)
    lines = ["Made-up factors", "", "", ",Mkt-RF,SMB,HML,RF"]
    lines += [
        f"{day:%Y%m}" + "".join(f",{rng.gauss(0, 2)}" for _ in range(4))
        for day in months
    ]

    def write_inputs(weights, n_lines, as_of=date(2024, 12, 31)):
        weights_path = write_table(
            tmp_path / "weights.parquet", schemas.PORTFOLIO_WEIGHTS, weights
        )
        (tmp_path / "factors.txt").write_text("\n".join(lines[:n_lines]))
        return models.ModelInputs(
            weights_path, bars_path, f"{tmp_path}/factors.txt", as_of
        )

    def refresh(model_inputs):
        report = models.refresh_fits(spark, model_inputs, store_dir).collect()
        stored_df = models.get_coefficients_table(spark, store_dir).read()
        assert_same_table(
            stored_df, models.fit_factor_model(spark, model_inputs).coefficients
        )
        return sorted(row[:4] for row in report)

    weights = [(1, "A", 1.0), (2, "B", 1.0), (3, "B", 1.0)]
    models.store_fits(spark, write_inputs(weights, 15), store_dir)
    assert refresh(write_inputs(weights, 16)) == [(id_, 0, 10, 11) for id_ in (1, 2, 3)]
    assert refresh(write_inputs([(1, "A", 1.0), (2, "A", 1.0)], 16)) == [
        (2, 0, 11, 11),
        (3, 0, 11, None),
    ]
    with pytest.raises(ValidationError, match="2024-12-31"):
        models.refresh_fits(
            spark, write_inputs(weights, 16, date(2025, 1, 31)), store_dir
        )
