"""Test that updates prune Parquet pages by key range and that small log files are compacted."""

from __future__ import annotations

import random
from datetime import date
from itertools import pairwise

import pyarrow.dataset as ds
import pytest

from folioforge import schemas
from folioforge.jobs import clean_tables
from folioforge.operators import prices, skew
from folioforge.sources import key_ranges, keyed, outputs, partitioned
from folioforge.sources.keyed import KeyedTable
from folioforge.sources.scratch import materialize
from tests.scans import collect_plan_metrics, rows_broadcast, count_scanned_rows
from tests.tables import make_bar, list_data_files, utc, write_table

N_TICKERS, N_DAYS = 4_000, 59
N_IDS = 1_500_000


@pytest.fixture(scope="module")
def closes(spark, tmp_path_factory):
    table = outputs.prices_daily(spark, str(tmp_path_factory.mktemp("prices")))
    table.base.overwrite(
        spark.range(N_TICKERS * N_DAYS).selectExpr(
            f"concat('T', id div {N_DAYS}) AS ticker",
            f"DATE '2025-01-01' + int(id % {N_DAYS}) AS trade_date",
            "double(hash(id)) AS close",
            "id AS volume",
            "timestamp_seconds(id) AS fetched_at",
        )
    )
    return table


@pytest.fixture(scope="module")
def one_large_partition(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ids"))
    schema = "id bigint, a bigint, b bigint"
    table = partitioned.PartitionedTable(
        spark, path, schema, "bucket", "0", sorted_by="id"
    )
    table.overwrite(
        spark.range(N_IDS).selectExpr("id", "xxhash64(id) AS a", "xxhash64(-id) AS b")
    )
    return table


def measure_scan_fraction(table, keys):
    """Assert that a lookup finds every key and return the fraction of ``N_IDS`` rows scanned."""
    matched_df = table.read_near(keys).join(keys, "id", "left_semi").select("id")
    n_scanned = count_scanned_rows(matched_df, table.path)
    assert sorted(matched_df.collect()) == sorted(keys.collect())
    return n_scanned / N_IDS


def test_each_month_partition_is_scanned_only_for_requested_tickers(frame, closes):
    january_keys = [(f"T{n}", date(2025, 1, 9)) for n in range(N_TICKERS)]
    keys = frame(
        "ticker string, trade_date date", [*january_keys, ("T7", date(2025, 2, 9))]
    )
    matched_df = closes.matching(keys)
    assert (
        31 * N_TICKERS
        < count_scanned_rows(matched_df, closes.base.path)
        <= 31 * N_TICKERS + 512
    )
    assert sorted(row[:2] for row in matched_df.collect()) == sorted(keys.collect())


def test_scanned_rows_grow_gradually_with_key_count(frame, closes):
    scan_fractions = []
    for n_keys in (
        key_ranges.RANGES_PER_SCAN,
        key_ranges.RANGES_PER_SCAN + 1,
        100,
        101,
    ):
        lookup_keys = [(f"T{37 * n}", date(2025, 1, 9)) for n in range(n_keys)]
        matched_df = closes.matching(
            frame("ticker string, trade_date date", lookup_keys)
        )
        scan_fractions.append(
            count_scanned_rows(matched_df, closes.base.path) / (N_TICKERS * N_DAYS)
        )
        assert sorted(row[:2] for row in matched_df.collect()) == sorted(lookup_keys)
    assert 0 < scan_fractions[0] < 0.1 and scan_fractions[-1] < 0.4
    assert all(
        abs(curr - prev) < 0.03 for prev, curr in list(pairwise(scan_fractions))[::2]
    )


def test_hundreds_of_scattered_keys_still_skip_most_of_a_partition(
    frame, one_large_partition
):
    ids = random.Random(0).sample(range(N_IDS), 640)
    assert (
        0
        < measure_scan_fraction(one_large_partition, frame("id bigint", zip(ids)))
        < 0.25
    )


def test_contiguous_keys_do_not_prevent_pruning_between_sparse_keys(
    frame, one_large_partition
):
    ids = [*range(7, 1_400_000, 40_000), *range(N_IDS - 5_000, N_IDS)]
    assert (
        0
        < measure_scan_fraction(one_large_partition, frame("id bigint", zip(ids)))
        < 0.02
    )


@pytest.mark.parametrize("max_spans", [12, 1_000])
@pytest.mark.parametrize("kind", ["bigint", "string", "date"])
def test_scan_count_is_bounded_and_each_key_matches_one_scan(
    frame, monkeypatch, kind, max_spans
):
    for name, value in {
        "RANGES_PER_SCAN": 2,
        "MAX_SCANS": 5,
        "MAX_SPANS": max_spans,
    }.items():
        monkeypatch.setattr(key_ranges, name, value)
    rng = random.Random(1)
    values = {
        -(2**63),
        2**63 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(200)),
    }
    if kind == "string":
        alphabet = "\0'Aé工\uffff\U0001f600"
        values = {
            "".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(200)
        }
    elif kind == "date":
        values = {
            date.fromordinal(value % date.max.toordinal() + 1) for value in values
        }
    rows = [(section, key) for section in (0, 1) for key in (None, *values)]
    keys = frame(f"section bigint, k {kind}", rows)
    scans = key_ranges.plan_scans(keys, "k", n_sections=2, n_bytes=1 << 40)
    assert 2 < len(scans) <= 5
    match_count = sum(
        ((keys.section == section) & predicate).cast("int")
        for section, predicate in scans
    )
    assert keys.filter("k IS NOT NULL").select(match_count).distinct().collect() == [
        (1,)
    ]


def test_predicate_size_is_bounded_regardless_of_table_size(frame):
    clustered_keys = [(n % 4, (n // 100 << 30) + 50 * n) for n in range(4_000)]
    keys = frame("section bigint, k bigint", clustered_keys)
    scans = key_ranges.plan_scans(keys, "k", n_sections=4, n_bytes=1 << 60)
    assert (
        4 * 40
        <= sum(str(predicate).count(" OR ") + 1 for _, predicate in scans)
        < 1_100
    )


def test_large_table_lookup_and_compaction_do_not_broadcast_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "SIEVE_ABOVE_BYTES", 0)
    monkeypatch.setattr(keyed, "MAX_CHANGE_SHARE", 100)
    # Undersize the filter so that it produces many false positives.
    monkeypatch.setattr(skew, "FILTER_WORDS", 16)
    table = outputs.open_keyed_table(spark, str(tmp_path), "id bigint, n bigint", "id")
    table.base.overwrite(spark.range(3_000).selectExpr("id", "0L AS n"))
    updates_df = materialize(spark.range(0, 4_000, 10).selectExpr("id", "1L AS n"))
    matched_df = table.matching(updates_df)
    assert max(rows_broadcast(matched_df)) == 16
    assert sorted(matched_df.collect()) == [(id_, 0) for id_ in range(0, 3_000, 10)]
    table.put(updates_df, updates_df)
    assert max(rows_broadcast(table.read())) == 16
    table.compact()
    expected = dict.fromkeys(range(3_000), 0) | dict(updates_df.collect())
    assert sorted(table.base.read().collect()) == sorted(expected.items())


def test_keys_spanning_whole_table_use_single_scan(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioned, "_BYTES_PER_SCAN", 100)
    table = partitioned.PartitionedTable(
        spark, str(tmp_path), "id bigint", "n", "id % 20", "id"
    )
    table.overwrite(spark.range(60_000))
    keys = frame("id bigint", zip(range(5, 60_000, 7)))
    matched_df = table.read_near(keys).join(keys, "id", "left_semi")
    assert (
        len(collect_plan_metrics(matched_df, "FileSourceScanExec", "numOutputRows"))
        == 1
    )
    assert sorted(matched_df.collect()) == sorted(keys.collect())


def test_unsupported_key_type_disables_pruning(frame):
    keys = frame("section bigint, k double", [(0, 0.5), (1, float("nan"))])
    scans = key_ranges.plan_scans(keys, "k", n_sections=2, n_bytes=1 << 40)
    assert [
        (section, keys.filter(predicate).count()) for section, predicate in scans
    ] == [(0, 2), (1, 2)]


def test_lookup_handles_special_characters_in_keys(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(key_ranges, "RANGES_PER_SCAN", 3)
    monkeypatch.setattr(partitioned, "_BYTES_PER_SCAN", 2_000)
    tickers = ["", "'", "\\", "a'--", "${x}", "É", "工業", "\U0001f600", "￿", "\0", "z"]
    table = outputs.open_keyed_table(spark, str(tmp_path), "ticker string", "ticker")
    table.base.overwrite(frame("ticker string", zip([*tickers, "other"])))
    matched_df = table.matching(frame("ticker string", zip([*tickers, "absent"])))
    assert sorted(matched_df.collect()) == sorted(zip(tickers))


def test_log_is_compacted_when_file_count_exceeds_limit(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "MAX_FILES_PER_PARTITION", 2)
    log_table = outputs.open_hashed_table(
        spark, str(tmp_path), "id bigint, n bigint", "id"
    )
    file_counts = []
    for batch in range(3):
        log_table.append(frame(log_table.schema, [(1, batch)]))
        log_table.consolidate()
        file_counts.append(len(log_table.read().inputFiles()))
    assert file_counts == [1, 2, 1]
    assert sorted(log_table.read().collect()) == [(1, 0), (1, 1), (1, 2)]


def test_merge_looks_up_keys_once_and_compaction_writes_plain_parquet(
    spark, tmp_path, monkeypatch, caplog
):
    days = [date(2024, month, 9) for month in range(1, 13)]
    path = tmp_path / "bars.parquet"
    bars_path = write_table(
        path, schemas.PRICE_BARS, [make_bar("A", day, 1.0) for day in days]
    )
    job_args = (spark, bars_path, str(tmp_path))
    table_path = tmp_path / clean_tables.PRICES_DAILY
    clean_tables.write_prices(*job_args)
    unaffected_files = list_data_files(table_path) - list_data_files(
        table_path / "month=2024-01-01"
    )
    calls, original_matching = [], KeyedTable.matching
    monkeypatch.setattr(
        KeyedTable,
        "matching",
        lambda *args: calls.append(1) or original_matching(*args),
    )

    def read_parquet_closes():
        return (
            ds.dataset(table_path).to_table().sort_by("trade_date")["close"].to_pylist()
        )

    write_table(path, schemas.PRICE_BARS, [make_bar("A", days[0], 2.0, utc(days[-1]))])
    clean_tables.merge_prices(*job_args)
    assert len(calls) == 1 and "compacted" in caplog.text
    assert read_parquet_closes() == [1] * 12
    for _ in range(2):
        clean_tables.compact_table(spark, str(table_path))
        assert read_parquet_closes() == [2] + [1] * 11
    assert unaffected_files < list_data_files(table_path)


def test_two_week_update_scans_under_a_quarter_of_price_table(
    spark, sample_dir, tmp_path
):
    path = sample_dir.replace("sf0.01", "sf0.1/price_bars.parquet")
    cutoff_date = date(2025, 6, 25)
    stored_prices = clean_tables.write_prices(
        spark, path, str(tmp_path), fetched_before=cutoff_date
    )
    bars = prices.filter_fetched_between(spark.read.parquet(path), cutoff_date, None)
    table = outputs.prices_daily(spark, f"{tmp_path}/{clean_tables.PRICES_DAILY}")
    n_scanned = count_scanned_rows(
        table.matching(materialize(prices.get_daily_closes(bars))), table.base.path
    )
    assert 0 < n_scanned < stored_prices.count() / 4
