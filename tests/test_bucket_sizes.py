"""Tests that hash bucket counts scale with data size and that rebucketing preserves all rows."""

from __future__ import annotations

import pytest

from folioforge.sources import files, outputs
from folioforge.sources.partitioned import PartitionedTable

ENTRIES_SCHEMA = "id bigint, n bigint"
ROWS = [(n % 40, n) for n in range(200)] * 2


@pytest.fixture
def reopen(spark, frame, tmp_path, configure, monkeypatch):
    """Return a function that reopens a log written with two buckets but large enough for five."""

    def open_log():
        return outputs.open_append_log(spark, str(tmp_path), ENTRIES_SCHEMA, "id")

    configure({outputs.BUCKETS_SETTING: "2"})
    log = open_log()
    log.append(frame(ENTRIES_SCHEMA, ROWS))
    assert len(open_log().stored_partitions()) == 2
    monkeypatch.setattr(outputs, "BYTES_PER_BUCKET", log.size() // 5)
    monkeypatch.setattr(outputs, "MAX_BUCKETS", 5)
    return open_log


def _assert_complete_in_five_buckets(log, frame):
    assert len(log.stored_partitions()) == 5
    assert sorted(log.read().collect()) == sorted(ROWS)
    bucket_rows = log.read_near(frame("id bigint", [(7,)])).collect()
    assert (
        sum(row.id == 7 for row in bucket_rows) == 10
        and len(bucket_rows) < len(ROWS) / 2
    )


def test_bucket_count_is_derived_from_input_size_and_fixed_after_write(
    spark, frame, tmp_path, monkeypatch
):
    def open_table(n_bytes):
        (source := tmp_path / "input").write_bytes(bytes(n_bytes))
        return outputs.open_hashed_table(
            spark, str(tmp_path / "table"), ENTRIES_SCHEMA, "id", str(source)
        )

    monkeypatch.setattr(outputs, "BYTES_PER_BUCKET", 10)
    buckets_by_size = {0: 16, 400: 40, 10**6: outputs.MAX_BUCKETS}
    assert [open_table(n).partition for n in buckets_by_size] == [
        f"bucket_of_{n}" for n in buckets_by_size.values()
    ]
    open_table(400).overwrite(frame(ENTRIES_SCHEMA, ROWS[:1]))
    assert open_table(10**6).partition == "bucket_of_40"


def test_log_is_rebucketed_once_after_doubling_in_size(reopen, frame):
    log = reopen()
    _assert_complete_in_five_buckets(log, frame)
    rebucketed_files = sorted(log.read().inputFiles())
    assert sorted(reopen().read().inputFiles()) == rebucketed_files


@pytest.mark.parametrize("is_recorded", [False, True])
def test_interrupted_rebucketing_recovers_without_data_loss(
    reopen, frame, monkeypatch, is_recorded
):
    write_marker = files.write_marker
    replace_partitions = PartitionedTable.replace_partitions

    def fail_on_bucket_marker(spark, path, line):
        if path.endswith("_buckets"):
            raise InterruptedError
        write_marker(spark, path, line)

    def fail_after_partial_write(table, df, _):
        replace_partitions(table, df.filter(f"{table.derived_as} IN (0, 3)"), [])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        if is_recorded:
            patch.setattr(
                PartitionedTable, "replace_partitions", fail_after_partial_write
            )
        else:
            patch.setattr(files, "write_marker", fail_on_bucket_marker)
        reopen()
    _assert_complete_in_five_buckets(reopen(), frame)
