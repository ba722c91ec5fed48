"""Test readers, writers and crash recovery of partitioned tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from folioforge.sources import inputs, outputs, scratch
from folioforge.sources.csv_files import read_csv, write_csv
from folioforge.sources.partitioned import PartitionedTable
from tests.compare import assert_rows
from tests.tables import utc, write_table

TABLE_SCHEMA = "day date, key string, amount double"
JANUARY, FEBRUARY, MARCH = (date(2025, month, 9) for month in (1, 2, 3))


def _upsert(stored, incoming):
    return stored.join(incoming, ["day", "key"], "left_anti").unionByName(incoming)


@pytest.fixture
def table(spark, frame, tmp_path):
    table = outputs.open_monthly_table(
        spark, str(tmp_path / "table"), TABLE_SCHEMA, "day"
    )
    assert table.read().collect() == []
    table.merge(
        frame(
            TABLE_SCHEMA, [(JANUARY, "a", 1), (FEBRUARY, "a", 2), (FEBRUARY, "b", 3)]
        ),
        _upsert,
    )
    return table


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@example(
    texts=[
        None,
        "",
        "NA",
        "null",
        " a ",
        "\ta\r\nb\r",
        '"',
        '""',
        "\\",
        '\\"',
        "#",
        "\0",
        "工業",
    ]
)
@given(
    texts=st.lists(
        st.none() | st.text(',"\r\n\\ \t#aé\ufeff', max_size=6), min_size=100
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, frame, tmp_path_factory, texts):
    schema = "id bigint, first string, number double, last string"
    rows = [
        (index, text, 0.1 * index or None, text) for index, text in enumerate(texts)
    ]
    path = str(tmp_path_factory.mktemp("csv") / "rows.csv")
    write_csv(frame(schema, rows), path)
    assert sorted(read_csv(spark, path, schema).collect()) == rows


def test_positions_csv_maps_columns_by_name_and_requires_only_ticker_and_shares(
    spark, tmp_path
):
    path = tmp_path / "positions.csv"
    path.write_text(
        '\ufeffshares,x, ticker\r\n1.5,,NA\r\n,,b\r\nNaN,,c\r\n"1,200",,d\r\n10f,,e'
    )
    positions_df = inputs.read_positions_csv(spark, str(path)).orderBy("row_no")
    assert positions_df.select(
        "portfolio_id", "ticker", "shares", "bad_shares"
    ).collect() == [
        (0, "NA", 1.5, False),
        (0, "b", None, False),
        (0, "c", None, False),
        (0, "d", None, True),
        (0, "e", None, True),
    ]
    path.write_text("ticker,quantity\nA,1\n")
    with pytest.raises(ValueError, match="shares"):
        inputs.read_positions_csv(spark, str(path))


def test_each_positions_csv_in_directory_uses_its_own_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text("portfolio_id,ticker,shares\n1,A,2\n")
    (tmp_path / "the other.csv").write_text(
        "shares,sector,ticker,portfolio_id\n3,Oil,B,2\n"
    )
    positions_df = inputs.read_positions_csv(spark, str(tmp_path))
    assert sorted(
        positions_df.select("portfolio_id", "ticker", "shares", "sector").collect()
    ) == [
        (1, "A", 2, None),
        (2, "B", 3, "Oil"),
    ]


def test_read_sheet_files_parses_portfolio_id_from_file_name(spark, tmp_path):
    (tmp_path / "12.csv").write_text("a\n1\n")
    (tmp_path / "7.csv").write_text("b")
    (tmp_path / "8.csv").write_text('"cut off')
    (tmp_path / "9.csv").write_text("")
    rows_df, unreadable_df = inputs.read_sheet_files(spark, str(tmp_path), MARCH)
    assert_rows(
        rows_df,
        [(n, utc(MARCH), i, [x]) for n, i, x in zip((7, 12, 12), (1, 1, 2), "ba1")],
    )
    assert_rows(
        unreadable_df,
        [(8, utc(MARCH), 0, "bad_csv"), (9, utc(MARCH), 0, "empty_sheet")],
    )
    (tmp_path / "notes.csv").write_text("c")
    with pytest.raises(PySparkException, match="notes.csv"):
        inputs.read_sheet_files(spark, str(tmp_path), MARCH)[0].collect()


def test_merge_rewrites_only_affected_partitions(frame, table):
    january_dir = Path(table.path) / "month=2025-01-01"
    files_before = sorted(january_dir.iterdir())
    table.merge(frame(TABLE_SCHEMA, [(FEBRUARY, "a", 20), (MARCH, "a", 4)]), _upsert)
    assert table.stored_partitions() == {"2025-01-01", "2025-02-01", "2025-03-01"}
    assert sorted(january_dir.iterdir()) == files_before
    assert [row.amount for row in sorted(table.read().collect())] == [1, 20, 3, 4]


def test_interrupted_merge_loses_no_rows(frame, table, monkeypatch):
    def truncate_february_and_fail(*_):
        frame(TABLE_SCHEMA, []).write.mode("overwrite").parquet(
            f"{table.path}/month=2025-02-01"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            PartitionedTable, "replace_partitions", truncate_february_and_fail
        )
        table.merge(frame(TABLE_SCHEMA, [(FEBRUARY, "a", 20)]), _upsert)
    table.merge(frame(TABLE_SCHEMA, [(MARCH, "a", 4)]), _upsert)
    assert [row.amount for row in sorted(table.read().collect())] == [1, 20, 3, 4]


def test_append_ignores_task_output_from_killed_append(frame, table):
    orphan_path = Path(
        table.path, "_temporary/0/task_0_0000_m_000000/month=2025-03-01/part.parquet"
    )
    write_table(orphan_path, TABLE_SCHEMA, [(MARCH, "a", 4)])
    table.append(frame(TABLE_SCHEMA, [(MARCH, "a", 4)]))
    assert [row.amount for row in sorted(table.read().collect())] == [1, 2, 3, 4]


def test_replace_partitions_clears_partitions_without_new_rows(frame, table):
    table.replace_partitions(
        frame(TABLE_SCHEMA, [(MARCH, "c", 5)]), {"2025-02-01", "2025-03-01"}
    )
    assert sorted(table.read().collect()) == [(JANUARY, "a", 1), (MARCH, "c", 5)]


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    spark_conf = {scratch.CHECKPOINT_SETTING: str(tmp_path)}
    monkeypatch.setattr(spark.conf, "get", spark_conf.get)
    assert Path(scratch.create_scratch_folder(spark, "test")).parent == tmp_path
    spark_conf.clear()
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_folder(spark, "test")


def test_scratch_env_var_applies_only_in_local_mode(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setenv(scratch.LOCAL_SCRATCH_ENV_VAR, str(tmp_path))
    initial_df = scratch.materialize(spark.range(3))
    assert (
        scratch.replace_materialized(initial_df, initial_df.filter("id > 0")).count()
        == 2
    )
    assert len(list(tmp_path.iterdir())) == 1
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_folder(spark, "test")
