"""Price files with schema drift or corruption are identified before any output is written."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from folioforge import schemas
from folioforge.jobs import clean_tables
from folioforge.operators.validation import ValidationError
from folioforge.sources import inputs, outputs
from tests.tables import make_arrow_table, make_bar, utc

DAY = date(2025, 6, 23)


def bars(close, hour):
    rows = [
        make_bar("A", DAY, close, utc(DAY, hour)),
        make_bar(f"T{hour}", DAY, close, utc(DAY, hour)),
    ]
    return make_arrow_table(schemas.PRICE_BARS, rows)


def cast_columns(table, **column_types):
    return table.cast(
        pa.schema(
            {
                field.name: column_types.get(field.name, field.type)
                for field in table.schema
            }
        )
    )


@pytest.fixture
def deliveries(tmp_path):
    """Write synthetic vendor files, some deliberately invalid, and return their directory."""
    input_dir = tmp_path / "from the vendor"
    base_table = bars(9.0, 9)
    reordered_table = (
        bars(2.0, 2).select(range(7, -1, -1)).append_column("ADJ_CLOSE", [["x", "y"]])
    )
    tables = {
        "good.parquet": bars(1.0, 1),
        "late/50% + more.parquet": cast_columns(
            reordered_table, ticker=pa.large_string()
        ),
        "no rows.parquet": base_table.slice(0, 0),
        "renamed.parquet": base_table.rename_columns({"adj_close": "Adj_Close"}).drop(
            ["ticker"]
        ),
        "retyped.parquet": cast_columns(
            base_table, fetched_at=pa.timestamp("ns"), volume=pa.uint64()
        ),
        **dict.fromkeys(
            ["cut.parquet", "scrambled.parquet", "void.parquet"], base_table
        ),
    }
    (input_dir / "late").mkdir(parents=True)
    for name, table in tables.items():
        pq.write_table(table, input_dir / name)
    valid_bytes = (input_dir / "cut.parquet").read_bytes()
    (input_dir / "cut.parquet").write_bytes(valid_bytes[: len(valid_bytes) // 2])
    (input_dir / "scrambled.parquet").write_bytes(
        valid_bytes[:4] + b"\xff" * 40 + valid_bytes[44:]
    )
    (input_dir / "void.parquet").write_bytes(b"")
    return str(input_dir)


def test_ingest_validates_each_file_and_quarantines_invalid_files(
    spark, deliveries, tmp_path
):
    output_dir = tmp_path / "out"
    with pytest.raises(ValidationError, match="renamed.parquet"):
        clean_tables.ingest_price_files(spark, deliveries, str(output_dir), strict=True)
    assert not output_dir.exists()
    for _ in range(2):
        report_df = clean_tables.ingest_price_files(spark, deliveries, str(output_dir))
        assert sorted(report_df.collect()) == [
            ("cut.parquet", "unreadable", [], None, 0),
            ("good.parquet", "ok", [], 2, 1),
            ("late/50% + more.parquet", "ok", [], 2, 2),
            ("no rows.parquet", "ok", [], 0, 0),
            ("renamed.parquet", "missing_column", ["ticker", "adj_close"], 2, 0),
            ("retyped.parquet", "wrong_type", ["volume", "fetched_at"], 2, 0),
            ("scrambled.parquet", "unreadable", [], None, 0),
            ("void.parquet", "unreadable", [], None, 0),
        ]
    (empty_dir := tmp_path / "nothing").mkdir()
    with pytest.raises(ValidationError, match="stored prices stay"):
        clean_tables.ingest_price_files(spark, str(empty_dir), str(output_dir))
    stored_df = outputs.prices_daily(
        spark, f"{output_dir}/{clean_tables.PRICES_DAILY}"
    ).read()
    assert sorted(stored_df.select("ticker", "close").collect()) == [
        ("A", 2),
        ("T1", 1),
        ("T2", 2),
    ]
    assert (
        spark.read.csv(
            f"{output_dir}/{clean_tables.QUARANTINED_FILES}", header=True
        ).count()
        == 5
    )


def test_missing_column_error_identifies_file(spark, tmp_path):
    (partition_dir := tmp_path / "bars" / f"trade_date={DAY}").mkdir(parents=True)
    for name in "ac":
        pq.write_table(
            bars(1.0, 1).drop(["trade_date"]), partition_dir / f"{name}.parquet"
        )
    assert inputs.read_bars(spark, str(partition_dir.parent)).count() == 4
    pq.write_table(
        bars(1.0, 1).drop(["trade_date", "adj_close"]), partition_dir / "b.parquet"
    )
    with pytest.raises(
        ValidationError, match=r"b.parquet lacks the columns \['adj_close'\]"
    ):
        clean_tables.write_prices(spark, str(partition_dir.parent), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
