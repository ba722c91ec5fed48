"""A single CSV file is read in parallel, with results matching Python's ``csv`` module."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import DataFrameReader

from folioforge.operators.validation import ValidationError
from folioforge.sources import csv_files, csv_records, file_trees, files, inputs


@pytest.fixture
def small_ranges(configure, monkeypatch):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    monkeypatch.setattr(csv_files, "SPLIT_ABOVE_BYTES", 0)


def write(path, rows, line_ending="\n"):
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_ending).writerows(rows)
    return str(path)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_parses_records_across_split_boundaries(spark, tmp_path, small_ranges, ending):
    rng = random.Random(1)
    tokens = ['"', '""', ",", "\n", "\r\n", "\n\n", "é", "工", " ", "\\"]
    rows = [
        [str(n), *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3))]
        for n in range(400)
    ]
    rows[200][1] = "a field that fills whole ranges\n" * 100 + "x" * 2000
    path = write(tmp_path / "large.csv", rows, ending)
    assert spark.read.text(path).rdd.getNumPartitions() > 15
    parsed = csv_records.split_files(spark, path)
    actual = sorted(parsed.records.select("record_no", "cells").collect())
    assert [(n, [cell or "" for cell in cells]) for n, cells in actual] == list(
        enumerate(rows)
    )
    assert parsed.broken.isEmpty()


def test_directory_tree_is_listed_and_read_on_executors(spark, tmp_path, monkeypatch):
    rows = [[str(n), f'é "{n}"\r\n\n' * (n % 40)] for n in range(1_000)]
    expected_files = {
        "a.csv": rows[:1],
        "50% + more/deep/a.csv": rows,
        "b/a.csv": rows[:3],
        "c/a.csv": [],
    }
    ignored_files = dict.fromkeys(["_hidden/a.csv", "b/.a.csv", "b/a.txt"], rows[:2])
    for relative_path, content in (expected_files | ignored_files).items():
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        write(tmp_path / relative_path, content)
    assert (
        tmp_path / "50% + more/deep/a.csv"
    ).stat().st_size > 3 * file_trees.RANGE_BYTES
    monkeypatch.delattr(DataFrameReader, "text")
    parsed = csv_records.split_files(spark, str(tmp_path), name_pattern="*.csv")
    relative_path = files.relative_path(spark, str(tmp_path), "file")
    actual = parsed.records.select(relative_path, "record_no", "cells").collect()
    assert sorted(
        (file, n, [cell or "" for cell in cells]) for file, n, cells in actual
    ) == sorted(
        (file, n, cells)
        for file, content in expected_files.items()
        for n, cells in enumerate(content)
    )


def test_malformed_quoting_rejects_only_affected_files(spark, tmp_path, small_ranges):
    # Malformed cases: an unclosed quote, two quotes in unquoted fields, and text after a closing quote.
    suffixes = {"cut": '"a', "stray": 'a"b\nc"d', "after": '"a\nb"c', "whole": '\n"",'}
    for name, suffix in suffixes.items():
        (tmp_path / name).write_text("x,y\n" * 400 + suffix)
    parsed = csv_records.split_files(spark, str(tmp_path), keep_blank=True)
    malformed_files = {row.file.rpartition("/")[2] for row in parsed.broken.collect()}
    assert malformed_files == {"cut", "stray", "after"}
    tail_df = parsed.records.filter("record_no >= 399").select("record_no", "cells")
    assert sorted(tail_df.collect()) == [
        (399, ["x", "y"]),
        (400, [None]),
        (401, ["", None]),
    ]


def test_split_reads_resolve_position_and_weight_columns_by_name(
    spark, tmp_path, small_ranges
):
    rows = [["two\nlines", n, f"T{n}", n / 4] for n in range(1, 200)]
    path = write(
        tmp_path / "held.csv", [["name", "shares", " ticker", "weight"], [], *rows]
    )
    positions_df = inputs.read_positions_csv(spark, path).select(
        "row_no", "ticker", "shares", "name"
    )
    assert sorted(positions_df.collect()) == [
        (n, ticker, n, name) for name, n, ticker, _ in rows
    ]
    weights = inputs.read_weights(spark, path).collect()
    assert sorted(weights) == sorted((0, ticker, weight) for *_, ticker, weight in rows)


def test_stray_quotes_are_allowed_only_in_manually_edited_files(
    spark, tmp_path, small_ranges
):
    (path := tmp_path / "held.csv").write_text('ticker,shares\n5" DISK,2\n')
    positions_df = inputs.read_positions_csv(spark, str(path))
    assert positions_df.select("ticker", "shares").collect() == [('5" DISK', 2)]
    with pytest.raises(ValidationError, match="stray quote"):
        csv_records.read_file(spark, str(path), "ticker string, shares double")
