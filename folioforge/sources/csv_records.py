"""Parallel reader for CSV files of any size, including those with multiline quoted fields.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside a quoted field. That depends only on the parity of the preceding quotes, so
this reader reads each byte range as lines and counts its records for both possible states. A
prefix scan over the ranges then determines each range's initial quote state and record offset.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folioforge.functions import csv_text
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.operators.skew import lookup
from folioforge.operators.validation import ValidationError
from folioforge.sources import file_trees, files
from folioforge.sources.scratch import materialize

_RANGE_KEYS = ["file", "range_start"]
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class CsvQuotingError(ValidationError):
    """Raised when a CSV file has a misplaced quote or an unterminated quoted field."""


@dataclass(frozen=True)
class CsvSplitResult:
    """Parsed ``records`` from valid files, and the ``broken`` files that have invalid quoting.

    In both DataFrames, ``file`` is the file URI. Each record has a ``record_no``, zero-based within
    its file, and an array of ``cells``. Empty cells are null unless they were quoted.
    """

    records: DataFrame
    broken: DataFrame

    def refuse_broken(self) -> None:
        """Raise ``CsvQuotingError`` if any file has invalid quoting."""
        if first_broken := self.broken.first():
            raise CsvQuotingError(
                f"{first_broken.file} has a stray quote, or ends inside one."
            )


def split_files(
    spark: SparkSession,
    path: str,
    *,
    name_pattern: str | None = None,
    keep_blank: bool = False,
) -> CsvSplitResult:
    """Split the files at ``path`` into RFC 4180 records terminated by LF or CRLF.

    Byte order marks are stripped. Blank lines outside quotes are dropped unless ``keep_blank`` is
    set. If ``name_pattern`` is given, the path is searched recursively for matching file names.
    """
    lines = materialize(
        _with_quote_parity(_read_text_lines(spark, path, name_pattern), keep_blank)
    )
    file_window = "PARTITION BY file ORDER BY range_start"
    ranges = materialize(
        lines.groupBy(*_RANGE_KEYS)
        .agg(
            F.expr("count_if(flips) AS n_flips"),
            F.expr("array(max(starts[0]), max(starts[1])) AS starts"),
            F.expr("array(bool_and(fits[0]), bool_and(fits[1])) AS fits"),
        )
        .selectExpr(
            "*",
            f"int(coalesce(sum(n_flips) OVER ({file_window} {_PRECEDING_ROWS_FRAME}), 0) % 2) AS state",
        )
        .selectExpr(
            *_RANGE_KEYS,
            "state",
            f"coalesce(sum(starts[state]) OVER ({file_window} {_PRECEDING_ROWS_FRAME}), 0) AS records_before",
            """bool_and(fits[state]) OVER (PARTITION BY file)
               AND sum(n_flips) OVER (PARTITION BY file) % 2 = 0 AS well_quoted""",
        )
    )
    numbered_lines = lookup(
        lines, ranges.filter("well_quoted"), _RANGE_KEYS
    ).selectExpr(
        "*",
        "records_before + starts[state] - 1 AS record_no",
        "parity = state AND NOT flips AS is_whole",
    )
    sorted_lines_sql = "sort_array(collect_list(struct(range_start, place, line))).line"
    multiline_records = (
        numbered_lines.filter("NOT is_whole")
        .groupBy("file", "record_no")
        .agg(F.expr(rf"array_join({sorted_lines_sql}, '\n') AS line"))
    )
    records = (
        numbered_lines.filter("is_whole AND counts")
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    record_text = F.expr(
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    return CsvSplitResult(
        with_columns_evaluated_once(
            records, {"cells": csv_text.split_nullable_cells(record_text)}
        ).drop("line"),
        ranges.filter("NOT well_quoted").select("file").distinct(),
    )


def read_text_columns(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return one file's column names and data records, with ``record_no`` (from 1) and ``cells``."""
    parsed = split_files(spark, path)
    parsed.refuse_broken()
    header = parsed.records.filter("record_no = 0").first()
    column_names = [name or "" for name in header.cells] if header else []
    return column_names, parsed.records.filter("record_no > 0").drop("file")


def read_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one file with an explicit schema, adding ``record_no``. Raise on a header mismatch."""
    expected_schema = StructType.fromDDL(schema)
    column_names, records = read_text_columns(spark, path)
    if column_names != expected_schema.names:
        raise ValidationError(
            f"{path} has the columns {column_names}, not {expected_schema.names}."
        )
    typed_columns = (
        F.col("cells")[i].cast(f.dataType).alias(f.name)
        for i, f in enumerate(expected_schema)
    )
    return records.select("record_no", *typed_columns)


def _read_text_lines(
    spark: SparkSession, path: str, name_pattern: str | None
) -> DataFrame:
    """Read lines in the ``file_trees.read_lines`` format, even from paths only Spark can access."""
    if name_pattern:
        with suppress(files.OutOfReach):
            return file_trees.read_lines(spark, path, name_pattern)
    options = (
        {"pathGlobFilter": name_pattern, "recursiveFileLookup": True}
        if name_pattern
        else {}
    )
    return spark.read.text(path, lineSep="\n", **options).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS range_start",
        "monotonically_increasing_id() AS place",
        "value",
    )


def _with_quote_parity(lines: DataFrame, keep_blank: bool) -> DataFrame:
    """Annotate each line with the ``parity`` of the preceding quotes in its byte range.

    The array columns are indexed by the range's initial state: 0 outside quotes, 1 inside.
    ``starts`` is the range's running record count, and ``fits`` marks valid quoting in the line.
    """
    range_window = "PARTITION BY file, range_start ORDER BY place"

    def build_record_count_sql(state: int) -> str:
        return f"count_if(counts AND parity = {state}) OVER ({range_window} ROWS UNBOUNDED PRECEDING)"

    def has_valid_quoting(state: int) -> Column:
        in_quotes = f"(parity <> {state})"
        balanced_line = rf"""concat(if({in_quotes}, '"', ''), line, if({in_quotes} <> flips, '"\n', '\n'))"""
        return ~F.col("line").contains('"') | csv_text.is_well_quoted(
            F.expr(balanced_line)
        )

    return (
        lines.selectExpr(
            *_RANGE_KEYS,
            "place",
            "value AS line",
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS flips""",
            rf"{keep_blank} OR value NOT IN ('', '\r') AS counts",
        )
        .selectExpr(
            "*",
            f"count_if(flips) OVER ({range_window} {_PRECEDING_ROWS_FRAME}) % 2 AS parity",
        )
        .withColumn(
            "starts",
            F.expr(f"array({build_record_count_sql(0)}, {build_record_count_sql(1)})"),
        )
        .withColumn("fits", F.array(has_valid_quoting(0), has_valid_quoting(1)))
    )
