"""Read and write CSV files with headers so that any text round-trips losslessly."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from folioforge.sources import csv_records, files
from folioforge.sources.scratch import materialize

_log = logging.getLogger(__name__)

# Files above this size are split and read in parallel.
SPLIT_ABOVE_BYTES = 32 << 20
# Column name and value of the single partition in each output directory.
_EDITION, _CURRENT = "edition", "current"

# Follow RFC 4180: escape quotes by doubling (Spark defaults to a backslash) and keep whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV directory at ``path``. Nulls become empty fields; empty strings, ``""``.

    Part files go to a single partition, ``edition=current``. Dynamic partition overwrite stages
    them and swaps the partition on commit, so an earlier failure leaves the existing data intact.
    """
    spark = df.sparkSession
    partition_path = f"{path}/{_EDITION}={_CURRENT}"
    old_part_files = files.list_matching_names(spark, f"{partition_path}/part-*")
    writer = df.withColumn(_EDITION, F.lit(_CURRENT)).write.partitionBy(_EDITION)
    writer.options(**_CSV_OPTIONS, partitionOverwriteMode="dynamic").mode(
        "overwrite"
    ).csv(path)
    # An empty DataFrame replaces no partitions, so overwrite the partition directly.
    if files.list_matching_names(spark, f"{partition_path}/part-*") == old_part_files:
        df.limit(0).write.options(**_CSV_OPTIONS).mode("overwrite").csv(partition_path)


def replace_portfolio(df: DataFrame, path: str, portfolio_id: int | None) -> None:
    """Overwrite one portfolio's rows via ``write_csv``, or all rows if ``portfolio_id`` is None."""
    spark = df.sparkSession
    if portfolio_id is not None and files.exists(spark, path):
        existing_df = read_csv(spark, path, df.schema.toNullable().toDDL())
        df = materialize(
            df.union(existing_df.filter(F.col("portfolio_id") != portfolio_id))
        )
    write_csv(df, path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_csv``, failing on a header mismatch or a malformed field."""
    return (
        csv_reader(spark)
        .schema(schema)
        .option("mode", "FAILFAST")
        .csv(_resolve_data_path(spark, path))
    )


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a CSV file, a directory of CSV files, or ``write_csv`` output."""
    return (
        files.has_format(spark, path, "csv") or _resolve_data_path(spark, path) != path
    )


def read_csv_as_text(
    spark: SparkSession, path: str, required: Sequence[str]
) -> DataFrame:
    """Read CSV files as string columns named by each file's header, and union them by name.

    A large file is read in parallel, with its record order added as ``row_no`` unless that column
    already exists. If its quoting is malformed, it falls back to a permissive single-task read.
    """

    def read_file_group(paths: list[str]) -> DataFrame:
        df = _read_by_byte_ranges(spark, path) if paths == [path] else None
        if df is None:
            df = csv_reader(spark).csv(paths)
            df = df.toDF(*(name.removeprefix("\ufeff").strip() for name in df.columns))
        if missing := [name for name in required if name not in df.columns]:
            raise ValueError(
                f"{paths[0]} lacks the columns {missing}; it has {df.columns}."
            )
        return df

    dfs = map(read_file_group, _group_files_by_header(spark, path))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return Spark's built-in reader configured for this CSV dialect; it does not split files."""
    # Spark reads a quoted empty field as null unless nullValue is set to another string.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=null_sentinel
    )


def _read_by_byte_ranges(spark: SparkSession, path: str) -> DataFrame | None:
    if not files.is_file(spark, path) or files.size(spark, path) <= SPLIT_ABOVE_BYTES:
        return None
    try:
        header, records = csv_records.read_text_columns(spark, path)
    except csv_records.CsvQuotingError as error:
        _log.warning("%s One task reads it.", error)
        return None
    column_names = [name.strip() for name in header]
    data_columns = [
        F.get("cells", index).alias(name) for index, name in enumerate(column_names)
    ]
    order_columns = (
        [] if "row_no" in column_names else [F.expr("string(record_no) AS row_no")]
    )
    return records.select(*data_columns, *order_columns)


def _resolve_data_path(spark: SparkSession, path: str) -> str:
    partition_path = f"{path}/{_EDITION}={_CURRENT}"
    return (
        partition_path
        if not files.is_file(spark, path) and files.exists(spark, partition_path)
        else path
    )


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group the files at ``path`` by header. Files from a single Spark write share one header."""
    if files.is_file(spark, path) or files.exists(spark, f"{path}/_SUCCESS"):
        return [[_resolve_data_path(spark, path)]]
    header = F.expr(r"substring_index(string(content), '\n', 1)")
    groups = (
        spark.read.format("binaryFile")
        .load(path)
        .groupBy(header)
        .agg(F.collect_list("path"))
    )
    return sorted(sorted(paths) for _, paths in groups.collect()) or [[path]]
