"""Validate every Parquet file in a directory against an expected schema.

With an explicit schema, Spark reads missing columns as nulls; without one, it inspects a single
file. Either way, schema drift in one file goes undetected, so tasks here validate every footer.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folioforge import schemas
from folioforge.operators.skew import spread
from folioforge.sources import files

_AUDIT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "status": pa.string(),
        "bad_columns": pa.list_(pa.string()),
        "n_rows": pa.int64(),
    }
)

# Maps the (physical, logical) Parquet types used by the inputs to Spark types.
_SPARK_TYPES = {
    ("BOOLEAN", "None"): "boolean",
    ("INT32", "Date"): "date",
    ("INT64", "None"): "bigint",
    ("INT64", "Int"): "bigint",
    ("INT64", "Timestamp"): "timestamp",
    ("INT96", "None"): "timestamp",
    ("DOUBLE", "None"): "double",
    ("BYTE_ARRAY", "String"): "string",
}


def audit_files(
    spark: SparkSession, folder: str, schema: str, *, read_pages: bool = False
) -> DataFrame:
    """Return each file's relative ``file_name``, audit ``status``, ``bad_columns`` and ``n_rows``.

    The status is, in order of precedence, 'unreadable', 'missing_column', 'wrong_type' or 'ok'.
    Column names are case-sensitive; column order and extra columns are ignored. Only flat columns
    can pass the type check. With ``read_pages``, the expected columns are also decoded to detect
    corrupt pages in files with a valid footer. As in Spark, hidden files are skipped.
    """
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    file_system, root = files.resolve_arrow_filesystem(spark, folder)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for file_name in batch["file_name"].to_pylist():
                # Failing to open a file does not mean it is corrupt, so let the task fail.
                with file_system.open_input_file(f"{root}/{file_name}") as input_file:
                    result = (
                        file_name,
                        *_validate_file(input_file, expected_types, read_pages),
                    )
                results.append(dict(zip(_AUDIT_SCHEMA.names, result)))
            yield pa.RecordBatch.from_pylist(results, _AUDIT_SCHEMA)

    listing = files.list_scan_files(_create_reader(spark, schema).parquet(folder))
    file_names = listing.select(
        files.relative_path(spark, folder, "file").alias("file_name")
    )
    return spread(file_names, "file_name").mapInArrow(
        audit_partition, schemas.FILE_VERDICTS
    )


def column_names(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a single Parquet file."""
    file_system, arrow_path = files.resolve_arrow_filesystem(spark, path)
    return pq.read_schema(arrow_path, filesystem=file_system).names


def read_valid_files(
    spark: SparkSession, folder: str, schema: str, audit_results: DataFrame
) -> DataFrame:
    """Read the files that ``audit_files`` marked 'ok', adding a ``file_name`` column.

    The filter prunes Spark's file listing, so no other file is opened, even one added after the
    audit. Like the listing, the filter holds one entry per file. File names are derived from URIs
    once per file, because deriving them per row would cost more than reading the row.
    """
    uri_column = "_metadata.file_path"
    listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        F.col(uri_column).alias("file_uri"),
        files.relative_path(spark, folder, uri_column).alias("file_name"),
    )
    valid_files = listing.join(
        audit_results.filter("status = 'ok'"), "file_name", "left_semi"
    ).toArrow()
    uri_literals = ", ".join(
        f"string(X'{x.encode().hex()}')" for x in valid_files["file_uri"].to_pylist()
    )
    df = (
        _create_reader(spark, schema)
        .parquet(folder)
        .withColumn("file_uri", F.col(uri_column))
    )
    file_names = F.broadcast(spark.createDataFrame(valid_files))
    return (
        df.filter(f"file_uri IN ({uri_literals or 'NULL'})")
        .join(file_names, "file_uri")
        .drop("file_uri")
    )


def _create_reader(spark: SparkSession, schema: str) -> DataFrameReader:
    return spark.read.schema(schema).option("recursiveFileLookup", True)


def _validate_file(
    input_file: pa.NativeFile, expected_types: Mapping[str, str], read_pages: bool
) -> tuple[str, list[str], int | None]:
    try:
        parquet_file = pq.ParquetFile(
            input_file, buffer_size=1 << 20, page_checksum_verification=True
        )
        columns = parquet_file.schema_arrow.names
        if read_pages:
            columns_to_read = [name for name in expected_types if name in columns]
            for batch in parquet_file.iter_batches(
                columns=columns_to_read, use_threads=False
            ):
                batch.validate()
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        return "unreadable", [], None
    actual_types = {
        column.path: _get_spark_type(column) for column in parquet_file.schema
    }
    missing = [name for name in expected_types if name not in columns]
    mismatched = [
        x
        for x, dtype in expected_types.items()
        if actual_types.get(x) != dtype or columns.count(x) > 1
    ]
    status = "missing_column" if missing else "wrong_type" if mismatched else "ok"
    return status, missing or mismatched, parquet_file.metadata.num_rows


def _get_spark_type(column: pq.ColumnSchema) -> str | None:
    logical_type = json.loads(column.logical_type.to_json())
    is_supported = (
        column.max_repetition_level == 0
        and logical_type.get("isSigned", True)
        and logical_type.get("isAdjustedToUTC", True)
        and logical_type.get("timeUnit") != "nanoseconds"
    )
    return (
        _SPARK_TYPES.get((column.physical_type, logical_type["Type"]))
        if is_supported
        else None
    )
