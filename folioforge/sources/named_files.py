"""CSV files with stable names, for users and dashboards. Each file is replaced atomically.

Spark's writers generate their own file names. This module writes to a hidden temporary file and
renames it once complete, so a reader sees either the old file or the new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fnmatch import fnmatchcase
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.operators.skew import lookup, spread
from folioforge.sources import files
from folioforge.sources.csv_files import csv_reader
from folioforge.sources.lease import Lease, LeaseError
from folioforge.sources.scratch import materialize

_BUFFER_BYTES = 1 << 16


def csv_field(column: str) -> Column:
    """Format a column as a CSV field. Nulls are empty, numbers are unrounded and dates are ISO."""
    text = F.col(column).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'\A\z|[",\r\n]'), quoted).otherwise(
        F.coalesce(text, F.lit(""))
    )


def to_csv_line(columns: Sequence[str]) -> Column:
    """Format the columns as one CSV record."""
    return F.concat_ws(",", *map(csv_field, columns))


def write_files(lines_df: DataFrame, output_dir: str, lease: Lease) -> None:
    """Overwrite each ``file_path`` with its ``header``, then each ``line`` in ``row_no`` order.

    Each task streams out its own files. Other files in the folder are left unchanged.
    """
    target = _OutputFolder(lines_df.sparkSession, output_dir, lease)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (path, header), file_rows in groupby(rows, itemgetter(0, 1)):
            records = chain([header], map(itemgetter(2), file_rows))
            target.replace(path, (f"{record}\n".encode() for record in records))
        yield from ()

    repartitioned_df = spread(
        lines_df.select("file_path", "header", "line", "row_no"), "file_path"
    )
    sorted_df = repartitioned_df.sortWithinPartitions("file_path", "row_no").drop(
        "row_no"
    )
    sorted_df.mapInArrow(write_partition, "file_path string").write.format("noop").mode(
        "append"
    ).save()


def copy_latest_files(
    copies_df: DataFrame, output_dir: str, name_pattern: str, lease: Lease
) -> None:
    """Overwrite each ``file_path`` with the matching file in ``source`` whose name sorts last."""
    target = _OutputFolder(copies_df.sparkSession, output_dir, lease)

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_dir, path in zip(*batch.to_pydict().values()):
                target.replace(path, target.read_newest(source_dir, name_pattern))
        yield from ()

    repartitioned_df = spread(copies_df.select("source", "file_path"), "file_path")
    repartitioned_df.mapInArrow(copy_files, "file_path string").write.format(
        "noop"
    ).mode("append").save()


def replace_sorted_files(
    tables: Mapping[str, DataFrame], output_dir: str, lease: Lease
) -> None:
    """Replace a few large files with sorted tables, renaming them only once all are complete.

    Tasks sort and format the rows into ordered part files, which are then concatenated.
    """
    spark = lease.spark
    for name in tables:
        files.require_not_directory(spark, f"{output_dir}/{name}")
    with files.temporary_folder(spark, output_dir, "_drafts") as staging_dir:
        for name, df in tables.items():
            parts_dir = f"{staging_dir}/{name}"
            df.select(to_csv_line(df.columns)).write.text(
                parts_dir, compression="none", lineSep="\n"
            )
            files.write_marker(spark, f"{parts_dir}/header", ",".join(df.columns))
            part_names = [
                "header",
                *sorted(
                    files.list_matching_names(spark, f"{parts_dir}/part-*"),
                    key=_part_sort_key,
                ),
            ]
            files.concatenate(
                spark,
                [f"{parts_dir}/{part_name}" for part_name in part_names],
                f"{parts_dir}/whole",
            )
        lease.check()
        for name in tables:
            files.replace_file(
                spark, f"{staging_dir}/{name}/whole", f"{output_dir}/{name}"
            )


def read_named_files(
    spark: SparkSession, folder: str, file_name: str, schema: str
) -> DataFrame:
    """Read all ``<folder>/*/<file_name>`` files, adding ``file_path`` and ``record_no``."""
    if not files.exists(spark, folder):
        return spark.createDataFrame(
            [], f"file_path string, {schema}, record_no bigint"
        )
    reader = csv_reader(spark).options(mode="FAILFAST", recursiveFileLookup=True)
    # Each file is read in full by a single task, so its record IDs are consecutive.
    records_df = materialize(
        reader.csv(folder, schema, pathGlobFilter=file_name).selectExpr(
            "substring_index(_metadata.file_path, '/', -2) AS file_path",
            "*",
            "monotonically_increasing_id() AS record_no",
        )
    )
    offsets_df = records_df.groupBy("file_path").agg(
        F.expr("min(record_no) - 1 AS before")
    )
    joined_df = lookup(records_df, offsets_df, ["file_path"])
    return joined_df.withColumn("record_no", F.expr("record_no - before")).drop(
        "before"
    )


def _part_sort_key(part_name: str) -> tuple[int, int, str]:
    return int(part_name.split("-")[1]), len(part_name), part_name


class _OutputFolder:
    """Executor-side access to an output folder, with writes guarded by a lease."""

    def __init__(self, spark: SparkSession, output_dir: str, lease: Lease) -> None:
        self.store, self.root = files.resolve_arrow_filesystem(spark, output_dir)
        _, self.claim = files.resolve_arrow_filesystem(spark, lease.claim)
        _, self.revocation = files.resolve_arrow_filesystem(spark, lease.revocation)

    def replace(self, path: str, chunks: Iterable[bytes]) -> None:
        if not self._exists(self.claim):
            raise LeaseError(
                f"This task finds no lease on {self.root}. Do all executors share it?"
            )
        parent_dir = f"{self.root}/{path}".rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        self.store.create_dir(parent_dir)
        try:
            with self.store.open_output_stream(
                temp_path, buffer_size=_BUFFER_BYTES
            ) as stream:
                stream.writelines(chunks)
            if self._exists(self.revocation):
                raise LeaseError(
                    f"This run stalled, and another has taken over {self.root}."
                )
            self.store.move(temp_path, f"{self.root}/{path}")
        except BaseException:
            if self._exists(temp_path):
                self.store.delete_file(temp_path)
            raise

    def read_newest(self, source_dir: str, name_pattern: str) -> Iterator[bytes]:
        listing = self.store.get_file_info(FileSelector(f"{self.root}/{source_dir}"))
        latest_path = max(
            file.path for file in listing if fnmatchcase(file.base_name, name_pattern)
        )
        with self.store.open_input_stream(latest_path) as stream:
            yield from iter(lambda: stream.read(_BUFFER_BYTES), b"")

    def _exists(self, path: str) -> bool:
        return self.store.get_file_info(path).type != FileType.NotFound
