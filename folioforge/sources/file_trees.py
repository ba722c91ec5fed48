"""Distributed reader for directory trees with many small text files.

Spark's built-in readers collect every file's status on the driver and launch a task per few dozen
files. This reader distributes the top-level entries across tasks, which list and read them.
"""

from __future__ import annotations

import codecs
import io
import posixpath
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from folioforge.operators.skew import spread
from folioforge.sources import files

# Files are split into byte ranges of about this size, aligned to line boundaries.
RANGE_BYTES = 64 << 10
_BATCH_BYTES = 4 << 20
_BRANCHES_PER_BATCH = 10_000


def read_lines(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """Recursively read files matching ``name_pattern``, with one ``value`` per LF-delimited line.

    Each row also has the ``file`` URI, its byte range's offset (``range_start``) and its line index
    in that range (``place``). As in Spark, hidden files, hidden directories and BOMs are skipped.
    """
    file_system, root = files.resolve_arrow_filesystem(spark, folder)
    root_uri = files.qualified(spark, folder).rstrip("/")

    def list_root_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            if entries := _list_entries(file_system, root):
                table = pa.table(list(zip(*entries)), ["path", "is_file"])
                yield from table.to_batches(_BRANCHES_PER_BATCH)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        rows = []
        n_bytes = 0
        column_names = ["file", "range_start", "text"]
        for path in _find_matching_files(file_system, entries, name_pattern):
            for offset, chunk in _read_byte_ranges(file_system, path):
                rows.append((root_uri + quote(path.removeprefix(root)), offset, chunk))
                if (n_bytes := n_bytes + len(path) + len(chunk)) >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), column_names)
                    rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), column_names)

    root_entries = spark.range(1, numPartitions=1).mapInArrow(
        list_root_entries, "path string, is_file boolean"
    )
    ranges = spread(root_entries, "path").mapInArrow(
        read_partition, "file string, range_start bigint, text binary"
    )
    return ranges.selectExpr(
        "file",
        "range_start",
        r"posexplode(split(string(text), '\n')) AS (place, value)",
    )


def _list_entries(file_system: FileSystem, folder: str) -> list[tuple[str, bool]]:
    file_infos = file_system.get_file_info(FileSelector(folder))
    return [
        (x.path, x.is_file)
        for x in file_infos
        if not x.base_name.startswith(("_", "."))
    ]


def _find_matching_files(
    file_system: FileSystem, entries: Iterable[tuple[str, bool]], name_pattern: str
) -> Iterator[str]:
    for path, is_file in entries:
        if not is_file:
            yield from _find_matching_files(
                file_system, _list_entries(file_system, path), name_pattern
            )
        elif fnmatchcase(posixpath.basename(path), name_pattern):
            yield path


def _read_byte_ranges(
    file_system: FileSystem, path: str
) -> Iterator[tuple[int, bytes]]:
    with io.BufferedReader(file_system.open_input_stream(path)) as stream:
        offset = 0
        while chunk := stream.read(RANGE_BYTES) + stream.readline():
            yield offset, (
                chunk if offset else chunk.removeprefix(codecs.BOM_UTF8)
            ).removesuffix(b"\n")
            offset += len(chunk)
