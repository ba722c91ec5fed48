"""File system helpers built on the Hadoop API, so they work on any storage Spark can read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class OutOfReach(OSError):
    """Raised when Spark can read a location but Python code on the executors cannot."""


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a directory or glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of each path matching a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def has_format(spark: SparkSession, path: str, extension: str) -> bool:
    """Return whether the path has the extension or is a directory containing files that do."""
    has_extension = path.rstrip("/").lower().endswith(f".{extension}")
    return has_extension or glob_exists(spark, f"{path}/*.{extension}")


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all paths matching a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in matches
    )


def qualified(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_filesystem(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for accessing a location from Python workers.

    PyArrow has no access to Hadoop's credentials or its other file system implementations.
    """
    uri = qualified(spark, path)
    try:
        file_system, arrow_path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        file_system.get_file_info(arrow_path)
    except (pa.ArrowException, OSError) as error:
        raise OutOfReach(
            f"Tasks open {uri} through PyArrow, which fails: {error}"
        ) from error
    return file_system, arrow_path.rstrip("/")


def list_scan_files(df: DataFrame) -> DataFrame:
    """Return the URI of each input ``file`` Spark listed for a scan, including empty files."""
    uris = pa.array(df.inputFiles(), pa.string())
    return df.sparkSession.createDataFrame(pa.table({"file": uris}))


def relative_path(spark: SparkSession, folder: str, uri: str) -> Column:
    """Convert a column of file URIs under ``folder`` to decoded paths relative to it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    prefix = file_system.makeQualified(hadoop_path).toUri().getPath().rstrip("/")
    path = f"url_decode(replace(regexp_replace({uri}, '^[^:/]+:(//[^/]*)?', ''), '+', '%2B'))"
    return F.expr(f"substring({path}, {len(prefix) + 2})")


def count_files(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories matching a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of every file at or under the given paths."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = "sum(CAST(xxhash64(path, length, modificationTime) AS decimal(20, 0)))"
    return str(listing.selectExpr(digest).first()[0])


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the line in a marker file or its backup, or an empty string if neither is complete."""
    for marker_path in (path, f"{path}.spare"):
        file_system, hadoop_path = _resolve_hadoop_path(spark, marker_path)
        if file_system.exists(hadoop_path):
            stream = file_system.open(hadoop_path)
            try:
                content = bytes(stream.readAllBytes())
            finally:
                stream.close()
            if content.endswith(b"\n"):
                return content[:-1].decode()
    return ""


def write_marker(spark: SparkSession, path: str, line: str) -> None:
    """Create or overwrite a marker file and its backup, so that a crash leaves one copy intact."""
    for marker_path in (f"{path}.spare", path):
        file_system, hadoop_path = _resolve_hadoop_path(spark, marker_path)
        stream = file_system.create(hadoop_path, True)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()


def concatenate(spark: SparkSession, sources: Sequence[str], target: str) -> None:
    """Concatenate files into a ``target`` in the same directory. The sources may be deleted.

    HDFS only relinks their blocks. File systems without native concat use a streaming copy.
    """
    file_system, target_path = _resolve_without_checksums(spark, target)
    parts = [_resolve_hadoop_path(spark, source)[1] for source in sources]
    parts = [part for part in parts if file_system.getFileStatus(part).getLen()]
    if file_system.hasPathCapability(target_path, "fs.capability.paths.concat"):
        file_system.create(target_path).close()
        file_system.concat(target_path, _to_java_array(spark, "fs.Path", parts))
        return
    with closing(file_system.create(target_path)) as output_stream:
        for part in parts:
            with closing(file_system.open(part)) as input_stream:
                input_stream.transferTo(output_stream)


def require_not_directory(spark: SparkSession, target: str) -> None:
    """Raise ``IsADirectoryError`` if the target file path is an existing directory."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if file_system.isDirectory(target_path):
        raise IsADirectoryError(f"{target} is a folder, so no file can take its name.")


def replace_file(spark: SparkSession, draft: str, target: str) -> None:
    """Atomically rename ``draft`` to ``target``, overwriting any existing file."""
    require_not_directory(spark, target)
    file_system, target_path = _resolve_without_checksums(spark, target)
    source_path = _resolve_hadoop_path(spark, draft)[1]
    if file_system.getUri().getScheme() != "file":
        overwrite = [_get_hadoop_class(spark, "fs.Options$Rename").OVERWRITE]
        options = _to_java_array(spark, "fs.Options$Rename", overwrite)
        _get_hadoop_class(spark, "fs.FileUtil").rename(
            file_system, source_path, target_path, options
        )
    elif not file_system.rename(source_path, target_path):
        raise OSError(f"{draft} could not be renamed to {target}.")


def rename_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Rename a directory unless ``target`` exists. If two renames race, one nests in the other."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if not file_system.exists(target_path):
        file_system.rename(_resolve_hadoop_path(spark, folder)[1], target_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique subdirectory that is deleted on application exit. ``parent`` is kept."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def mark_temporary(spark: SparkSession, folder: str) -> None:
    """Register a renamed ``make_temporary_folder`` directory for deletion on exit."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete a ``make_temporary_folder`` directory before exit. No-op for any other path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a ``make_temporary_folder`` directory and delete it when the context exits."""
    folder = make_temporary_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        remove_temporary_folder(spark, folder)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_without_checksums(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Resolve a path, bypassing local checksum sidecar files, which an atomic rename cannot move."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.getUri().getScheme() == "file":
        file_system = _get_hadoop_class(spark, "fs.RawLocalFileSystem")()
        file_system.initialize(hadoop_path.toUri(), spark._jsc.hadoopConfiguration())
    return file_system, hadoop_path


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _to_java_array(
    spark: SparkSession, kind: str, items: Sequence[JavaObject]
) -> JavaObject:
    array = spark.sparkContext._gateway.new_array(
        _get_hadoop_class(spark, kind), len(items)
    )
    for index, item in enumerate(items):
        array[index] = item
    return array
