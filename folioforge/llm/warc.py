"""Read and parse WARC web archives (ISO 28500) into one row per record."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.llm.expressions import let
from folioforge.operators.columns import with_columns_evaluated_once

# Query parameters that track the traffic source and do not identify the page.
TRACKING_PARAMETER = r"(?i)^(utm_[^=]*|gclid|fbclid)(=|$)"

_BLANK_LINE = "\r\n\r\n"
_RECORDS_PER_BATCH = 256
_READ_BYTES = 1 << 20


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` and its source ``archive`` from plain or gzipped WARC files at ``path``.

    A truncated or corrupt archive yields the records before the error, then one row flagged
    ``damaged`` containing the partial record. Each task holds one file in memory at a time; by
    convention, WARC files are at most 1 GB.
    """

    def split_archives(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        archives = (
            row
            for batch in file_batches
            for row in zip(batch["path"], batch["content"])
        )
        rows = (
            (name.as_py(), *row)
            for name, data in archives
            for row in _iter_records(data.as_py())
        )
        while batch_rows := list(islice(rows, _RECORDS_PER_BATCH)):
            yield pa.record_batch(
                [*map(pa.array, zip(*batch_rows))], ["archive", "record", "damaged"]
            )

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(
        split_archives, "archive string, record binary, damaged boolean"
    )


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse each ``record`` into columns. Missing or malformed fields are null and never raise.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile``,
    ``payload_digest``, a ``complete`` flag, and the HTTP ``status``, ``headers`` (lowercase
    ``name`` and ``value``, in their original order) and ``payload``.
    """
    text = F.col("record").cast("string")
    header_ends = {
        name: F.octet_length(F.substring_index(text, _BLANK_LINE, n)) + len(_BLANK_LINE)
        for n, name in enumerate(("warc_end", "http_end"), 1)
    }
    records = with_columns_evaluated_once(
        raw_records.select(F.col("record").cast("binary")), header_ends
    )
    http_head = F.expr(
        "decode(substring(record, warc_end + 1, http_end - warc_end), 'ISO-8859-1')"
    )
    records = with_columns_evaluated_once(
        records,
        {
            "fields": _parse_headers(
                F.expr("make_valid_utf8(string(substr(record, 1, warc_end)))")
            ),
            "headers": _parse_headers(http_head),
            "status": F.regexp_extract(http_head, r"^HTTP/\S+ (\d{3})", 1).try_cast(
                "int"
            ),
        },
    )
    fields = F.col("fields")
    block_end = F.try_add(
        "warc_end", get_header(fields, "content-length").try_cast("int")
    )
    is_complete = (F.octet_length("record") >= block_end) & get_header(
        fields, "warc-truncated"
    ).isNull()
    payload_length = F.try_subtract(block_end, "http_end")
    return records.select(
        get_header(fields, "warc-record-id").alias("record_id"),
        F.lower(get_header(fields, "warc-type")).alias("warc_type"),
        F.btrim(get_header(fields, "warc-target-uri"), F.lit("<>")).alias("target_uri"),
        get_header(fields, "warc-date").try_cast("timestamp").alias("warc_date"),
        F.btrim(get_header(fields, "warc-profile"), F.lit("<>")).alias("profile"),
        get_header(fields, "warc-payload-digest").alias("payload_digest"),
        F.coalesce(is_complete, F.lit(False)).alias("complete"),
        "status",
        "headers",
        F.substring("record", F.col("http_end") + 1, payload_length).alias("payload"),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching the lowercase ``name``, or null."""
    return F.get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def canonicalize_url(url: Column | str) -> Column:
    """Normalize a URL to its canonical form.

    Lowercases the scheme and host, removes the default port, fragment and tracking parameters,
    sorts the remaining query parameters and replaces an empty path with ``/``.
    """

    def normalize(stripped_url: Column) -> Column:
        base_url = F.substring_index(stripped_url, "?", 1)
        origin = F.regexp_extract(base_url, r"^[^:/]+://[^/]*", 0)
        path = F.substr(base_url, F.length(origin) + 1)
        query_params = F.filter(
            F.split(F.substr(stripped_url, F.length(base_url) + 2), "&"),
            lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
        )
        return F.concat_ws(
            "?",
            F.concat(
                F.regexp_replace(
                    F.lower(origin), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
                ),
                F.when(path == "", "/").otherwise(path),
            ),
            F.when(
                F.size(query_params) > 0, F.array_join(F.sort_array(query_params), "&")
            ),
        )

    return F.when(
        F.trim(url) != "", let(F.substring_index(F.trim(url), "#", 1), normalize)
    )


def _parse_headers(header_block: Column) -> Column:
    """Parse headers into name/value structs, skipping the start line and joining folded lines."""

    def parse_line(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.substr(line, F.instr(line, ":") + 1)
        return F.struct(
            F.lower(F.trim(name)).alias("name"),
            F.btrim(value, F.lit(" \t")).alias("value"),
        )

    lines = F.split(F.regexp_replace(header_block, r"\r\n[ \t]+", " "), "\r\n")
    return F.transform(
        F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_line
    )


def _iter_records(content: bytes) -> Iterator[tuple[bytes, bool]]:
    """Yield a ``(record, damaged)`` pair for each record in an archive.

    Records are framed by Content-Length, so a payload can contain anything, even another archive.
    """
    stream, header = io.BytesIO(content), b""
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for header in filter(lambda line: line.startswith(b"WARC/"), stream):
            for line in stream:
                header += line
                if not line.strip():
                    break
            length_match = re.search(rb"(?im)^content-length:\s*(\d+)", header)
            remaining, chunks = int(length_match[1]) if length_match else 0, []
            while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
                chunks.append(chunk)
                remaining -= len(chunk)
            yield b"".join([header, *chunks]), remaining > 0 or not length_match
            header = b""
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield header, True
