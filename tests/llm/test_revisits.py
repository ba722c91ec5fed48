"""Test that WARC revisits resolve to the correct response and headers. All records are synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from folioforge.llm import warc
from folioforge.llm.revisits import resolve_revisits

REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/server-not-modified"


def make_warc_record(
    record_id, url, offset_seconds, headers, body=None, status=200, extra=()
):
    """Build a WARC response record, or a not-modified revisit record if ``body`` is None."""
    status_line = (
        "HTTP/1.1 304 Not Modified" if body is None else f"HTTP/1.1 {status} OK"
    )
    block = "\r\n".join([status_line, *headers, "", ""]).encode("latin-1") + (
        body or b""
    )
    timestamp = (
        "never"
        if offset_seconds is None
        else datetime(2025, 3, 9) + timedelta(seconds=offset_seconds)
    )
    warc_headers = [
        "WARC/1.0",
        *extra,
        f"WARC-Type: {'revisit' if body is None else 'response'}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {str(timestamp).replace(' ', 'T')}Z",
        f"WARC-Target-URI: {url}",
        *([f"WARC-Profile: {REVISIT_PROFILE}"] if body is None else []),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + block + b"\r\n\r\n"


@pytest.fixture
def resolve(spark):
    def parse_and_resolve(records):
        raw = spark.createDataFrame(
            pa.table({"record": pa.array(records, pa.binary())})
        )
        parsed = warc.parse_records(raw.withColumn("fields", F.lit("own")))
        rows = resolve_revisits(parsed.withColumn("url", F.lit("own"))).collect()
        assert len(rows) == len({row.record_id for row in rows})
        return {row.record_id: row for row in rows}

    return parse_and_resolve


def test_checks_validators_merges_headers_and_handles_malformed_records(resolve):
    url_a = "http://a.example/"
    url_b = "http://b.example/"
    body = b"\xff\r\n\r\n\x00" * 300_000
    original_headers = [
        'ETag: "1"',
        "Last-Modified: Monday",
        "Vary: a",
        "Vary: b",
        "Content-Type: x;\r\n\té",
    ]
    revisit_headers = [
        'etag:"1"',
        "VARY: c",
        "Content-Length: 0",
        "Content-Type: y",
        "Connection: close",
    ]
    rows = resolve(
        [
            make_warc_record("loses the tie", url_a, 10, original_headers, b"other"),
            *[make_warc_record("original", url_a, 10, original_headers, body)] * 2,
            make_warc_record("error page", url_a, 11, [], b"gone", status=500),
            make_warc_record(
                "cut",
                url_a,
                12,
                original_headers,
                b"half",
                extra=["WARC-Truncated: length"],
            ),
            make_warc_record("short", url_a, 13, original_headers, b"0123456789")[:-9],
            *[
                make_warc_record(
                    "strong", "HTTP://A.example:80?utm_x=1#top", 20, revisit_headers
                )
            ]
            * 2,
            make_warc_record("weak", url_a, 20, ['ETag: W/"1"']),
            make_warc_record("dated", url_a, 20, ["Last-Modified: Monday"]),
            make_warc_record(
                "other tag", url_a, 20, ['ETag: "2"', "Last-Modified: Monday"]
            ),
            make_warc_record("silent", url_a, 20, []),
            make_warc_record("same instant", url_a, 10, revisit_headers),
            make_warc_record("undated", url_a, None, revisit_headers),
            make_warc_record("nowhere", "", 20, revisit_headers),
            make_warc_record(
                "other profile",
                url_a,
                20,
                revisit_headers,
                extra=["WARC-Profile: identical-payload-digest"],
            ),
            make_warc_record(
                "plain", url_b, 1, [], b"", extra=["WARC-Payload-Digest: sha1:A"]
            ),
            make_warc_record("both silent", url_b, 2, []),
            make_warc_record(
                "other digest", url_b, 2, [], extra=["WARC-Payload-Digest: sha1:B"]
            ),
            *(
                None,
                b"",
                b"\xfe junk",
                b"WARC/1.0\r\nContent-Length: 2147483647\r\n\r\n",
            ),
        ]
    )
    assert {record_id: row.outcome for record_id, row in rows.items()} == {
        **dict.fromkeys(["strong", "weak", "dated", "both silent"], "resolved"),
        **dict.fromkeys(["other tag", "silent", "other digest"], "validator_mismatch"),
        **dict.fromkeys(["same instant", "undated", "nowhere"], "no_original"),
    }
    assert (rows["strong"].original_id, rows["strong"].payload) == ("original", body)
    assert rows["strong"].headers == [
        ("last-modified", "Monday"),
        ("content-type", "x; é"),
        ("etag", '"1"'),
        ("vary", "c"),
    ]
    assert rows["other tag"].payload is rows["other tag"].headers is None


def test_resolves_to_latest_prior_response_within_and_across_hours(resolve):
    rng = random.Random(1)
    captures = [
        (
            f"{i:04}",
            f"http://{rng.choice('aaab')}.example/",
            600 * rng.randrange(200),
            i % 5,
        )
        for i in range(600)
    ]
    rows = resolve(
        [
            make_warc_record(*c[:3], [], None if c[3] else c[0].encode())
            for c in captures
        ]
    )
    for record_id, url, offset_seconds, is_revisit in captures:
        prior_responses = [
            (s, n.encode())
            for n, u, s, r in captures
            if u == url and s < offset_seconds and not r
        ]
        assert (
            not is_revisit
            or rows[record_id].payload == max(prior_responses, default=(0, None))[1]
        )


def test_empty_input_returns_no_rows(resolve):
    assert resolve([]) == {}


def test_canonicalizes_urls(frame):
    cases = {
        " HTTPS://Example.org:443/A?z=1&utm_source=x&a=2#top": "https://example.org/A?a=2&z=1",
        "http://example.org:443?gclid=1": "http://example.org:443/",
        "http://example.org/#a?b": "http://example.org/",
        "urn:X": "urn:X",
        "": None,
        None: None,
    }
    urls = frame("url string", [(url,) for url in cases])
    assert dict(urls.select("url", warc.canonicalize_url("url")).collect()) == cases


def test_splits_records_by_content_length(spark, tmp_path):
    inner = make_warc_record("inner", "http://a.example/", 1, [], b"x")
    outer = make_warc_record("outer", "http://a.example/", 2, [], b"\r\n\r\n" + inner)
    (tmp_path / "plain.warc").write_bytes(outer + inner)
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(outer) + gzip.compress(inner)
    )
    parsed = warc.parse_records(warc.read_records(spark, str(tmp_path)))
    expected = [("inner", b"x"), ("outer", b"\r\n\r\n" + inner)] * 2
    assert sorted(parsed.select("record_id", "payload").collect()) == sorted(expected)


def test_flags_corrupt_archives_and_recovers_complete_records(spark, tmp_path):
    first, second = (
        make_warc_record(record_id, "http://a.example/", 1, [], b"x" * 99)
        for record_id in "12"
    )
    # Simulate corruption: two truncated archives and one with trailing non-gzip bytes.
    (tmp_path / "cut.warc").write_bytes(first + second[:-50])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:-30]
    )
    (tmp_path / "noise.warc.gz").write_bytes(gzip.compress(first) + b"noise")
    records = warc.read_records(spark, str(tmp_path))
    assert len({row.archive for row in records.filter("damaged").collect()}) == 3
    assert (
        warc.parse_records(records).filter("complete").select("record_id").collect()
        == [("1",)] * 3
    )
