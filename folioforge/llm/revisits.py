"""Resolve "not modified" WARC revisit records to the full responses they refer to.

A crawler that gets HTTP 304 stores only headers. The body comes from the latest earlier full
response for the same URL, provided that the validators match (RFC 9111, section 4.3.4).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioforge.llm.expressions import let
from folioforge.llm.warc import canonicalize_url, get_header
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.operators.skew import lookup
from folioforge.sources.scratch import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers a 304 may update. Those that describe the stored body or the connection are excluded.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_IS_FULL_RESPONSE = "warc_type = 'response' AND status = 200 AND complete"
_IS_REVISIT = f"warc_type = 'revisit' AND endswith(profile, '{NOT_MODIFIED_PROFILE}')"
_CONTENT_KEY = "xxhash64(record_id, target_uri, payload_digest, headers, payload)"
_CAPTURE_KEY = ["url", "warc_date"]


def resolve_revisits(
    records: DataFrame, updatable_headers: Collection[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per distinct not-modified revisit in the output of ``warc.parse_records``.

    Each row has the revisit's ``record_id``, canonical ``url`` and ``warc_date``, the
    ``original_id`` and ``original_date`` of the latest strictly earlier complete 200 response, and
    an ``outcome``:

    - ``resolved``: ``payload`` and ``headers`` are the original's, with the revisit's header updates.
    - ``validator_mismatch``: the server confirmed a different response, so ``payload`` is null.
    - ``no_original``: there is no such response, or the revisit has no URL or date.

    Ties on timestamp are broken by the greatest ``record_id``. Duplicate records count once, other
    record types and columns are ignored, and empty input gives empty output. The as-of join
    shuffles only keys, and payloads are shuffled once.
    """
    captures = materialize(
        records.filter(f"{_IS_FULL_RESPONSE} OR {_IS_REVISIT}").select(
            "record_id",
            canonicalize_url("target_uri").alias("url"),
            "warc_date",
            F.expr(
                "if(warc_type = 'revisit', struct(headers, payload_digest), NULL) AS revisit"
            ),
            F.expr(f"{_CONTENT_KEY} AS content_key"),
        )
    )
    originals = records.filter(_IS_FULL_RESPONSE).selectExpr(
        "warc_date AS original_date",
        f"{_CONTENT_KEY} AS original_key",
        "struct(headers, payload_digest) AS original",
        "payload",
    )
    revisits = captures.filter("revisit IS NOT NULL").distinct()
    matched = lookup(
        revisits, _find_preceding_responses(captures), _CAPTURE_KEY, "left"
    )
    joined = lookup(matched, originals, ["original_date", "original_key"], "left")
    # Deduplicate only rows that matched a duplicated response, so the rest avoid another shuffle.
    deduplicated = joined.filter("coalesce(copies, 1) = 1").union(
        joined.filter("copies > 1").distinct()
    )

    is_resolved = F.col("outcome") == "resolved"
    return with_columns_evaluated_once(
        deduplicated, {"outcome": _validation_outcome()}
    ).select(
        "record_id",
        *_CAPTURE_KEY,
        "outcome",
        "original_id",
        "original_date",
        F.when(is_resolved, _merge_headers(updatable_headers)).alias("headers"),
        F.when(is_resolved, F.col("payload")).alias("payload"),
    )


def _find_preceding_responses(captures: DataFrame) -> DataFrame:
    """Find the latest earlier response for each revisit's URL and timestamp.

    Captures can be heavily skewed by URL, so the lookup uses two windows. The first covers only
    the distinct timestamps within an hour. The second has one row per hour and forward-fills the
    latest response across hours.
    """
    captures = captures.dropna(subset=_CAPTURE_KEY)
    responses = (
        captures.filter("revisit IS NULL")
        .groupBy(*_CAPTURE_KEY, "record_id", "content_key")
        .agg(F.expr("""struct(warc_date AS original_date, record_id AS original_id,
                content_key AS original_key, count(*) AS copies) AS response"""))
        .select(*_CAPTURE_KEY, "response")
    )
    timeline = (
        responses.union(
            captures.filter("revisit IS NOT NULL").selectExpr(*_CAPTURE_KEY, "NULL")
        )
        .groupBy(*_CAPTURE_KEY)
        .agg(
            F.expr("max(response) AS response"),
            F.expr("bool_or(response IS NULL) AS revisited"),
        )
        .selectExpr("*", "unix_seconds(warc_date) div 3600 AS hour")
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    latest_before_hour = timeline.groupBy("url", "hour").agg(
        F.expr(
            f"max(max(response)) OVER (PARTITION BY url ORDER BY hour {preceding_frame}) AS carried"
        )
    )
    within_hour_sql = f"max(response) OVER (PARTITION BY url, hour ORDER BY warc_date {preceding_frame})"
    return (
        timeline.selectExpr("*", f"{within_hour_sql} AS recent")
        .filter("revisited")
        .join(latest_before_hour, ["url", "hour"])
        .selectExpr(*_CAPTURE_KEY, "coalesce(recent, carried) AS latest")
        .select(*_CAPTURE_KEY, "latest.*")
    )


def _validation_outcome() -> Column:
    """Compute the outcome from the revisit's strongest validator.

    If the revisit has no validator, the original must not have one either.
    """

    def get_header_pair(name: str) -> list[Column]:
        return [
            get_header(F.col(f"{side}.headers"), name)
            for side in ("revisit", "original")
        ]

    (etag, stored_etag), (modified, stored_modified) = get_header_pair(
        "etag"
    ), get_header_pair("last-modified")
    same_digest = F.col("revisit.payload_digest") == F.col("original.payload_digest")
    # A weak ETag matches a weak or strong stored ETag; a strong ETag matches only a strong one.
    validators_match = (
        F.when(
            etag.isNotNull(), etag.isin(stored_etag, F.concat(F.lit("W/"), stored_etag))
        )
        .when(modified.isNotNull(), modified == stored_modified)
        .otherwise(
            F.coalesce(same_digest, stored_etag.isNull() & stored_modified.isNull())
        )
    )
    return (
        F.when(F.col("original").isNull(), "no_original")
        .when(validators_match & F.coalesce(same_digest, F.lit(True)), "resolved")
        .otherwise("validator_mismatch")
    )


def _merge_headers(updatable_headers: Collection[str]) -> Column:
    def apply_updates(updates: Column) -> Column:
        def is_retained(header: Column) -> Column:
            return ~F.array_contains(updates["name"], header["name"])

        return F.concat(F.filter("original.headers", is_retained), updates)

    allowed_updates = F.filter(
        "revisit.headers", lambda header: header["name"].isin(*updatable_headers)
    )
    return let(F.coalesce(allowed_updates, F.array()), apply_updates)
