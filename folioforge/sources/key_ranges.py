"""Build range filters from an update's keys for Parquet data skipping.

Files sorted by key and written with small pages have a page index of min/max key values, so a scan
decodes only the pages that overlap its filter ranges. Each *section* of a table (one or more
partitions) gets ranges for its own keys only: correcting a ticker in March reads one page in March
and none in April. Keys can be strings, dates or integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Write options for a sorted table. A key lookup reads one page, regardless of table size.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}
# With more ranges, a scan's generated filter would be too long for the JIT compiler.
RANGES_PER_SCAN = 64
MAX_SCANS = 256
# Maximum gaps skipped across all scans of a lookup, since the driver keeps many copies of a plan.
MAX_GAPS = 1_024
# An extra scan reopens the section's files, so it must skip at least this many additional bytes.
MIN_SKIPPED_BYTES = 1 << 20
# Maximum key ranges collected to the driver, regardless of the number of keys.
MAX_SPANS = 1 << 17

# Approximate size of one page of every column. A smaller gap between two keys skips nothing.
_PAGE_BYTES = 4 << 10
# Prefix length used to approximate a string key's position in sort order.
_KEY_PREFIX_BYTES = 7

_Key = bytes | int
_KeyRange = tuple[_Key, _Key]
# SQL functions that encode each key type as bytes or an integer, and decode it again.
_CONVERSIONS = {
    "string": ("binary", "string"),
    "date": ("unix_date", "date_from_unix_date"),
    "int": ("int", "int"),
    "bigint": ("bigint", "bigint"),
}


def plan_scans(
    keys: DataFrame, column: str, n_sections: int, n_bytes: int
) -> list[tuple[int | None, Column]]:
    """Return ``(section, filter)`` pairs; each ``column`` value matches one filter of its section.

    A filter holds at most ``RANGES_PER_SCAN`` ranges, so only the largest gaps between keys are
    skipped. Extra scans, up to ``MAX_SCANS`` in total, are added where they skip the most of the
    sections' ``n_bytes``. The estimate assumes uniformly distributed rows and affects only
    performance. Overall, only the ``MAX_GAPS`` largest gaps are kept. If that limit applies and at
    least a quarter of the bytes between keys would still be read, a single scan covers all sections
    and its ``section`` is None. Unsupported key types fall back to a full scan of each section.
    """
    if (key_type := keys.schema[column].dataType.simpleString()) not in _CONVERSIONS:
        return [(section, F.lit(True)) for section in range(n_sections)]
    encode, decode = _CONVERSIONS[key_type]
    encoded_keys = keys.selectExpr("section", f"{encode}({column}) AS key")
    key_ranges = _build_key_ranges(encoded_keys, max(MAX_SPANS // n_sections, 1))
    gaps = {
        section: _find_largest_gaps(ranges, n_bytes // n_sections)
        for section, ranges in key_ranges.items()
    }
    savings = [
        (sum(max(size - _PAGE_BYTES, 0) for size, _ in extra_gaps), section)
        for section, section_gaps in gaps.items()
        for extra_gaps in _chunk_by_scan(section_gaps[RANGES_PER_SCAN - 1 :])
    ]
    top_savings = nlargest(MAX_SCANS - len(key_ranges), savings)
    n_extra_scans = Counter(
        section
        for saved_bytes, section in top_savings
        if saved_bytes >= MIN_SKIPPED_BYTES
    )
    candidate_gaps = [
        (size, section, index)
        for section, section_gaps in gaps.items()
        for size, index in section_gaps[
            : RANGES_PER_SCAN * (1 + n_extra_scans[section]) - 1
        ]
    ]
    skipped_gaps = nlargest(MAX_GAPS, candidate_gaps)
    total_gap_bytes = sum(
        size for section_gaps in gaps.values() for size, _ in section_gaps
    )
    if (
        len(candidate_gaps) > MAX_GAPS
        and sum(size for size, *_ in skipped_gaps) <= 0.75 * total_gap_bytes
    ):
        low = min(x[0][0] for x in key_ranges.values())
        high = max(x[-1][1] for x in key_ranges.values())
        return [(None, _build_range_filter(column, decode, [(low, high)]))]
    scans = []
    for section, ranges in key_ranges.items():
        boundaries = [
            0,
            *sorted(
                index
                for _, gap_section, index in skipped_gaps
                if gap_section == section
            ),
            len(ranges),
        ]
        merged_ranges = [
            (ranges[start][0], ranges[end - 1][1])
            for start, end in pairwise(boundaries)
        ]
        scans += [
            (section, _build_range_filter(column, decode, chunk))
            for chunk in _chunk_by_scan(merged_ranges)
        ]
    return scans


def _build_key_ranges(keys: DataFrame, max_ranges: int) -> dict[int, list[_KeyRange]]:
    """Group each section's keys into at most ``max_ranges`` ascending, non-overlapping ranges.

    Each key gets its own range if the limit allows. Otherwise, keys go into equal-width buckets.
    """
    position_sql = "double(key)"
    if ("key", "binary") in keys.dtypes:
        hex_prefix_sql = f"rpad(hex(substr(key, 1, {_KEY_PREFIX_BYTES})), {2 * _KEY_PREFIX_BYTES}, '0')"
        position_sql = f"double(conv({hex_prefix_sql}, 16, 10))"
    key_positions = (
        keys.filter("key IS NOT NULL")
        .distinct()
        .withColumn("place", F.expr(position_sql))
    )
    section_stats = key_positions.groupBy("section").agg(
        F.expr("count(*) AS n_keys"),
        F.expr("min(place) AS start"),
        F.expr("max(place) AS stop"),
    )
    bucket_sql = f"floor(try_divide(place - start, stop - start) * {max_ranges - 1})"
    bounds = (
        key_positions.join(F.broadcast(section_stats), "section")
        .groupBy(
            "section",
            F.expr(f"if(n_keys <= {max_ranges}, key, NULL)"),
            F.expr(bucket_sql),
        )
        .agg(F.expr("min(key) AS low"), F.expr("max(key) AS high"))
    )
    key_ranges: dict[int, list[_KeyRange]] = {}
    for section, low, high in sorted(bounds.select("section", "low", "high").collect()):
        key_ranges.setdefault(section, []).append((low, high))
    return key_ranges


def _find_largest_gaps(
    ranges: Sequence[_KeyRange], n_bytes: int
) -> list[tuple[float, int]]:
    """Return (estimated bytes, index of the next range) for each gap, largest first."""
    positions = _keys_to_numbers([bound for key_range in ranges for bound in key_range])
    extent = max(positions[-1] - positions[0], 1)
    sizes = (
        n_bytes * (low - high - 1) / extent
        for high, low in zip(positions[1::2], positions[2::2])
    )
    return sorted(zip(sizes, range(1, len(ranges))), reverse=True)


def _keys_to_numbers(keys: Sequence[_Key]) -> Sequence[int]:
    """Map keys to integers. Strings use only the observed bytes as digits, so AZ is next to BA."""
    if isinstance(keys[0], int):
        return keys
    common_length = len(commonprefix(keys))
    prefixes = [key[common_length : common_length + _KEY_PREFIX_BYTES] for key in keys]
    digits = {
        byte: digit for digit, byte in enumerate(sorted(set(b"".join(prefixes))), 1)
    }
    weights = [
        (len(digits) + 1) ** power for power in reversed(range(_KEY_PREFIX_BYTES))
    ]
    return [
        sum(digits[byte] * weight for byte, weight in zip(prefix, weights))
        for prefix in prefixes
    ]


def _chunk_by_scan(items: list) -> list[list]:
    return [
        items[i : i + RANGES_PER_SCAN] for i in range(0, len(items), RANGES_PER_SCAN)
    ]


def _build_range_filter(
    column: str, decode: str, ranges: Sequence[_KeyRange]
) -> Column:
    """Build a filter matching any of the ranges. Strings use hex literals to avoid escaping."""

    def to_sql_literal(key: _Key) -> str:
        return (
            f"{decode}({key})" if isinstance(key, int) else f"{decode}(X'{key.hex()}')"
        )

    def build_predicate(low: _Key, high: _Key) -> str:
        if low == high:
            return f"{column} = {to_sql_literal(low)}"
        return (
            f"{column} >= {to_sql_literal(low)} AND {column} <= {to_sql_literal(high)}"
        )

    return F.expr(" OR ".join(build_predicate(*key_range) for key_range in ranges))
