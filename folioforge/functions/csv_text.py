"""Parse a column of CSV file contents (RFC 4180) into records and cells.

Spark's CSV reader requires one schema for all files and tolerates malformed quoting, but each
sheet has its own columns and malformed files must be rejected. The regexes use possessive
quantifiers, so matching takes linear time and cannot overflow the stack on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?>"(?:[^"]++|"")*+"|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD = rf"(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def strip_bom(content: Column | str) -> Column:
    """Remove a leading byte order mark, treating null as an empty string."""
    return F.regexp_replace(F.coalesce(content, F.lit("")), r"\A\ufeff", "")


def is_well_quoted(content: Column | str) -> Column:
    """Check that every quote opens a field, closes it, or is escaped by doubling inside it."""
    return F.regexp_like(content, F.lit(rf"\A(?:{_RECORD})*+\z"))


def split_records(content: Column | str) -> Column:
    """Split validly quoted CSV content into records, preserving line breaks in quoted fields."""
    return F.regexp_extract_all(content, F.lit(rf"\G{_RECORD}"), 1)


def split_cells(record: Column | str) -> Column:
    """Split a record into cells and unquote them."""
    return F.transform(_fields(record), _unquote)


def split_nullable_cells(record: Column) -> Column:
    """Split a record like ``split_cells``, but return null for unquoted empty cells."""
    fields = F.when(record.contains('"'), _fields(record)).otherwise(
        F.split(record, ",")
    )
    return F.transform(
        fields, lambda x: F.when(x.startswith('"'), _unquote(x)).when(x != "", x)
    )


def _fields(record: Column | str) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )


def _unquote(field: Column) -> Column:
    return F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))
