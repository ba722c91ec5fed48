"""Column expressions for word tokenization and fold assignment, shared by all corpus operators."""

from __future__ import annotations

from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, and null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. A null text gives an empty array."""
    return F.array_remove(split_on_whitespace(text), "")


def split_on_whitespace(text: Column | str) -> Column:
    """Split on whitespace, keeping empty strings for consecutive, leading or trailing whitespace.

    Splitting on a single character takes a third of the time of a regex and is enough for most
    texts. ``text`` is evaluated several times, so it should not be an expensive expression.
    """
    text = F.coalesce(text, F.lit(""))
    return (
        F.when(reduce(or_, map(text.contains, "\t\v\f\r")), F.split(text, r"\s"))
        .when(
            text.contains("\n"), F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")
        )
        .otherwise(F.split(text, " "))
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z. Uses the much faster ``lower`` when the text is pure ASCII."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def assign_fold(doc_id: Column | str, n_folds: int) -> Column:
    """Assign a deterministic fold for holdout splits, using the CRC-32 of the id as a string."""
    id_col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(id_col.cast("string")) % n_folds
