"""Normalization and parsing of user-entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from folioforge.functions.numbers import finite_or_null

# Unicode whitespace plus the four information separators, matching Python's str.strip.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` leaves tabs and no-break spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_label(label: str) -> Column:
    """Normalize a ticker, role or sector by stripping whitespace and converting to upper case."""
    return F.expr(f"upper(btrim({label}, '{WHITE_SPACE}'))")


def parse_number(text: str) -> Column:
    """Parse text as a finite decimal number, ignoring surrounding whitespace; null if invalid.

    A plain cast would also accept Java literals such as ``10f``, ``1.2d`` and ``0x1p3``.
    """
    numeric_text = (
        f"regexp_extract(btrim({text}, '{WHITE_SPACE}'), r'{_DECIMAL_PATTERN}', 0)"
    )
    return finite_or_null(f"try_cast({numeric_text} AS double)")
