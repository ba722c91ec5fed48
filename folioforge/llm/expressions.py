"""Helpers for operators implemented entirely as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant_array(values: Iterable[int], element_type: str) -> Column:
    """Build a constant array for lookups inside lambdas, where a join is not possible.

    The array is encoded as a string literal and constant-folded by the optimizer, which is much
    faster than one expression per element. It is serialized with every task, so its size must be
    fixed.
    """
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )
