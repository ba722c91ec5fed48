"""Shared helpers for data quality checks.

A check is a query that returns violations, so one invalid portfolio does not block the others.
``raise_if_invalid`` turns violations into an error for runs that should fail instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MAX_REPORTED_VIOLATIONS = 10


class ValidationError(ValueError):
    """Raised when input violates a validation rule in strict mode."""


def raise_if_invalid(dataset_name: str, df: DataFrame, violations: DataFrame) -> None:
    """Raise ``ValidationError`` if ``df`` is empty or has violations, listing a sample of them."""
    if df.isEmpty():
        raise ValidationError(f"There are no {dataset_name}.")
    sample = violations.take(_MAX_REPORTED_VIOLATIONS)
    if sample:
        details = "\n".join(f"  {row.asDict()}" for row in sample)
        raise ValidationError(f"Invalid {dataset_name}, for example:\n{details}")


def find_first_duplicates(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the first duplicate of each non-blank ticker per group, ordered by ``row_no``.

    Spark limits each window partition to two rows before the shuffle, so heavily duplicated keys
    stay cheap.
    """
    occurrence = F.row_number().over(
        Window.partitionBy(*group_keys, "ticker").orderBy("row_no")
    )
    return (
        df.filter("ticker <> ''")
        .withColumn("occurrence", occurrence)
        .filter("occurrence = 2")
        .drop("occurrence")
    )
