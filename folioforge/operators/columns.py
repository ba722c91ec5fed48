"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column | str]
) -> DataFrame:
    """Add or replace columns, given as Columns or SQL, evaluating each exactly once per row.

    After ``withColumns``, the optimizer inlines a column's whole expression into every downstream
    filter and lambda that references it, where it is re-evaluated for each reference and each array
    element. The output of a generator is never inlined.
    """
    fields = (
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    )
    replaced_cols = [df[name] for name in columns if name in df.columns]
    extended = df.select("*", F.inline(F.array(F.struct(*fields))))
    return extended.drop(*replaced_cols) if replaced_cols else extended
