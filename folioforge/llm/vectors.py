"""Shared helpers for embedding operators: validation, quantization and partial sum aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IS_FINITE = "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"


def filter_valid_vectors(vectors: DataFrame, length: int) -> DataFrame:
    """Keep rows whose ``embedding`` is non-empty and has exactly ``length`` values, all finite."""
    return vectors.filter(
        f"size(embedding) = {length} AND {length} > 0 AND {_IS_FINITE}"
    )


def most_common_length(vectors: DataFrame) -> int:
    """Return the most common length of finite, non-empty vectors (longest on a tie, 0 if none)."""
    finite_vectors = vectors.filter(f"size(embedding) > 0 AND {_IS_FINITE}")
    length_counts = finite_vectors.groupBy(F.size("embedding").alias("length")).agg(
        F.count("*").alias("n")
    )
    return length_counts.selectExpr(
        "coalesce(max(struct(n, length)).length, 0)"
    ).first()[0]


def quantize_embedding(scale: int) -> Column:
    """Multiply ``embedding`` by ``scale`` and round down; null unless every value is finite."""
    return F.expr(
        f"if({_IS_FINITE}, transform(embedding, x -> floor({scale} * double(x))), NULL)"
    )


def collect_cell_sums(partial_sums: DataFrame) -> list:
    """Sum ``value`` by ``cell`` and collect the totals in cell order. Each task emits every cell.

    The model determines the number of cells, so the amount of data collected to the driver does not
    depend on the number of tasks.
    """
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("cell")["value"].to_pylist()
