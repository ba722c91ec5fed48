"""Ranks and running aggregates over groups of any size, up to a whole table.

A window function sorts each group in a single task. To avoid that, these operators range-partition
the rows, run the window per partition, and combine it with the aggregate of preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioforge.operators.skew import lookup
from folioforge.sources.scratch import materialize


def with_running_aggregate(
    df: DataFrame,
    agg_func: Literal["sum", "min"],
    value_col: str,
    output_col: str,
    *,
    order: str,
    descending: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, each group's running aggregate of ``value_col`` through the current row.

    ``order`` must be unique within a group.
    """
    sort_order = F.desc(order) if descending else F.asc(order)
    group_cols = ["whole_table", *by]
    # Range bounds are sampled, so materialize to give both consumers the same partition IDs.
    partitioned = materialize(
        df.repartitionByRange(*by, sort_order).selectExpr(
            "*", "spark_partition_id() AS slice", "true AS whole_table"
        )
    )
    agg_expr = F.expr(f"{agg_func}({value_col})")
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        partitioned.groupBy(*group_cols, "slice")
        .agg(agg_expr.alias(value_col))
        .select(*by, "slice", agg_expr.over(preceding_window).alias("carried"))
        .filter("carried IS NOT NULL")
    )
    local_agg = agg_expr.over(
        Window.partitionBy(*by, "slice")
        .orderBy(sort_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    result = (
        local_agg + F.zeroifnull("carried")
        if agg_func == "sum"
        else F.least(local_agg, "carried")
    )
    # Only a group spanning a partition's lower bound has a prefix aggregate, so the broadcast
    # holds at most one row per partition.
    return partitioned.join(F.broadcast(prefix_aggs), [*by, "slice"], "left").select(
        *df.columns, result.alias(output_col)
    )


def rank_descending(
    df: DataFrame, score_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``, the descending rank of ``score_col`` per group, or null for a null score.

    Ties share a rank and leave gaps, as in SQL ``RANK``. They are aggregated to one row first, so
    a very common score does not skew the ranking.
    """
    score_counts = (
        df.filter(f"{score_col} IS NOT NULL")
        .groupBy(*by, score_col)
        .agg(F.count("*").alias("n_tied"))
    )
    running_counts = with_running_aggregate(
        score_counts,
        "sum",
        "n_tied",
        "n_at_least",
        order=score_col,
        descending=True,
        by=by,
    )
    ranks = running_counts.selectExpr(
        *by, score_col, f"n_at_least - n_tied + 1 AS {output_col}"
    )
    return lookup(df, ranks, [*by, score_col], "left")
