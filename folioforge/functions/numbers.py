"""Numeric helpers. NaN is mapped to null because Spark sorts it highest and propagates it in sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def finite_or_null(expr: str) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity * 0 is NaN. Avoiding a conditional lets Spark evaluate an expensive expression once.
    return F.expr(f"nanvl(({expr}) + ({expr}) * 0, NULL)")


def total(expr: str) -> Column:
    """Return an aggregate that sums a SQL expression, ignoring nulls and defaulting to 0."""
    return F.expr(f"coalesce(sum({expr}), 0d)")


def null_if_constant(expr: str, result_expr: str) -> Column:
    """Return an aggregate that yields ``result_expr`` if ``expr`` varies in the group, else null.

    Comparing min and max is exact, whereas the variance of equal values can be slightly above zero.
    """
    return F.expr(f"if(min({expr}) < max({expr}), {result_expr}, NULL)")


def array_sum_sql(array: str, term: str = "x") -> str:
    """Build SQL that sums ``term`` over each element ``x`` of an array."""
    return f"aggregate({array}, 0d, (so_far, x) -> so_far + {term})"


def array_median_sql(sorted_array: str) -> str:
    """Build SQL for the median of a sorted array: the mean of its middle one or two elements."""
    lower = f"get({sorted_array}, (size({sorted_array}) - 1) div 2)"
    upper = f"get({sorted_array}, size({sorted_array}) div 2)"
    return f"(({lower} + {upper}) / 2)"
