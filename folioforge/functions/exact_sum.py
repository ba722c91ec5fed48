"""Exact summation of doubles, rounded once, so results are independent of order and partitioning.

Every double is an integer multiple of 2^-1074. In base 2^28 it has at most three nonzero digits,
and each digit position (limb) can be summed exactly in a bigint (Kulisch's long accumulator). This
uses only Spark's built-in ``sum``, so partial aggregation still happens before the shuffle. One
scan of the column's magnitudes restricts the limbs to those needed, typically five of 75.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A bigint can sum 2^35 such digits without overflow. A multiple of 4 simplifies hex formatting.
_DIGIT_BITS = 28
_MIN_EXPONENT = -1074
_EXPONENT_LIMIT = 1024
_PRECISION = 53

_EXACT_SUM_CACHE: WeakKeyDictionary[DataFrame, dict[str, ExactSum]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class ExactSum:
    """Builds exact sum aggregates with one limb of weight 2^e for each e in ``exponents``.

    Nulls are ignored and an empty sum is 0. NaN and infinities propagate as they do in ``sum``.
    """

    exponents: range

    @classmethod
    def for_column(cls, df: DataFrame, expr: str) -> ExactSum:
        """Return an ``ExactSum`` sized to a column's value range, scanning the column once."""
        column_cache = _EXACT_SUM_CACHE.setdefault(df, {})
        if expr not in column_cache:
            magnitudes_df = df.selectExpr(f"abs({expr}) AS size")
            finite_df = magnitudes_df.filter("size > 0 AND size < double('inf')")
            bounds = finite_df.selectExpr("min(size)", "max(size)").first()
            min_exp, max_exp = (math.frexp(bound or 1)[1] for bound in bounds)
            unused_bits = max(min_exp - _PRECISION - _MIN_EXPONENT, 0)
            start_exp = _MIN_EXPONENT + unused_bits - unused_bits % _DIGIT_BITS
            column_cache[expr] = cls(range(start_exp, max_exp, _DIGIT_BITS))
        return column_cache[expr]

    def total(self, expr: str) -> Column:
        """Return an aggregate for the exact sum of a SQL expression."""
        return self._rounded(self._sums(expr))

    def subtotal(self, expr: str) -> Column:
        """Return an aggregate for the unrounded partial sum used by ``value`` and ``grand_total``."""
        fields = (
            f"{aggregate} AS part_{i}" for i, aggregate in enumerate(self._sums(expr))
        )
        return F.expr(f"struct({', '.join(fields)})")

    def value(self, subtotal: str) -> Column:
        """Round a ``subtotal`` to a double."""
        return self._rounded(self._fields(subtotal))

    def grand_total(self, subtotal: str) -> Column:
        """Return an aggregate that merges subtotals, equivalent to summing their inputs directly."""
        return self._rounded([f"sum({field})" for field in self._fields(subtotal)])

    def _fields(self, subtotal: str) -> list[str]:
        return [f"{subtotal}.part_{i}" for i in range(len(self._sums("")))]

    def _sums(self, expr: str) -> list[str]:
        """Build SQL for the count, naive sum, sum of non-finite values, and sum of each limb."""
        is_finite = f"abs({expr}) < double('inf')"

        def build_limb_sql(exponent: int) -> str:
            next_exp = exponent + _DIGIT_BITS
            remainder = (
                f"({expr}) % {2.0**next_exp}d"
                if next_exp < _EXPONENT_LIMIT
                else f"({expr})"
            )
            return f"if({is_finite}, bigint({remainder} / {2.0**exponent}d), 0)"

        base_aggs = [
            f"count({expr})",
            f"sum({expr})",
            f"sum(if({is_finite}, NULL, {expr}))",
        ]
        return [
            *base_aggs,
            *(f"sum({build_limb_sql(exponent)})" for exponent in self.exponents),
        ]

    def _rounded(self, sums: Sequence[str]) -> Column:
        """Propagate carries and format the total as a hex literal, which a cast rounds correctly."""
        count, naive_sum, non_finite_sum, *limbs = sums
        limb_with_carry = "(so_far.carry + place)"
        limb_hex = f"lpad(hex({limb_with_carry} & {2**_DIGIT_BITS - 1}), {_DIGIT_BITS // 4}, '0')"
        hex_literal = (
            f"concat('0x', hex(whole.carry), whole.digits, 'p{self.exponents[0]}')"
        )

        def sum_if_nonnegative(sign: str) -> str:
            return f"""aggregate(
                array({", ".join(sign + limb for limb in limbs)}),
                struct(0L AS carry, '' AS digits),
                (so_far, place) -> struct(
                    shiftright({limb_with_carry}, {_DIGIT_BITS}) AS carry,
                    concat({limb_hex}, so_far.digits) AS digits),
                whole -> if(whole.carry < 0, NULL, double({hex_literal})))"""

        # With at most two values, the naive sum is already correctly rounded.
        return F.expr(f"""if({count} > 2,
            coalesce({non_finite_sum}, {sum_if_nonnegative("")}, -{sum_if_nonnegative("-")}),
            coalesce({naive_sum}, 0d))""")


def exact_total(df: DataFrame, expr: str) -> Column:
    """Return an exact sum aggregate for a column, valid for any grouping or subset of ``df``."""
    return ExactSum.for_column(df, expr).total(expr)
