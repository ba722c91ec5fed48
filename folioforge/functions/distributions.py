"""Tail probabilities and critical values of Student's t and Fisher's F, evaluated in the JVM."""

from __future__ import annotations

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum degrees of freedom in the lookup table. Above it, the 1/df expansion is accurate to 1e-10.
_TABULATED_DF = 120


def t_two_sided_p(t_stat: str, dof: str) -> Column:
    """Return the two-sided p-value P(|T| >= |t|). Both arguments are SQL expressions."""
    return f_upper_tail(f"pow({t_stat}, 2)", "1", dof)


def f_upper_tail(f_stat: str, df_model: str, df_resid: str) -> Column:
    """Return P(F >= f), accurate far into the tail. All arguments are SQL expressions.

    Spark SQL has no incomplete beta function, so this calls Spark's bundled Apache Commons Math.
    """
    return F.expr(f"""
        CASE WHEN ({f_stat}) >= 0 AND ({df_resid}) > 0 THEN double(java_method(
            'org.apache.commons.math3.special.Beta', 'regularizedBeta',
            double(({df_resid}) / (({df_resid}) + ({df_model}) * ({f_stat}))),
            ({df_resid}) / 2d, ({df_model}) / 2d)) END""")


def t_critical_value(dof: str, confidence: float = 0.95) -> Column:
    """Return t such that P(|T| <= t) = ``confidence``, for an integer SQL expression ``dof``."""
    lookup_sql = ", ".join(
        f"{value!r}d" for value in _compute_critical_values(confidence)
    )
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    # Abramowitz and Stegun, formula 26.7.5.
    terms = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    expansion_sql = " + ".join(
        f"{term!r}d / pow({dof}, {power})" for power, term in enumerate(terms)
    )
    return F.expr(
        f"if(({dof}) > {_TABULATED_DF}, {expansion_sql}, get(array({lookup_sql}), int({dof}) - 1))"
    )


@cache
def _compute_critical_values(confidence: float) -> tuple[float, ...]:
    """Tabulate critical values by degrees of freedom, using bisection on atan(t / sqrt(dof))."""
    values = []
    for dof in range(1, _TABULATED_DF + 1):
        low, high = 0.0, math.pi / 2
        while low < (angle := (low + high) / 2) < high:
            if _central_probability(angle, dof) < confidence:
                low = angle
            else:
                high = angle
        values.append(math.sqrt(dof) * math.tan(angle))
    return tuple(values)


def _central_probability(angle: float, dof: int) -> float:
    """Compute P(|T| <= sqrt(dof) tan(angle)) using Abramowitz and Stegun series 26.7.3-4."""
    cosine = math.cos(angle)
    series, term = 0.0, cosine ** (dof % 2)
    for power in range(dof % 2, dof - 1, 2):
        series += term
        term *= cosine * cosine * (power + 1) / (power + 2)
    series *= math.sin(angle)
    return 2 / math.pi * (angle + series) if dof % 2 else series
