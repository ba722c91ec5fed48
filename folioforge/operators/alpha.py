"""Alpha significance testing: multiple-testing correction and bootstrap confidence intervals."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.functions.arrow import from_matrix, to_ragged
from folioforge.operators.factors import FACTORS
from folioforge.operators.least_squares import (
    MIN_DETERMINANT,
    REGRESSOR_INDICES,
    RESPONSE,
    Y,
)
from folioforge.operators.ranking import rank_descending, with_running_aggregate
from folioforge.operators.skew import lookup
from folioforge.sources.scratch import materialize


def screen_alphas(
    coefficients: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Rank all fitted portfolios by alpha and compute their Benjamini-Hochberg (1995) q-values."""
    alphas = materialize(
        coefficients.filter("status = 'ok' AND term = 'const'").selectExpr(
            "portfolio_id", "coef AS alpha", "p_value", "round(coef, 9) AS score"
        )
    )
    p_value_counts = (
        alphas.filter("p_value IS NOT NULL")
        .groupBy("p_value")
        .agg(F.count("*").alias("n_tied"))
    )
    bounds = (
        with_running_aggregate(
            p_value_counts, "sum", "n_tied", "place", order="p_value"
        )
        .withColumn("n_tests", alphas.selectExpr("count(*)").scalar())
        .selectExpr("p_value", "p_value * n_tests / place AS bound")
    )
    q_values = with_running_aggregate(
        bounds, "min", "bound", "q_value", order="p_value", descending=True
    )
    ranked = rank_descending(alphas, "score", "alpha_rank")
    return lookup(ranked, q_values, ["p_value"], "left").selectExpr(
        "portfolio_id",
        "alpha",
        "p_value",
        "alpha_rank",
        "q_value",
        f"coalesce(q_value <= {false_discovery_rate}, false) AS significant",
    )


def bootstrap_alpha_intervals(
    fits: DataFrame, min_obs: int = 36, n_resamples: int = 2_000, seed: int = 0
) -> DataFrame:
    """Compute a 95% percentile interval for each alpha by resampling months with replacement.

    Resamples depend only on the seed, the portfolio and its number of months, so results are
    deterministic regardless of partitioning or task retries.
    """

    def compute_intervals(portfolio_ids: pa.Array, months: pa.Array) -> pa.Array:
        values, lengths = to_ragged(months, (*FACTORS, RESPONSE))
        weights_by_length = {
            n: _draw_resample_weights(n, n_resamples, seed) for n in set(lengths)
        }
        samples = np.split(values, np.cumsum(lengths)[:-1])
        intervals = []
        for portfolio_id, sample in zip(
            portfolio_ids.to_numpy().astype(np.uint64), samples
        ):
            # Portfolios share resample weights; permuting months keeps their errors independent.
            permuted = np.random.default_rng([seed, portfolio_id]).permutation(sample)
            alphas = _fit_resampled_alphas(permuted, weights_by_length[len(sample)])
            intervals.append(
                np.quantile(alphas, [0.025, 0.975]) if len(alphas) else [np.nan, np.nan]
            )
        return from_matrix(np.array(intervals))

    return (
        fits.filter(f"status = 'ok' AND n_obs >= {min_obs}")
        .withColumn(
            "ends",
            F.arrow_udf(compute_intervals, "array<double>")("portfolio_id", "months"),
        )
        .selectExpr(
            "portfolio_id", "n_obs", "alpha", "ends[0] AS ci_low", "ends[1] AS ci_high"
        )
    )


def _draw_resample_weights(n_months: int, n_resamples: int, seed: int) -> np.ndarray:
    """Draw the bootstrap weight of each month (row) in each resample (column)."""
    rng = np.random.default_rng([seed, n_months])
    counts = rng.multinomial(n_months, np.full(n_months, 1 / n_months), n_resamples)
    return np.ascontiguousarray(counts.T) / n_months


def _fit_resampled_alphas(sample: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the intercept of each non-singular resample. The response is the last column.

    Resampling only reweights the months, so one matrix product gives the moments of all resamples.
    """
    sample_mean = sample.mean(axis=0)
    centred = (sample - sample_mean).T
    means = centred @ weights
    pairs = list(combinations_with_replacement([*REGRESSOR_INDICES, Y], 2))
    second_moments = np.array([centred[i] * centred[j] for i, j in pairs]) @ weights
    cov = {}
    for (i, j), moment in zip(pairs, second_moments):
        cov[i, j] = cov[j, i] = moment - means[i] * means[j]

    def cofactor(i: int, j: int) -> np.ndarray:
        a, b, c, d = (cov[(i + m) % 3, (j + n) % 3] for m in (1, 2) for n in (1, 2))
        return a * d - b * c

    determinant = sum(cov[0, j] * cofactor(0, j) for j in REGRESSOR_INDICES)
    nonsingular = determinant >= MIN_DETERMINANT * cov[0, 0] * cov[1, 1] * cov[2, 2]
    explained = 0.0
    for i in REGRESSOR_INDICES:
        # Detect constant factors relative to their full-sample variance, to allow for rounding.
        nonsingular &= cov[i, i] > 1e-12 * np.mean(centred[i] ** 2)
        explained += (means[i] + sample_mean[i]) * sum(
            cofactor(i, j) * cov[j, Y] for j in REGRESSOR_INDICES
        )
    return (means[Y] + sample_mean[Y])[nonsingular] - explained[
        nonsingular
    ] / determinant[nonsingular]
