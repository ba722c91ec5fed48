"""Vectorized Newton step for optimizing the weights of a batch of portfolios.

The model covariance is G G' + D, with three factor exposures g and a specific variance d per
ticker. For both objectives, a ticker's optimal unnormalized weight depends only on its own d and on
g.z, where z is the portfolio's three factor exposures. At the optimum, z equals the sum of
weight * g. The residual is the gradient of a strictly convex function of z, which Newton's method
minimises. Each step needs only sums over tickers, so the covariance matrix is never materialized.

A ticker that is almost fully explained by the factors has a tiny d, making its weight sensitive to
g.z beyond double precision. z and g.z therefore use double-double arithmetic (a value and its
rounding error). The curvature is accumulated in its eigenbasis, so that rounding in the largest
component does not swamp the smaller ones.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# A portfolio that has not converged within this many steps fails without affecting the others.
MAX_STEPS = 5_000
_TOLERANCE = 1e-12
# The line search stops once the slope's magnitude falls to this fraction of its initial value.
_SLOPE_TOLERANCE = 0.01

# Per-step aggregates over a set of tickers. Partial aggregates are merged by addition.
SUMS_DTYPE = np.dtype(
    [
        ("weight", float),
        ("specific_variance", float),
        ("gross_exposure", float),
        ("exposure", float, 3),
        ("curvature", float, (3, 3)),
    ]
)

# Per-portfolio solver state, initialized to zeros. Solving ends once ``total_weight`` is set (NaN
# on failure). The iterate z is ``origin + reach * direction``, where ``reach`` is the step size, and
# ``low`` and ``high`` bracket the line search minimum. The basis is the identity plus ``turn``.
STATE_DTYPE = np.dtype(
    [
        ("origin", float, (2, 3)),
        ("direction", float, 3),
        ("turn", float, (3, 3)),
        ("first_slope", float),
        ("reach", float),
        ("low", float),
        ("high", float),
        ("steps", float),
        ("overflowed", float),
        ("total_weight", float),
        ("volatility", float),
    ]
)


class ObjectiveResponse(NamedTuple):
    """Each ticker's unnormalized weight and that weight's negated derivative with respect to g.z."""

    weight: np.ndarray
    curvature: np.ndarray


DoubleDouble = tuple[np.ndarray, np.ndarray]
Objective = Callable[[DoubleDouble, np.ndarray], ObjectiveResponse]


def least_variance(g_dot_z: DoubleDouble, d: np.ndarray) -> ObjectiveResponse:
    """Compute long-only minimum-variance weights. Tickers with g.z >= 1 get exactly 0."""
    weight = np.maximum(1 - g_dot_z[0] - g_dot_z[1], 0) / d
    return ObjectiveResponse(weight, (weight > 0) / d)


def equal_risk(g_dot_z: DoubleDouble, d: np.ndarray) -> ObjectiveResponse:
    """Compute equal risk contribution (risk parity) weights: weight * (d * weight + g.z) = 1."""
    factor_cov = g_dot_z[0] + g_dot_z[1]
    sqrt_discriminant = np.hypot(factor_cov, 2 * np.sqrt(d))
    stable_sum = sqrt_discriminant + np.abs(factor_cov)
    weight = np.where(factor_cov > 0, 2 / stable_sum, stable_sum / (2 * d))
    return ObjectiveResponse(weight, weight / sqrt_discriminant)


def evaluate_objective(
    objective: Objective,
    ticker_params: np.ndarray,
    sizes: np.ndarray,
    states: np.ndarray,
) -> ObjectiveResponse:
    """Evaluate the objective on contiguous blocks of (g, d) rows, each at its portfolio's z."""
    g, (z, z_error) = ticker_params[:, :3], np.repeat(
        _current_iterate(states), sizes, axis=1
    )
    products, product_errors = _two_product(g, z)
    total = products[:, 0]
    error = (product_errors + g * z_error).sum(axis=1)
    for axis in (1, 2):
        total, sum_error = _two_sum(total, products[:, axis])
        error += sum_error
    return objective((total, error), ticker_params[:, 3])


def compute_block_sums(
    objective: Objective,
    ticker_params: np.ndarray,
    sizes: np.ndarray,
    states: np.ndarray,
) -> np.ndarray:
    """Aggregate each contiguous block of (g, d) rows into a ``SUMS_DTYPE`` record."""
    g, d = ticker_params[:, :3], ticker_params[:, 3]
    weight, curvature = evaluate_objective(objective, ticker_params, sizes, states)
    rotated_g = g + np.einsum("ti,tij->tj", g, np.repeat(states["turn"], sizes, axis=0))
    scaled_g = curvature[:, None] * rotated_g
    exposure = weight[:, None] * g
    outer = (scaled_g[:, :, None] * rotated_g[:, None, :]).reshape(-1, 9)
    fields = [
        weight,
        d * weight * weight,
        np.abs(exposure).sum(axis=1),
        exposure,
        outer,
    ]
    sums = np.add.reduceat(np.column_stack(fields), np.cumsum(sizes) - sizes)
    return sums.ravel().view(SUMS_DTYPE)


def newton_step(states: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return each portfolio's next state, given the sums over all its tickers at the current z.

    ``states`` uses ``STATE_DTYPE`` and ``sums`` uses ``SUMS_DTYPE``. A full Newton step can
    overshoot when a ticker enters the active set. A line search then backtracks to the minimum
    along that direction before a new direction is chosen.
    """
    z = _current_iterate(states)
    gradient = z[0] - sums["exposure"]
    is_finite = np.isfinite(sums.view(float).reshape(len(sums), -1)).all(axis=1)
    converged = is_finite & (
        np.abs(gradient).max(axis=1) <= _TOLERANCE * sums["gross_exposure"]
    )

    basis = np.eye(3) + states["turn"]
    hessian = np.eye(3) + np.where(is_finite[:, None, None], sums["curvature"], 0)
    scale = np.diagonal(hessian, axis1=1, axis2=2)[..., None] ** -0.5
    scaled_hessian = scale * hessian * scale.mT + 1e-14 * np.eye(3)
    step = -basis @ (
        scale
        * np.linalg.solve(scaled_hessian, scale * (basis.mT @ gradient[..., None]))
    )

    newton_states = states.copy()
    newton_states["origin"], newton_states["direction"] = (
        np.stack(z, axis=1),
        step[..., 0],
    )
    newton_states["first_slope"] = np.vecdot(gradient, newton_states["direction"])
    newton_states["low"], newton_states["reach"], newton_states["high"] = 0, 1, 1
    rotated_dir = basis.mT @ states["direction"][..., None]
    searching, search_states = _line_search(
        states, gradient, rotated_dir.mT @ hessian @ rotated_dir
    )
    next_states = np.where(
        converged, states, np.where(searching, search_states, newton_states)
    )
    next_states["turn"] = basis @ np.linalg.eigh(hessian)[1] - np.eye(3)
    next_states["steps"] += 1

    next_states["overflowed"] = ~is_finite
    failed = ~is_finite | (next_states["steps"] >= MAX_STEPS)
    next_states["total_weight"][failed] = next_states["volatility"][failed] = np.nan
    final_sums = sums[converged]
    variance = (
        np.vecdot(final_sums["exposure"], final_sums["exposure"])
        + final_sums["specific_variance"]
    )
    next_states["total_weight"][converged] = final_sums["weight"]
    next_states["volatility"][converged] = np.sqrt(variance) / final_sums["weight"]
    return next_states


def _line_search(
    states: np.ndarray, gradient: np.ndarray, curvature: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of unfinished line searches, and all states with their next trial step size."""
    step_size = states["reach"]
    slope = np.vecdot(gradient, states["direction"])
    low = np.where(slope < 0, step_size, states["low"])
    high = np.where(slope > 0, step_size, states["high"])
    searching = (np.abs(slope) > -_SLOPE_TOLERANCE * states["first_slope"]) & (
        high - low > 1e-15 * high
    )

    trial_step = step_size - slope / np.where(searching, curvature.ravel(), np.inf)
    # Nudge a trial step within rounding error of the lower bound to just inside the bracket.
    trial_step = np.where(
        np.abs(trial_step - low) <= 2e-16 * high, low + 4e-16 * high, trial_step
    )
    next_states = states.copy()
    next_states["low"], next_states["high"] = low, high
    next_states["reach"] = np.where(
        (low < trial_step) & (trial_step < high), trial_step, (low + high) / 2
    )
    return searching, next_states


def _current_iterate(states: np.ndarray) -> DoubleDouble:
    step, step_error = _two_product(states["reach"][:, None], states["direction"])
    z, sum_error = _two_sum(states["origin"][:, 0], step)
    return _two_sum(z, sum_error + step_error + states["origin"][:, 1])


def _two_sum(a: np.ndarray, b: np.ndarray) -> DoubleDouble:
    """Return the rounded sum and its exact rounding error (Knuth's TwoSum)."""
    total = a + b
    b_virtual = total - a
    return total, (a - (total - b_virtual)) + (b - b_virtual)


def _two_product(a: np.ndarray, b: np.ndarray) -> DoubleDouble:
    """Return the rounded product and its exact rounding error, using 26-bit splits (Dekker 1971)."""

    def split(x: np.ndarray) -> DoubleDouble:
        scaled = x * (2**27 + 1)
        hi = scaled - (scaled - x)
        return hi, x - hi

    (a_hi, a_lo), (b_hi, b_lo), product = split(a), split(b), a * b
    return product, a_hi * b_hi - product + a_hi * b_lo + a_lo * b_hi + a_lo * b_lo
