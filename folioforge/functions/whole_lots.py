"""Maximize the total allocated in whole lots under a few linear constraints, for one bounded group.

Uses branch and bound over LP relaxations. Every variable has a lower and an upper bound, so the
dual simplex method can start from any basis and flip many variables between bounds in one step.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

# Optimality gap: stop once no branch can improve on the best total by more than
# RELATIVE_GAP * total + ABSOLUTE_GAP.
RELATIVE_GAP = 0.01
ABSOLUTE_GAP = 1e-3
# Perturb the objective by up to this fraction to break ties and prevent simplex cycling.
_TIE_BREAK = 1e-3
_ROUNDING_TOLERANCE = 1e-13
_MAX_ROUNDING_CANDIDATES = 8


@dataclass(frozen=True)
class LinearConstraints:
    """Constraints ``lower <= matrix @ amounts <= upper``. All-zero amounts must be feasible."""

    matrix: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    def that_can_bind(self, max_amounts: np.ndarray) -> LinearConstraints:
        """Drop constraints that are redundant up to ``max_amounts`` and make all bounds finite."""
        min_activity = np.minimum(self.matrix, 0) @ max_amounts
        max_activity = np.maximum(self.matrix, 0) @ max_amounts
        can_bind = (min_activity < self.lower) | (max_activity > self.upper)
        lower = np.maximum(self.lower, min_activity)
        upper = np.minimum(self.upper, max_activity)
        return LinearConstraints(
            self.matrix[can_bind], lower[can_bind], upper[can_bind]
        )


def solve_lot_allocation(
    lot_sizes: np.ndarray,
    available_lots: np.ndarray,
    constraints: LinearConstraints,
    max_branches: int,
) -> tuple[np.ndarray, float]:
    """Return the number of lots to allocate per size and an upper bound on the optimal total.

    The allocation is always feasible. If the search stops at ``max_branches``, the bound indicates
    the remaining optimality gap.
    """
    constraints = constraints.that_can_bind(lot_sizes * available_lots)
    n_constraints, n_items = constraints.matrix.shape
    if not n_constraints:
        return available_lots, float(lot_sizes @ available_lots)
    scale = np.abs(constraints.matrix).max(axis=1)
    eq_matrix = np.hstack([constraints.matrix / scale[:, None], -np.eye(n_constraints)])
    objective = np.pad(
        1 + _TIE_BREAK * np.random.default_rng(0).random(n_items), (0, n_constraints)
    )
    best_lots = np.zeros(n_items)
    pruned_bound = 0.0
    branches = []
    counter = count()

    def push_branch(
        min_lots: np.ndarray, max_lots: np.ndarray, basis: np.ndarray, depth: int
    ) -> None:
        lower = np.append(min_lots * lot_sizes, constraints.lower / scale)
        upper = np.append(max_lots * lot_sizes, constraints.upper / scale)
        if solution := _solve_lp_relaxation(eq_matrix, objective, lower, upper, basis):
            amounts, basis = solution
            lots = np.clip(amounts[:n_items] / lot_sizes, min_lots, max_lots)
            bound = objective @ amounts
            # Among branches with similar bounds, prefer the deepest: it is closest to integral.
            bound_bucket = round(np.log(max(bound, 0) + ABSOLUTE_GAP) / RELATIVE_GAP)
            branch = (bound, lots, min_lots, max_lots, basis)
            heapq.heappush(branches, (-bound_bucket, -depth, next(counter), *branch))

    push_branch(
        best_lots, available_lots, np.arange(n_items, n_items + n_constraints), 0
    )
    for _ in range(max_branches):
        if not branches:
            break
        _, neg_depth, _, bound, lots, min_lots, max_lots, basis = heapq.heappop(
            branches
        )
        floor_lots = np.floor(lots + 1e-9)
        fractional_idx = np.flatnonzero(lots - floor_lots > 1e-9)
        fractional_idx = fractional_idx[np.argsort(-lot_sizes[fractional_idx])][
            :_MAX_ROUNDING_CANDIDATES
        ]
        best_lots = max(
            best_lots,
            _find_best_rounding(floor_lots, fractional_idx, lot_sizes, constraints),
            key=lot_sizes.dot,
        )
        if (
            not len(fractional_idx)
            or bound <= (1 + RELATIVE_GAP) * (lot_sizes @ best_lots) + ABSOLUTE_GAP
        ):
            pruned_bound = max(pruned_bound, bound)
            continue
        is_branch_var = np.arange(n_items) == fractional_idx[0]
        push_branch(
            min_lots,
            np.where(is_branch_var, floor_lots, max_lots),
            basis,
            1 - neg_depth,
        )
        push_branch(
            np.where(is_branch_var, floor_lots + 1, min_lots),
            max_lots,
            basis,
            1 - neg_depth,
        )
    return best_lots, float(
        max(lot_sizes @ best_lots, pruned_bound, *(branch[3] for branch in branches))
    )


def _solve_lp_relaxation(
    eq_matrix: np.ndarray,
    objective: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    basis: np.ndarray,
) -> tuple[np.ndarray, np.ndarray] | None:
    """Maximize ``objective @ values`` within the bounds, subject to ``eq_matrix @ values = 0``.

    Returns the optimal values and their basis, or None if the problem is infeasible.
    """
    basis, visited = basis.copy(), set()
    while True:
        tableau = np.linalg.solve(eq_matrix[:, basis], eq_matrix)
        reduced_costs = objective - objective[basis] @ tableau
        values = np.where(reduced_costs > 0, upper, lower)
        values[basis] = 0
        values[basis] = -tableau @ values
        violations = values[basis] - np.clip(values[basis], lower[basis], upper[basis])
        pivot_row = np.abs(violations).argmax()
        # A basis can only repeat through rounding error, so further pivots would not help.
        if (
            abs(violations[pivot_row]) <= _ROUNDING_TOLERANCE
            or basis.tobytes() in visited
        ):
            return values, basis
        visited.add(basis.tobytes())

        pivot_coefs = (
            tableau[pivot_row]
            * np.where(reduced_costs > 0, -1, 1)
            * np.sign(violations[pivot_row])
        )
        pivot_coefs[basis] = 0
        candidates = np.flatnonzero((pivot_coefs > 1e-10) & (upper > lower))
        candidates = candidates[
            np.argsort(np.abs(reduced_costs[candidates]) / pivot_coefs[candidates])
        ]
        cumulative_reduction = np.cumsum((pivot_coefs * (upper - lower))[candidates])
        entering_idx = np.searchsorted(
            cumulative_reduction, abs(violations[pivot_row]) - _ROUNDING_TOLERANCE
        )
        if entering_idx == len(candidates):
            return None
        basis[pivot_row] = candidates[entering_idx]


def _find_best_rounding(
    floor_lots: np.ndarray,
    fractional_idx: np.ndarray,
    lot_sizes: np.ndarray,
    constraints: LinearConstraints,
) -> np.ndarray:
    """Return the best feasible rounding of the fractional lots, or zeros if there is none."""
    increments = (
        np.arange(1 << len(fractional_idx))[:, None] >> np.arange(len(fractional_idx))
        & 1
    )
    activities = (
        constraints.matrix @ (floor_lots * lot_sizes)
        + (increments * lot_sizes[fractional_idx])
        @ constraints.matrix[:, fractional_idx].T
    )
    is_feasible = (
        (activities >= constraints.lower - _ROUNDING_TOLERANCE)
        & (activities <= constraints.upper + _ROUNDING_TOLERANCE)
    ).all(1)
    if not is_feasible.any():
        return np.zeros_like(floor_lots)
    rounded_lots = floor_lots.copy()
    rounded_lots[fractional_idx] += increments[
        np.where(is_feasible, increments @ lot_sizes[fractional_idx], -1).argmax()
    ]
    return rounded_lots
