"""Investment styles: k-means clusters of the tickers' factor loadings.

Loadings have heavy tails, and a single k-means run often settles far from the best split. So
candidates are drawn from all points by their squared distance from those drawn before (k-means||,
Bahmani et al. 2012), which cannot overlook a distant outlier. The best few splits of the weighted
candidates then run Lloyd's steps on all points, side by side in the same passes, until they settle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioforge.functions.arrow import from_matrix, to_matrix
from folioforge.operators.least_squares import BETAS
from folioforge.sources.scratch import materialize

_SEEDING_PASSES = 5
_CANDIDATES_PER_PASS = 200
_RESTARTS = 100
_FINALISTS = 4
# Points are divided down to this magnitude at most, so that sums of their squares stay finite.
_LARGEST_COORDINATE = 1e140


class _Split(NamedTuple):
    """The points nearest to each of some centres; ``cost`` sums their squared distances."""

    cost: float
    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    farthest: np.ndarray


def style_clusters(betas: DataFrame, k: int = 5) -> DataFrame:
    """Each ticker's ``cluster`` and its ``distance`` from the mean of that cluster's loadings.

    There are fewer than ``k`` clusters only if there are fewer distinct loadings. A ticker with a
    loading that is NaN or infinite has no place, so both are null.
    """
    tickers = materialize(betas.select("ticker", *BETAS))
    magnitude = f"greatest({', '.join(f'abs({beta})' for beta in BETAS)})"
    is_finite = F.expr(f"{magnitude} < double('inf')")
    unplaced = tickers.filter(~is_finite).selectExpr(
        "*", "bigint(NULL) AS cluster", "double(NULL) AS distance"
    )
    largest = tickers.filter(is_finite).selectExpr(f"max({magnitude})").first()[0]
    if largest is None:
        return unplaced
    scale = max(largest / _LARGEST_COORDINATE, 1.0)
    point = F.array(*(F.col(beta) / scale for beta in BETAS))
    points = tickers.filter(is_finite).withColumn("point", point)

    best = _settle(points, _starts(points, k))
    offsets = (
        F.col("point")[axis] - F.lit(means)[F.col("cluster")]
        for axis, means in enumerate(best.means.T.tolist())
    )
    placed = points.withColumn("cluster", _nearest_column(best.centres)["index"])
    distance = F.sqrt(sum(offset * offset for offset in offsets)) * scale
    return placed.withColumn("distance", distance).drop("point").unionByName(unplaced)


def _starts(points: DataFrame, k: int) -> list[np.ndarray]:
    """A few good sets of centres, from restarts on the candidates and the points nearest each."""
    candidates = np.empty((0, len(BETAS)))
    for seed in range(_SEEDING_PASSES):
        gap = _nearest_column(candidates)["gap"] if seed else F.lit(1.0)
        # The first to arrive in a race of exponential times are a sample in proportion to the gaps.
        draw = F.expr(
            f"-ln((shiftrightunsigned(xxhash64(ticker, {seed}), 11) + 0.5) / pow(2, 53))"
        )
        racing = points.select(F.try_divide(draw, gap).alias("arrival"), "point")
        drawn = racing.orderBy(F.asc_nulls_last("arrival")).take(_CANDIDATES_PER_PASS)
        candidates = np.unique(
            np.vstack([candidates, *(row.point for row in drawn)]), axis=0
        )
        if len(drawn) < _CANDIDATES_PER_PASS or drawn[-1].arrival is None:
            break
    (cells,), generator = _splits(points, [candidates]), np.random.default_rng(0)
    runs = dict(
        _weighted_k_means(cells.means, cells.sizes, k, generator)
        for _ in range(_RESTARTS)
    )
    return [runs[cost] for cost in sorted(runs)[:_FINALISTS]]


def _settle(points: DataFrame, starts: list[np.ndarray]) -> _Split:
    """The cheapest split once Lloyd's steps no longer lower the cost from any start."""
    settled, moving = [], list(zip(starts, _splits(points, starts)))
    while moving:
        # A centre that has lost all its points starts again from the point that is worst off.
        steps = [
            np.vstack(
                [split.means, *[split.farthest] * (len(centres) - len(split.means))]
            )
            for centres, split in moving
        ]
        outcomes = list(zip(moving, steps, _splits(points, steps)))
        settled += [old for (_, old), _, new in outcomes if new.cost >= old.cost]
        moving = [
            (step, new) for (_, old), step, new in outcomes if new.cost < old.cost
        ]
    return min(settled, key=lambda split: split.cost)


def _splits(points: DataFrame, centre_sets: Sequence[np.ndarray]) -> list[_Split]:
    """Split all points by each set of centres in one pass. Centres without points are left out."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_matrix(batch["point"])
            for run, centres in enumerate(centre_sets):
                nearest, gaps = _nearest(values, centres)
                order = np.lexsort((-gaps, nearest))
                used, starts, sizes = np.unique(
                    nearest[order], True, return_counts=True
                )
                shifts = np.add.reduceat((values - centres[nearest])[order], starts)
                columns = {
                    "run": np.full(len(used), run),
                    "centre": used,
                    "size": sizes,
                }
                columns |= {
                    "cost": np.bincount(nearest, gaps)[used],
                    "gap": gaps[order[starts]],
                }
                columns |= {
                    "shift": from_matrix(shifts),
                    "far": from_matrix(values[order[starts]]),
                }
                yield pa.record_batch(columns)

    partial = """run bigint, centre bigint, size bigint, cost double, gap double,
        shift array<double>, far array<double>"""
    mean_shift = ", ".join(
        f"sum(shift[{axis}]) / sum(size)" for axis in range(len(BETAS))
    )
    clusters = sorted(
        points.select("point")
        .mapInArrow(summarise, partial)
        .groupBy("run", "centre")
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("sum(cost) AS cost"),
            F.expr(f"array({mean_shift}) AS shift"),
            F.expr("max(struct(gap, far)) AS worst"),
        )
        .collect()
    )

    def split(run: int) -> _Split:
        _, used, sizes, costs, shifts, worst = zip(
            *(row for row in clusters if row.run == run)
        )
        centres = centre_sets[run][list(used)]
        return _Split(
            sum(costs), centres, np.array(sizes), centres + shifts, max(worst).far
        )

    return [split(run) for run in range(len(centre_sets))]


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, the first of any that tie, and its squared distance from it."""
    nearest = np.zeros(len(points), np.int64)
    gaps = np.full(len(points), np.inf)
    for index, centre in enumerate(centres):
        squares = ((points - centre) ** 2).sum(axis=1)
        nearest[squares < gaps] = index
        gaps = np.minimum(gaps, squares)
    return nearest, gaps


def _nearest_column(centres: np.ndarray) -> Column:
    def find(points: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _nearest(to_matrix(points), centres), ["index", "gap"]
        )

    return F.arrow_udf(find, "index bigint, gap double")("point")


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, generator: np.random.Generator
) -> tuple[float, np.ndarray]:
    """The cost and centres of one run of k-means++ (Arthur and Vassilvitskii 2007)."""
    centres = np.empty((0, points.shape[1]))
    odds = weights
    while len(centres) < k and odds.sum() > 0:
        centres = np.vstack([centres, generator.choice(points, p=odds / odds.sum())])
        odds = weights * _nearest(points, centres)[1]
    cost = np.inf
    while True:
        nearest, gaps = _nearest(points, centres)
        if weights @ gaps >= cost:
            return cost, centres
        cost, used = weights @ gaps, np.unique(nearest)
        members = (used[:, None] == nearest) * weights
        centres[used] = members @ points / members.sum(axis=1, keepdims=True)
