"""A cover tree over one task's points, for k-means (Lang and Schubert 2023).

A node's first point is the routing point of both the node and its first child. Its children cover
it with balls of the node's radius divided by ``BASE``, and their routing points are further apart
than that distance. Points are stored in tree order, so each subtree is a contiguous range of rows
whose sum is the difference of two prefix sums.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

from folioforge.llm.batches import lengths_to_offsets, concat_ranges

# In high dimensions, the textbook base of 2 would make nearly every point a child of the root.
BASE = 1.2
LEAF_SIZE = 32
# Points still uncovered after adding this many balls to a node become singleton children.
MAX_BALLS = 32


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree.

    ``points`` holds the integer points in tree order and ``rows`` their original row indices. The
    other arrays have one element per node, in breadth-first order.
    """

    points: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Build a tree from one or more points, splitting all nodes of a level at once."""
        rows = np.arange(len(points))
        coords = points.astype(float)
        router_dists = _row_norms(coords - coords[0])
        starts = np.array([0])
        sizes = np.array([len(points)])
        levels = []
        while len(starts):
            radii = np.maximum.reduceat(
                router_dists[concat_ranges(starts, sizes)],
                lengths_to_offsets(sizes)[:-1],
            )
            internal = np.flatnonzero((sizes > LEAF_SIZE) & (radii > 0))
            indices = concat_ranges(starts[internal], sizes[internal])
            parents = np.repeat(internal, sizes[internal])
            routers = starts[parents]
            cover_radii = radii[parents] / BASE
            uncovered = np.flatnonzero(router_dists[indices] > cover_radii)
            for _ in range(MAX_BALLS):
                if not len(uncovered):
                    break
                is_first = np.diff(parents[uncovered], prepend=-1) != 0
                routers[uncovered] = indices[uncovered[is_first]][is_first.cumsum() - 1]
                router_dists[indices[uncovered]] = _row_norms(
                    coords[indices[uncovered]] - coords[routers[uncovered]]
                )
                uncovered = uncovered[
                    router_dists[indices[uncovered]] > cover_radii[uncovered]
                ]
            routers[uncovered], router_dists[indices[uncovered]] = indices[uncovered], 0

            child_order = np.argsort(routers, kind="stable")
            for array in (rows, coords, router_dists):
                array[indices] = array[indices[child_order]]
            _, child_offsets, child_sizes = np.unique(
                routers[child_order], return_index=True, return_counts=True
            )
            levels.append(
                (
                    starts,
                    sizes,
                    radii,
                    np.bincount(parents[child_offsets], None, len(starts)),
                )
            )
            starts = indices[child_offsets]
            sizes = child_sizes
        return cls(points[rows], rows, *map(np.concatenate, zip(*levels)))

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        """Deserialize a tree written by ``to_bytes``."""
        arrays = np.load(io.BytesIO(data)).items()
        return cls(
            **{name: x if name == "radii" else x.astype(np.int64) for name, x in arrays}
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree, downcasting integer arrays to the narrowest dtype that fits."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{name: _downcast(array) for name, array in vars(self).items()}
        )
        return buffer.getvalue()

    def assign(
        self, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign all points to centroids, returning each range's start, size and nearest centroid.

        Ties go to the lowest centroid index. Every point in a node is within the node's radius of
        its routing point. If that point's second-nearest centroid is more than two radii further
        away than its nearest, the whole node is assigned without visiting its children.
        """
        first_child = 1 + lengths_to_offsets(self.n_children)
        nodes, assignments = np.array([0]), []
        while len(nodes):
            sq_dists = squared_distances(self.points[self.starts[nodes]], centroids)
            nearest = sq_dists.argmin(axis=1)
            row_indices = np.arange(len(nodes))
            sq_dists = sq_dists.astype(float, copy=False)
            bounds = np.sqrt(sq_dists[row_indices, nearest]) + 2 * self.radii[nodes]
            sq_dists[row_indices, nearest] = np.inf
            is_resolved = (bounds * (1 + 1e-9) < np.sqrt(sq_dists.min(axis=1))) | (
                self.radii[nodes] == 0
            )
            assignments.append(
                (
                    self.starts[nodes[is_resolved]],
                    self.sizes[nodes[is_resolved]],
                    nearest[is_resolved],
                )
            )

            unresolved = nodes[~is_resolved]
            leaves = unresolved[self.n_children[unresolved] == 0]
            point_indices = concat_ranges(self.starts[leaves], self.sizes[leaves])
            nearest = squared_distances(self.points[point_indices], centroids).argmin(
                axis=1
            )
            assignments.append((point_indices, np.ones_like(point_indices), nearest))
            nodes = concat_ranges(first_child[unresolved], self.n_children[unresolved])
        return tuple(map(np.concatenate, zip(*assignments)))

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return one row per centroid: the exact sum of its assigned points, then their count."""
        starts, sizes, nearest = self.assign(centroids)
        padded = np.pad(self.points, [(1, 0), (0, 1)], constant_values=1)
        prefix_sums = padded.cumsum(
            axis=0, dtype=np.int64 if fits_in_double(padded) else object
        )
        totals = np.zeros((len(centroids), padded.shape[1]), prefix_sums.dtype)
        np.add.at(totals, nearest, prefix_sums[starts + sizes] - prefix_sums[starts])
        return totals.astype(object)

    def codes(self, centroids: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid, in the original input order."""
        starts, sizes, nearest = self.assign(centroids)
        codes = np.empty_like(self.rows)
        codes[self.rows[concat_ranges(starts, sizes)]] = np.repeat(nearest, sizes)
        return codes


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute the exact squared distance from each integer point to each centroid.

    Uses doubles when every intermediate value is exactly representable, and Python ints otherwise.
    """
    dtype = float if fits_in_double(points) and fits_in_double(centroids) else object
    points = points.astype(dtype)
    centroids = centroids.astype(dtype)
    sq_dists = points @ (-2 * centroids.T)
    sq_dists += (centroids * centroids).sum(axis=1)
    sq_dists += (points * points).sum(axis=1, keepdims=True)
    return sq_dists


def fits_in_double(points: np.ndarray) -> bool:
    """Return whether squared distances between points of this magnitude are exact in a double."""
    return 4 * points.shape[-1] * _max_abs(points) ** 2 < 2**53


def _max_abs(integers: np.ndarray) -> int:
    return max(int(integers.max(initial=0)), -int(integers.min(initial=0)))


def _downcast(array: np.ndarray) -> np.ndarray:
    if array.dtype.kind != "i" or _max_abs(array) >= 2**31:
        return array
    return array.astype(np.min_scalar_type(-_max_abs(array) - 1))


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("nd,nd->n", vectors, vectors))
