"""Locality-sensitive hashing of unit vectors by 2-stable projections (Datar et al. 2004).

A table's bucket is ``floor((a · x + b) / width)`` for several Gaussian ``a`` and uniform ``b``.
The signs of additional projections form a sketch, which filters out most false positives in a
bucket without reading the full vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from folioforge.functions.arrow import from_matrix, to_matrix

SKETCH_WORDS = ("signs_0", "signs_1")
_SKETCH_BITS = 64 * len(SKETCH_WORDS)
# Bucket width, as a multiple of the Euclidean distance at the similarity threshold.
_BUCKET_WIDTH = 4
# Each table uses enough projections to leave about this many unrelated vectors per bucket.
_TARGET_FALSE_COLLISIONS = 64
_MIN_PROJECTIONS = 4


@dataclass(frozen=True)
class HashFamily:
    """LSH table parameters and the maximum Hamming distance between similar vectors' sketches."""

    width: float
    n_projections: int
    n_tables: int
    max_differing_bits: int
    seed: int

    @classmethod
    def for_search(
        cls, min_cosine: float, n_vectors: int, miss: float, seed: int
    ) -> HashFamily:
        """Build a family with false-negative rate ``miss`` at the threshold, for any dataset size.

        Larger datasets need more projections to keep buckets small, and therefore more tables.
        """
        width = _BUCKET_WIDTH * max(math.sqrt(2 - 2 * min_cosine), 1e-6)
        p_near = _collision_probability(_BUCKET_WIDTH)
        p_unrelated = _collision_probability(width / math.sqrt(2))
        required_projections = math.log(
            _TARGET_FALSE_COLLISIONS / max(n_vectors, 1), p_unrelated
        )
        n_projections = max(math.ceil(required_projections), _MIN_PROJECTIONS)
        n_tables = math.ceil(math.log(miss / 2) / math.log1p(-(p_near**n_projections)))

        p_flip = max(math.acos(min_cosine) / math.pi, 1e-6)
        n_bits = _SKETCH_BITS + 1
        p_tail = 0.0
        while p_tail <= miss / 2:
            n_bits -= 1
            p_tail += (
                math.comb(_SKETCH_BITS, n_bits)
                * p_flip**n_bits
                * (1 - p_flip) ** (_SKETCH_BITS - n_bits)
            )
        return cls(width, n_projections, n_tables, n_bits, seed)

    def sign(self, embedding_col: str, tables: range) -> Column:
        """Return a struct of a vector's ``buckets`` in the given tables and its ``SKETCH_WORDS``."""

        @F.arrow_udf(
            f"buckets array<bigint>, {', '.join(f'{w} bigint' for w in SKETCH_WORDS)}"
        )
        def compute_signatures(embeddings: pa.Array) -> pa.Array:
            unit_vectors = unit_rows(to_matrix(embeddings))
            buckets = np.column_stack(
                [self.buckets(unit_vectors, table) for table in tables]
            )
            fields = [from_matrix(buckets), *self.sketches(unit_vectors).T]
            return pa.StructArray.from_arrays(fields, ["buckets", *SKETCH_WORDS])

        return compute_signatures(embedding_col)

    def buckets(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's bucket id in one table. Ids are distinct across tables."""
        rng = np.random.default_rng([self.seed, 1, table])
        projected = unit_vectors @ rng.standard_normal(
            (unit_vectors.shape[1], self.n_projections)
        )
        bins = np.floor(projected / self.width + rng.random(self.n_projections))
        offset, *multipliers = rng.integers(1 << 63, size=self.n_projections + 1)
        return offset + bins.astype(np.int64) @ multipliers

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's random-hyperplane sign bits, packed into 64-bit words."""
        rng = np.random.default_rng([self.seed, 2])
        hyperplanes = rng.standard_normal((_SKETCH_BITS, unit_vectors.shape[1]))
        return np.packbits(unit_vectors @ hyperplanes.T > 0, axis=1).view(np.int64)


def rescale_rows(rows: np.ndarray) -> np.ndarray:
    """Rescale rows to doubles near 1 so squares do not overflow or underflow. Preserves cosines."""
    rows = rows.astype(float)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Normalise rows to unit length. Rows must be non-zero."""
    rows = rescale_rows(rows)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _collision_probability(ratio: float) -> float:
    """Return the collision probability for one projection, given ``ratio`` = bin width / distance."""
    correction = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) - correction
