"""Exact similarity join on portfolio overlap, without comparing all holders of a ticker.

The overlap of two portfolios is the sum of the smaller weight over their common tickers. Three
steps prune the candidate pairs, and none of them drops a pair that meets the threshold:

1. Identical portfolios are deduplicated to one canonical portfolio (``leader``) for the search.
2. Prefix filtering (Chaudhuri, Ganti and Kaushik 2006). With tickers in ascending frequency order,
   a portfolio's *prefix* excludes only the suffix whose total weight is below the threshold. A pair
   must share a ticker in both prefixes, and a widely held fund appears in almost no prefix.
3. Bitmap filtering. Each portfolio's weights are hashed into 64 bins, and a bitmask per weight
   *level* marks the bins above that level. If one portfolio's bin exceeds a level and the other's
   does not exceed the previous level, the weight between those levels cannot be shared. A few bit
   counts thus give an upper bound on the overlap, which is evaluated inside the join.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.operators.components import connected_components
from folioforge.operators.copies import (
    add_side_suffix,
    expand_pairs,
    with_canonical_ids,
)
from folioforge.operators.skew import TILE_SIZE, lookup, tiled_join
from folioforge.sources.scratch import materialize, replace_materialized

_N_BINS = 64
_WEIGHT_LEVELS = (0.0, 0.02, 0.04, 0.07, 0.1, 0.15, 0.25, 0.4, 0.6)
_MASK_COLUMNS = [f"above_{index}" for index in range(len(_WEIGHT_LEVELS))]
# Tickers of similar frequency are hashed into this many tiers. The filters use a portfolio's
# weight per tier, and the number of tiers is fixed regardless of how many tickers it holds.
_TIERS_PER_OCTAVE = 4 * _N_BINS
# The filters relax the threshold by this much so that rounding cannot cause false negatives.
_FILTER_TOLERANCE = 1e-6


def find_overlapping_pairs(
    weights: DataFrame, threshold: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find all pairs whose ``overlap`` of positive weights, to nine decimals, meets the threshold.

    ``weights`` has one row per portfolio and ticker. The result has ``portfolio_a < portfolio_b``,
    with the sizes of their ticker intersection (``n_common``) and union (``n_either``).
    """
    index = _PrefixIndex.build(weights, threshold, tile_size)
    between_groups = index.verified(
        index.candidates(index.prefixes, index.prefixes, "id_a < id_b")
    )
    within_groups = index.overlapping_copies.filter("id = leader").selectExpr(
        *(f"{name} AS {name}_{side}" for name in ("id", "n_copies") for side in "ab"),
        "n_tickers AS n_common",
        "n_tickers AS n_either",
        "total AS overlap",
    )
    pairs = expand_pairs(
        between_groups.unionByName(within_groups), index.profiles, tile_size
    )
    return pairs.withColumnsRenamed({"id_a": "portfolio_a", "id_b": "portfolio_b"})


def find_jaccard_pairs(holdings: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all portfolio pairs whose ticker sets meet the ``jaccard`` similarity threshold.

    With equal weights, overlap is the intersection size divided by the larger set's size. That is
    an upper bound on Jaccard similarity, so the overlap search finds every qualifying pair.
    """
    equal_weights = holdings.groupBy("portfolio_id").agg(
        F.expr("1 / count(*) AS weight")
    )
    return (
        find_overlapping_pairs(
            lookup(holdings, equal_weights, ["portfolio_id"]),
            float(threshold) - _FILTER_TOLERANCE,
        )
        .filter(
            f"n_common * {threshold.denominator} >= n_either * {threshold.numerator}"
        )
        .selectExpr(
            "portfolio_a", "portfolio_b", "n_common", "n_common / n_either AS jaccard"
        )
    )


def cluster_by_overlap(
    weights: DataFrame, threshold: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Label each portfolio with its connected component's lowest id (``family_id``) and size."""
    edges = _find_spanning_edges(_PrefixIndex.build(weights, threshold, tile_size))
    components = connected_components(edges).toDF(
        "portfolio_id", "family_id", "family_size"
    )
    return (
        weights.select("portfolio_id")
        .distinct()
        .join(components, "portfolio_id", "left")
        .selectExpr(
            "portfolio_id",
            "coalesce(family_id, portfolio_id) AS family_id",
            "coalesce(family_size, 1) AS family_size",
        )
    )


@dataclass(frozen=True)
class _PrefixIndex:
    """Index of positive weights, portfolio profiles and canonical portfolios' prefix tickers."""

    held: DataFrame
    profiles: DataFrame
    prefixes: DataFrame
    threshold: float
    tile_size: int

    @classmethod
    def build(
        cls, weights: DataFrame, threshold: float, tile_size: int
    ) -> _PrefixIndex:
        holdings = materialize(_with_tiers(weights))
        summaries = materialize(_build_profiles(holdings, threshold))
        profiles = with_canonical_ids(summaries, ["n_tickers", "digest_1", "digest_2"])
        prefixes = (
            lookup(holdings, profiles.filter("id = leader"), ["id"])
            .filter("tier <= last_prefix_tier")
            .select("ticker", "id", "n_tickers", "n_copies", "total", *_MASK_COLUMNS)
        )
        return cls(holdings, profiles, materialize(prefixes), threshold, tile_size)

    @property
    def overlapping_copies(self) -> DataFrame:
        """Profiles of duplicate portfolios whose total weight meets the overlap threshold."""
        return self.profiles.filter(
            f"n_copies > 1 AND round(total, 9) >= {self.threshold}d"
        )

    def candidates(
        self, left: DataFrame, right: DataFrame, pair_filter: str
    ) -> DataFrame:
        """Join prefix entries on ticker and prune by the overlap bound; side a has fewer tickers."""
        sides = (
            add_side_suffix(left, "a", "ticker"),
            add_side_suffix(right, "b", "ticker"),
        )
        unshared_weight = " + ".join(
            f"{high - low}d * bit_count({high_mask}_a & ~{low_mask}_b)"
            for (low, low_mask), (high, high_mask) in pairwise(
                zip(_WEIGHT_LEVELS, _MASK_COLUMNS)
            )
        )
        should_swap = (
            "n_tickers_a > n_tickers_b OR (n_tickers_a = n_tickers_b AND id_a > id_b)"
        )
        return (
            tiled_join(
                *sides, "ticker", ("id_a", "id_b"), self.tile_size, self_join=True
            )
            .filter(
                f"({pair_filter}) AND total_a - ({unshared_weight}) >= {self.threshold - _FILTER_TOLERANCE}d"
            )
            .selectExpr(
                *(
                    f"if({should_swap}, {name}_{other}, {name}_{side}) AS {name}_{side}"
                    for name in ("id", "n_tickers", "n_copies")
                    for side, other in ("ab", "ba")
                )
            )
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that meet the threshold, looking up side a's tickers in side b."""
        pair_cols = ["id_a", "id_b", "n_copies_a", "n_copies_b"]
        pairs = candidates.selectExpr(
            *pair_cols, "n_tickers_a + n_tickers_b AS n_listed"
        ).distinct()
        side_a, side_b = (
            add_side_suffix(self.held.drop("tier"), side, "ticker") for side in "ab"
        )
        return (
            lookup(lookup(pairs, side_a, ["id_a"]), side_b, ["id_b", "ticker"])
            .groupBy(*pair_cols, "n_listed")
            .agg(
                F.expr("count(*) AS n_common"),
                F.expr("n_listed - count(*) AS n_either"),
                F.expr("sum(least(weight_a, weight_b)) AS overlap"),
            )
            .filter(f"round(overlap, 9) >= {self.threshold}d")
            .drop("n_listed")
        )


def _with_tiers(weights: DataFrame) -> DataFrame:
    positive_weights = weights.filter("weight > 0").selectExpr(
        "portfolio_id AS id", "ticker", "weight"
    )
    log_frequency = "floor(log2(count(*)))"
    hash_bucket = f"pmod(xxhash64(ticker), {_TIERS_PER_OCTAVE})"
    tier = F.expr(f"{log_frequency} * {_TIERS_PER_OCTAVE} + {hash_bucket} AS tier")
    return lookup(
        positive_weights, positive_weights.groupBy("ticker").agg(tier), ["ticker"]
    )


def _build_profiles(holdings: DataFrame, threshold: float) -> DataFrame:
    """Compute each portfolio's size, 128-bit weight digest, last prefix tier and bitmasks."""
    masks = (
        F.expr(
            f"bit_or(shiftleft(bigint(bin_weight > {level}d), int(tier % {_N_BINS}))) AS {name}"
        )
        for level, name in zip(_WEIGHT_LEVELS, _MASK_COLUMNS)
    )
    return (
        holdings.groupBy("id", "tier")
        .agg(
            F.expr("count(*) AS n_tickers"),
            F.expr("bit_xor(xxhash64(ticker, weight)) AS digest_1"),
            F.expr("bit_xor(xxhash64(weight, ticker)) AS digest_2"),
            F.expr("sum(weight) AS weight"),
        )
        .selectExpr(
            "*",
            "sum(weight) OVER (PARTITION BY id ORDER BY tier DESC) AS tail",
            f"sum(weight) OVER (PARTITION BY id, tier % {_N_BINS}) AS bin_weight",
        )
        .groupBy("id")
        .agg(
            F.expr("sum(n_tickers) AS n_tickers"),
            F.expr("bit_xor(digest_1) AS digest_1"),
            F.expr("bit_xor(digest_2) AS digest_2"),
            F.expr("sum(weight) AS total"),
            F.expr(
                f"max(tier) FILTER (WHERE tail >= {threshold - _FILTER_TOLERANCE}d) AS last_prefix_tier"
            ),
            *masks,
        )
    )


def _find_spanning_edges(index: _PrefixIndex) -> DataFrame:
    """Return enough overlapping pairs to span every connected component.

    Duplicates are linked to their canonical portfolio. When a prefix ticker is a hot key, its
    portfolios are first compared with one *pivot*. Those that overlap it are *assigned* to its
    group and only need comparing with portfolios outside that group. New pivots are drawn from the
    unassigned entries for as long as an iteration assigns more than ``tile_size`` of them.
    """
    edges = index.overlapping_copies.filter("id <> leader").select("id", "leader")
    entries = index.prefixes.selectExpr("*", "bigint(NULL) AS pivot")
    n_assigned = 0
    while True:
        unassigned = entries.filter("pivot IS NULL").drop("pivot")
        pivots = (
            unassigned.groupBy("ticker")
            .agg(
                F.count("*").alias("crowd"),
                F.expr(f"min_by(id, hash(id, {n_assigned})) AS id"),
            )
            .filter(f"crowd > {index.tile_size}")
        )
        if pivots.isEmpty():
            break
        pivot_entries = add_side_suffix(
            lookup(unassigned, pivots, ["ticker", "id"], "left_semi"), "b", "ticker"
        )
        pivot_pairs = lookup(
            add_side_suffix(unassigned, "a", "ticker"), pivot_entries, ["ticker"]
        )
        verified_pairs = materialize(index.verified(pivot_pairs).select("id_a", "id_b"))
        assignments = lookup(
            pivot_pairs, verified_pairs, ["id_a", "id_b"], "left_semi"
        ).selectExpr("ticker", "id_a AS id", "id_b AS settled_by")
        updated = entries.join(assignments, ["ticker", "id"], "left")
        updated = updated.withColumn("pivot", F.coalesce("pivot", "settled_by")).drop(
            "settled_by"
        )
        entries = (
            replace_materialized(entries, updated)
            if n_assigned
            else materialize(updated)
        )
        edges = edges.union(verified_pairs)
        prev_n_assigned = n_assigned
        n_assigned = entries.filter("pivot IS NOT NULL").count()
        if n_assigned - prev_n_assigned <= index.tile_size:
            break

    # Keep each ticker's largest pivot group on the right side only, so it is never self-joined.
    largest_groups = (
        entries.filter("pivot IS NOT NULL")
        .groupBy("ticker", "pivot")
        .count()
        .groupBy("ticker")
        .agg(F.expr("max(struct(count, pivot)).pivot AS largest"))
    )
    entries = lookup(entries, largest_groups, ["ticker"], "left").selectExpr(
        *entries.columns, "coalesce(pivot = largest, false) AS passive"
    )
    pair_filter = "(id_a < id_b OR passive_b) AND coalesce(pivot_a <> pivot_b, true)"
    candidates = index.candidates(entries.filter("NOT passive"), entries, pair_filter)
    return edges.union(index.verified(candidates).select("id_a", "id_b"))
