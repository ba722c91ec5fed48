"""Near-duplicate detection with SimHash (Charikar 2002) and an anchor-point similarity join.

In the anchor-point join of Afrati et al. (2012), the codewords of a covering code are the anchors.
Each point is assigned to a home anchor within the covering radius and probes every anchor within
that radius plus the threshold, so it is compared with all points that are close enough. In column
names, ``residents`` are the build side of this join and ``visitors`` are the probe side.

On all 64 bits, a code of radius 1 needs over 100,000 probes per fingerprint. The join therefore
runs on each 32-bit half, with the threshold split between them: four differing bits imply at most
two in the low half or at most one in the high half. The code is Hamming's [31, 26] with one free
bit, whose 2^27 codewords have covering radius 1. A point skips anchors below its home anchor,
because those pairs are found from the other side. That leaves about 95 probes, with no missed edges.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.functions.arrow import to_ragged
from folioforge.llm import batches
from folioforge.llm.text import ascii_lower, words
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.operators.components import connected_components, label_local_components
from folioforge.operators.skew import TILE_SIZE, explode_salts, lane, lookup, spread
from folioforge.sources.scratch import materialize, eager_shuffle_cleanup

# The number of probes grows tenfold with every two bits of Hamming distance.
MAX_DISTANCE = 7

_HALF_BITS = 32
# The syndrome of a half is the XOR of the positions of its set bits. Anchors have syndrome 0.
_SYNDROME_SQL = " + ".join(
    f"(bit_count(half & {sum(1 << p for p in range(_HALF_BITS) if p & parity_bit)}L) & 1) * {parity_bit}"
    for parity_bit in (1, 2, 4, 8, 16)
)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute the 64-bit SimHash ``fingerprint`` of each ``doc_id``'s full text, as a signed integer.

    A bit is set if it is set in the XXH64 of more than half of the word shingles, counting
    duplicates, after ASCII lowercasing. A text shorter than a shingle is one shingle, and a null or
    blank text has fingerprint 0. Rows that share an id, including null, are aggregated as one
    document. Empty input gives empty output, and other columns are ignored regardless of their names.
    """
    lowercased = with_columns_evaluated_once(
        docs.select("doc_id", "text"), {"text": ascii_lower("text")}
    )
    tokenized = with_columns_evaluated_once(lowercased, {"words": words("text")})
    # Zipping shifted copies of the words keeps the hashing in generated code, unlike a lambda.
    n_shingles_sql = f"greatest(size(words) - {shingle_words - 1}, 1)"
    slices_sql = ", ".join(
        f"slice(words, {offset + 1}, {n_shingles_sql})"
        for offset in range(shingle_words)
    )
    shingle_sql = ", ".join(f"`{i}`" for i in range(shingle_words))
    # Each sum counts two bit positions at once, one in each 32-bit half.
    bit_counts = (
        f"sum(shiftright(hash, {bit}) & {1 << _HALF_BITS | 1}L) AS v{bit}"
        for bit in range(_HALF_BITS)
    )
    majority_sql = ", ".join(
        f"shiftleft(bigint(2 * (shiftright(v{bit}, {shift}) & {2**_HALF_BITS - 1}) > n), {bit + shift})"
        for bit in range(_HALF_BITS)
        for shift in (0, _HALF_BITS)
    )
    return (
        tokenized.selectExpr("doc_id", f"inline_outer(arrays_zip({slices_sql}))")
        .selectExpr(
            "doc_id",
            f"if(`0` IS NULL, 0L, xxhash64(concat_ws(' ', {shingle_sql}))) AS hash",
        )
        .groupBy("doc_id")
        .agg(F.expr("count(*) AS n"), *map(F.expr, bit_counts))
        .selectExpr(
            "doc_id",
            f"aggregate(array({majority_sql}), 0L, (a, b) -> a | b) AS fingerprint",
        )
    )


def components(
    fingerprints: DataFrame, max_distance: int = 4, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each fingerprint's connected component.

    Takes the output of ``compute_fingerprints``. Fingerprints are connected if their Hamming
    distance is at most ``max_distance``. Identical ones are deduplicated before the join.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    with eager_shuffle_cleanup(fingerprints.sparkSession):
        fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
        points = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        node_components = connected_components(
            _find_similarity_edges(points.dropna(), max_distance, tile_size)
        )
    labels = points.join(node_components, "node", "left").selectExpr(
        "fingerprint", "coalesce(lowest, node) AS component_id"
    )
    return lookup(fingerprints, labels, ["fingerprint"]).select(
        *fingerprints.columns, "component_id"
    )


def deduplicate_by_simhash(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Drop near-duplicates, keeping rows whose id is null or the minimum in their component."""
    labelled = components(compute_fingerprints(docs, shingle_words), max_distance)
    duplicate_ids = materialize(
        labelled.filter("doc_id <> component_id").select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").select(docs["*"])


def _find_similarity_edges(
    points: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return enough edges to connect every pair of nodes within ``max_distance``."""
    halves = (
        spread(points, "fingerprint")
        .selectExpr("*", "explode(array(0L, 1L)) AS side")
        .selectExpr(
            "*",
            f"shiftright(fingerprint, {_HALF_BITS} * int(side)) & {2**_HALF_BITS - 1} AS half",
        )
        .selectExpr(
            "*",
            f"{_SYNDROME_SQL} AS syndrome",
            f"shiftleft(side, {_HALF_BITS}) + half AS place",
        )
        .selectExpr("*", "place ^ if(syndrome = 0, 0, shiftleft(1L, syndrome)) AS home")
    )
    build_df = halves.selectExpr("home AS anchor", "node", "fingerprint")
    probe_table = points.sparkSession.createDataFrame(_build_probe_table(max_distance))
    probe_df = (
        halves.join(F.broadcast(probe_table), ["side", "syndrome"])
        .selectExpr("*", "explode(flips) AS flip")
        .filter("place ^ flip >= home")
        .selectExpr("place ^ flip AS anchor", "node", "fingerprint")
    )
    anchor_stats = build_df.groupBy("anchor").agg(
        F.expr("count(*) AS n_residents"), F.expr("min(node) AS first_resident")
    )
    matched_probes = lookup(probe_df, anchor_stats, ["anchor"]).filter(
        "n_residents > 1 OR node <> first_resident"
    )
    tiles = _build_tiles(
        build_df, materialize(matched_probes.drop("first_resident")), tile_size
    )
    return tiles.mapInArrow(
        partial(_find_spanning_edges, max_distance), "a bigint, b bigint"
    )


def _build_probe_table(max_distance: int) -> pa.Table:
    """Map each half and syndrome to the XOR masks that give the anchors within the probe radius."""
    flip_masks = defaultdict(list)
    for side, threshold in enumerate(
        (max_distance // 2, max(max_distance - 1, 0) // 2)
    ):
        for weight in range(threshold + 2):
            for positions in combinations(range(_HALF_BITS), weight):
                flip_masks[side, reduce(xor, positions, 0)].append(
                    sum(1 << p for p in positions)
                )
    sides, syndromes = zip(*flip_masks)
    return pa.table(
        {"side": sides, "syndrome": syndromes, "flips": list(flip_masks.values())}
    )


def _build_tiles(build_df: DataFrame, probe_df: DataFrame, tile_size: int) -> DataFrame:
    """Collect each anchor's ``residents`` and ``visitors``, salting hot anchors into bounded tiles."""
    anchor_sizes = probe_df.groupBy("anchor", "n_residents").agg(
        F.expr("count(*) AS n_visitors")
    )
    tile_key = ["anchor", "residents_lane", "visitors_lane"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return lookup(df.select(*build_df.columns), anchor_sizes, ["anchor"]).select(
            "anchor",
            F.struct("node", "fingerprint").alias(side),
            lane("node", f"n_{side}", tile_size).alias(f"{side}_lane"),
            explode_salts(f"n_{other_side}", tile_size).alias(f"{other_side}_lane"),
        )

    salted = assign_tiles(build_df, "residents", "visitors").unionByName(
        assign_tiles(probe_df, "visitors", "residents"), allowMissingColumns=True
    )
    member_lists = (
        F.collect_list(name).alias(name) for name in ("residents", "visitors")
    )
    return (
        spread(salted, *tile_key).groupBy(*tile_key).agg(*member_lists).drop(*tile_key)
    )


def _find_spanning_edges(
    max_distance: int, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare within tiles and emit each node's edge to its local root, not every matching pair."""
    for batch in tiles:
        build_rows, build_counts = to_ragged(
            batch["residents"], ("node", "fingerprint")
        )
        probe_rows, probe_counts = to_ragged(batch["visitors"], ("node", "fingerprint"))
        candidate_starts = np.repeat(
            batches.lengths_to_offsets(build_counts)[:-1], probe_counts
        )
        n_candidates = np.repeat(build_counts, probe_counts)
        for chunk in batches.chunk_slices(n_candidates):
            left = build_rows[
                batches.concat_ranges(candidate_starts[chunk], n_candidates[chunk])
            ]
            right = np.repeat(probe_rows[chunk], n_candidates[chunk], axis=0)
            is_match = (
                np.bitwise_count((left[:, 1] ^ right[:, 1]).view(np.uint64))
                <= max_distance
            )
            nodes, node_indices = np.unique(
                [left[is_match, 0], right[is_match, 0]], return_inverse=True
            )
            roots = nodes[
                label_local_components(*node_indices.reshape(2, -1), len(nodes))
            ]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )
