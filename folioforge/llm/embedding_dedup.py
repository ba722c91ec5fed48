"""Near-duplicate embedding detection using p-stable LSH and exact cosine verification.

A large cluster of near duplicates collides in many hash tables, so comparing all vectors in each
bucket would repeat a quadratic amount of work. Instead, exact duplicates are collapsed into one
*point*, and points that share a neighbour in the first tables are grouped into one *cell*. Buckets
generate candidate cell pairs, and each pair is verified once, tile by tile. The resulting edges are
correct for any assignment of points to cells.

The *core* of a cell lies within half the threshold angle of its centroid, so all its points match
each other without being compared; the remaining points form the *rim*. Tasks emit match counts and
spanning edges, never the full list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioforge.functions.arrow import from_matrix, to_matrix
from folioforge.llm.batches import lengths_to_offsets
from folioforge.llm.stable_hashing import (
    SKETCH_WORDS,
    HashFamily,
    rescale_rows,
    unit_rows,
)
from folioforge.llm.vectors import most_common_length, filter_valid_vectors
from folioforge.operators.components import connected_components, label_local_components
from folioforge.operators.copies import add_side_suffix
from folioforge.operators.skew import explode_salts, lane, lookup, spread
from folioforge.sources.scratch import materialize, release, eager_shuffle_cleanup

# Number of hash tables searched per pass, which bounds the shuffle files on disk.
TABLES_PER_PASS = 16
# Sample one in this many cells to detect skewed buckets.
_SAMPLING_INTERVAL = 32
# Angle bounds skip the exact check only beyond this margin, which far exceeds their rounding error.
_MARGIN = 1e-6


def find_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = None,
    *,
    miss: float = 1e-6,
    tile_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows match if the cosine similarity of their ``embedding`` is at least ``min_cosine`` and
    their ``within`` column, if given, is equal and not null. There are no false positives, and a
    match at the threshold is missed with probability at most ``miss``. Each connected component is
    identified by its minimum ``vec_id``, which is the row that is kept.

    Vectors that are null, zero, non-finite or not of the most common length match nothing.
    Duplicate rows match each other. A row with a null id matches as usual but never provides the
    component id. Empty input gives empty output, and other columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"min_cosine must be above 0 and at most 1, not {min_cosine}.")
    scope = vectors[within] if within else F.lit(0)
    rows = vectors.select("vec_id", scope.alias("scope"), "embedding")
    valid_rows = filter_valid_vectors(rows, most_common_length(rows)).filter(
        "scope IS NOT NULL AND exists(embedding, x -> x <> 0)"
    )
    points = materialize(
        valid_rows.groupBy("scope", "embedding")
        .agg(F.expr("min(vec_id) AS first_id"), F.expr("count(*) AS n_copies"))
        .withColumn("point", F.monotonically_increasing_id())
    )
    max_scope_size = (
        points.groupBy("scope").count().selectExpr("coalesce(max(count), 0)").first()[0]
    )
    family = HashFamily.for_search(min_cosine, max_scope_size, miss, seed)
    with eager_shuffle_cleanup(vectors.sparkSession):
        edges = _find_similarity_edges(points, family, min_cosine, tile_size)

    degrees = edges.groupBy("point").agg(F.expr("sum(n_links) AS n_links"))
    components = connected_components(
        edges.filter("point <> root").select("point", "root")
    )
    matched = (
        points.join(degrees, "point", "left")
        .join(components.selectExpr("node AS point", "lowest"), "point", "left")
        .withColumn("n_links", F.expr("coalesce(n_links, 0) + n_copies - 1"))
        .withColumn("lowest", F.coalesce("lowest", "point"))
    )
    matched = materialize(matched.filter("n_links > 0"))
    release(points, edges)
    component_ids = matched.groupBy("lowest").agg(
        F.expr("min(first_id) AS component_id")
    )
    labelled = lookup(
        rows, lookup(matched, component_ids, ["lowest"]), ["scope", "embedding"], "left"
    )
    return labelled.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )


def _find_similarity_edges(
    points: DataFrame, family: HashFamily, min_cosine: float, tile_size: int
) -> DataFrame:
    """Return edges from ``point`` to ``root``, with partial ``n_links`` counts to sum per point."""
    max_angle = math.acos(min_cosine)
    members, cells = _assign_cells(points, family, max_angle)
    skewed_buckets = materialize(_find_skewed_buckets(members, family, tile_size))
    tables = range(family.n_tables)
    pairs_per_pass = []
    for start in tables[::TABLES_PER_PASS]:
        entries = _build_cell_entries(
            members, family, tables[start : start + TABLES_PER_PASS]
        )
        pairs_per_pass.append(
            materialize(
                _find_candidate_cell_pairs(entries, skewed_buckets, family, tile_size)
            )
        )
    pairs = reduce(DataFrame.union, pairs_per_pass).distinct()
    for side in "ab":
        pairs = lookup(pairs, add_side_suffix(cells, side, ""), [f"cell_{side}"])
    angle_lower_bound = (
        _angle_between("centre_a", "centre_b") - F.col("radius_a") - F.col("radius_b")
    )
    close_pairs = pairs.filter(angle_lower_bound <= max_angle + _MARGIN)
    cell_cols = ["cell", "n_core", "n_rim"]
    pairs_to_verify = close_pairs.select(
        *(f"{name}_{side}" for side in "ab" for name in cell_cols)
    ).union(cells.filter("n_rim > 0").select(*cell_cols, *cell_cols))
    verified_edges = _build_tiles(
        pairs_to_verify, members, cells, tile_size
    ).mapInArrow(
        partial(_check_tiles, min_cosine=min_cosine),
        "point bigint, n_links bigint, root bigint",
    )
    core_members = lookup(
        members.filter("in_core"), cells.filter("n_core > 1"), ["cell"]
    )
    core_edges = core_members.selectExpr("point", "core_rows - n_copies", "core_root")
    edges = materialize(verified_edges.union(core_edges))
    release(members, cells, skewed_buckets, *pairs_per_pass)
    return edges


def _assign_cells(
    points: DataFrame, family: HashFamily, max_angle: float
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their ``cell``, and each cell's centroid, angular radius and sizes.

    Points are ranked by hash and the top-ranked point in each bucket is its leader, so a large
    cluster tends to lead the buckets it dominates. Each point is assigned to the top-ranked leader
    of its buckets whose sketch is close to its own.
    """
    entries = _build_bucket_entries(
        points, "point", family, range(family.n_tables)[:TABLES_PER_PASS]
    )
    leaders = entries.groupBy("bucket").agg(
        *(
            F.expr(f"min_by({name}, xxhash64(point)) AS head_{name}")
            for name in ("point", *SKETCH_WORDS)
        )
    )
    hamming_distance = " + ".join(
        f"bit_count({word} ^ head_{word})" for word in SKETCH_WORDS
    )
    assignments = (
        lookup(entries, leaders, ["bucket"])
        .filter(f"2 * ({hamming_distance}) <= {family.max_differing_bits}")
        .groupBy("point")
        .agg(F.expr("min_by(head_point, xxhash64(head_point)) AS cell"))
    )
    assigned_points = materialize(
        points.join(assignments, "point", "left").withColumn(
            "cell", F.coalesce("cell", "point")
        )
    )
    multi_point_cells = assigned_points.groupBy("cell").count().filter("count > 1")
    centroids = materialize(
        lookup(assigned_points, multi_point_cells, ["cell"], "left_semi")
        .select("cell", F.posexplode(_l2_normalize("embedding")))
        .groupBy("cell", "pos")
        .agg(F.expr("sum(col) AS total"))
        .groupBy("cell")
        .agg(F.expr("sort_array(collect_list(struct(pos, total))).total AS centre"))
    )
    centroid = F.coalesce("centre", F.col("embedding").cast("array<double>"))
    members = materialize(
        lookup(assigned_points, centroids, ["cell"], "left")
        .withColumn("angle", _angle_between("embedding", centroid))
        .withColumn("is_alone", F.isnull("centre"))
        .withColumn(
            "in_core", F.expr(f"is_alone OR 2 * angle < {max_angle - _MARGIN}d")
        )
        .drop("centre")
    )
    cells = members.groupBy("cell").agg(
        F.expr("max(angle) AS radius"),
        F.expr("count_if(in_core) AS n_core"),
        F.expr("count_if(NOT in_core) AS n_rim"),
        F.expr("sum(n_copies) FILTER (WHERE in_core) AS core_rows"),
        F.expr("min(point) FILTER (WHERE in_core) AS core_root"),
    )
    singletons = lookup(
        assigned_points, multi_point_cells, ["cell"], "left_anti"
    ).select("cell", "embedding")
    cells = materialize(cells.join(centroids.union(singletons), "cell"))
    release(assigned_points, centroids)
    return members, cells


def _find_skewed_buckets(
    members: DataFrame, family: HashFamily, tile_size: int
) -> DataFrame:
    """Return the buckets whose estimated ``n_cells`` exceeds the tile size.

    Sampling only affects how buckets are split, never which pairs are found.
    """
    sample = members.filter(f"pmod(hash(cell), {_SAMPLING_INTERVAL}) = 0")
    entries = _build_cell_entries(sample, family, range(family.n_tables))
    bucket_sizes = entries.groupBy("bucket").agg(
        F.expr(f"{_SAMPLING_INTERVAL} * count(*) AS n_cells")
    )
    return bucket_sizes.filter(f"n_cells > {tile_size}")


def _find_candidate_cell_pairs(
    entries: DataFrame, skewed_buckets: DataFrame, family: HashFamily, tile_size: int
) -> DataFrame:
    """Return cell pairs that share a bucket, unless their sketches in it rule out a match.

    Skewed buckets are salted (the ``lane`` column), and each pair of salts forms a tile. Both sides
    of the self-join read the same rows, so they reuse one shuffle.
    """
    salted = lookup(entries, skewed_buckets, ["bucket"], "left").fillna(0)
    salted = salted.withColumn("lane", lane("cell", "n_cells", tile_size))
    tiled = salted.withColumn("other", explode_salts("n_cells", tile_size)).selectExpr(
        "xxhash64(bucket, least(lane, other), greatest(lane, other)) AS tile",
        "tinyint(sign(lane - other)) AS side",
        *entries.drop("bucket").columns,
    )
    a, b = (add_side_suffix(spread(tiled, "tile"), side, "tile") for side in "ab")
    pairs = a.join(b.hint("merge"), "tile").filter(
        "cell_a < cell_b AND side_a + side_b = 0"
    )
    min_hamming_distance = " + ".join(
        f"bit_count(({word}_a ^ {word}_b) & ~(mixed_{word}_a | mixed_{word}_b))"
        for word in SKETCH_WORDS
    )
    candidates = pairs.filter(f"{min_hamming_distance} <= {family.max_differing_bits}")
    return candidates.select("cell_a", "cell_b").distinct()


def _build_cell_entries(
    members: DataFrame, family: HashFamily, tables: range
) -> DataFrame:
    """Return one row per cell and bucket, with the sketch bits its points share or disagree on.

    Most cells contain a single point, so their rows skip the aggregation and its shuffle.
    """
    singleton_entries = _build_bucket_entries(
        members.filter("is_alone"), "cell", family, tables
    )
    multi_point_entries = _build_bucket_entries(
        members.filter("NOT is_alone"), "cell", family, tables
    )
    aggregated = multi_point_entries.groupBy("bucket", "cell").agg(
        *(F.bit_and(word).alias(word) for word in SKETCH_WORDS),
        *(
            F.expr(f"bit_and({word}) ^ bit_or({word}) AS mixed_{word}")
            for word in SKETCH_WORDS
        ),
    )
    zero_masks = {f"mixed_{word}": F.expr("0L") for word in SKETCH_WORDS}
    return aggregated.unionByName(singleton_entries.withColumns(zero_masks))


def _build_bucket_entries(
    points: DataFrame, key: str, family: HashFamily, tables: range
) -> DataFrame:
    """Return one row per point and hash table, with its ``bucket`` and sketch but no vector."""
    signatures = points.select(
        key, "scope", family.sign("embedding", tables).alias("signed")
    )
    sketch_cols = (f"signed.{word}" for word in SKETCH_WORDS)
    entries = signatures.select(
        key, "scope", F.explode("signed.buckets").alias("bucket"), *sketch_cols
    )
    return entries.withColumn("bucket", F.xxhash64("scope", "bucket")).drop("scope")


def _build_tiles(
    pairs: DataFrame, members: DataFrame, cells: DataFrame, tile_size: int
) -> DataFrame:
    """Expand cell pairs into pairs of point blocks, skipping comparisons of a core with itself."""
    members_with_sizes = lookup(
        members, cells.select("cell", "n_core", "n_rim"), ["cell"]
    )
    salt = lane("point", "if(in_core, n_core, n_rim)", tile_size).alias("lane")
    blocks = members_with_sizes.groupBy("cell", "in_core", salt).agg(
        F.expr("collect_list(struct(point, n_copies, embedding)) AS block")
    )
    for side in "ab":
        pairs = pairs.selectExpr(
            "*",
            f"stack(2, true, n_core_{side}, false, n_rim_{side}) AS (in_core_{side}, n_{side})",
        )
    tiles = pairs.filter("n_a > 0 AND n_b > 0 AND (cell_a <> cell_b OR NOT in_core_a)")
    tiles = tiles.withColumn("lane_a", explode_salts("n_a", tile_size))
    tiles = spread(tiles, "cell_a", "cell_b", "lane_a")
    tiles = tiles.withColumn("lane_b", explode_salts("n_b", tile_size))
    same_region = "cell_a = cell_b AND in_core_a = in_core_b"
    tiles = tiles.filter(f"NOT ({same_region} AND lane_a > lane_b)")
    for side in "ab":
        join_keys = [f"{name}_{side}" for name in ("cell", "in_core", "lane")]
        tiles = lookup(tiles, add_side_suffix(blocks, side, ""), join_keys)
    return tiles.selectExpr(
        "block_a", "block_b", f"{same_region} AND lane_a = lane_b AS with_itself"
    )


def _check_tiles(
    tiles: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Compute exact cosines per tile and yield each matched point's match count and local root."""
    for batch in tiles:
        results = []
        block_pairs = zip(
            _iter_blocks(batch["block_a"]),
            _iter_blocks(batch["block_b"]),
            batch["with_itself"],
        )
        for (
            (ids_a, copies_a, a, norms_a),
            (ids_b, copies_b, b, norms_b),
            is_same_block,
        ) in block_pairs:
            matches = a @ b.T / np.outer(norms_a, norms_b) >= min_cosine
            if is_same_block.as_py():
                matches &= ids_a[:, None] < ids_b
            ids = np.append(ids_a, ids_b)
            counts = np.append(matches @ copies_b, copies_a @ matches)
            indices_a, indices_b = matches.nonzero()
            roots = ids[
                label_local_components(indices_a, len(ids_a) + indices_b, len(ids))
            ]
            results.append(np.array([ids, counts, roots])[:, counts > 0])
        yield pa.record_batch(list(np.hstack(results)), ["point", "n_links", "root"])


def _iter_blocks(blocks: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Iterate over each block's point ids, duplicate counts, vectors and norms."""
    members = blocks.flatten()
    vectors = rescale_rows(to_matrix(members.field("embedding")))
    ids, copies = (members.field(name).to_numpy() for name in ("point", "n_copies"))
    split_indices = lengths_to_offsets(blocks.value_lengths().to_numpy())[1:-1]
    columns = (ids, copies, vectors, np.linalg.norm(vectors, axis=1))
    return zip(*(np.split(column, split_indices) for column in columns))


def _l2_normalize(embedding: str) -> Column:
    @F.arrow_udf("array<double>")
    def normalize(embeddings: pa.Array) -> pa.Array:
        return from_matrix(unit_rows(to_matrix(embeddings)))

    return normalize(embedding)


def _angle_between(left: Column | str, right: Column | str) -> Column:
    @F.arrow_udf("double")
    def compute_angle(a: pa.Array, b: pa.Array) -> pa.Array:
        chord_lengths = np.linalg.norm(
            unit_rows(to_matrix(a)) - unit_rows(to_matrix(b)), axis=1
        )
        return pa.array(2 * np.arcsin(np.minimum(chord_lengths / 2, 1)))

    return compute_angle(left, right)
