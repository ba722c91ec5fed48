"""Deduplication helpers that let a pair search run once per group of duplicates, not per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.operators.skew import TILE_SIZE, explode_salts, lane, lookup, spread


def with_canonical_ids(df: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    """Add each duplicate group's lowest ``id`` as ``leader`` and its size as ``n_copies``."""
    groups = df.groupBy(*dedup_keys).agg(
        F.expr("min(id) AS leader"), F.expr("count(*) AS n_copies")
    )
    return lookup(df, groups, dedup_keys)


def add_side_suffix(df: DataFrame, side: str, join_key: str) -> DataFrame:
    """Suffix every column except the join key with ``_a`` or ``_b`` for a self-join."""
    return df.toDF(
        *(name if name == join_key else f"{name}_{side}" for name in df.columns)
    )


def expand_pairs(
    pairs: DataFrame, members: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Expand pairs of canonical ids into pairs of their ``members``, with ``id_a < id_b``.

    ``pairs`` has ``id`` and ``n_copies`` for sides a and b; an id paired with itself expands to the
    pairs within its group. Large groups are salted into tiles and expanded across many tasks.
    """
    tiles = pairs
    for side in "ab":
        tiles = tiles.withColumn(
            f"lane_{side}", explode_salts(f"n_copies_{side}", tile_size)
        )
    expanded = spread(tiles, "id_a", "id_b", "lane_a", "lane_b")
    for side in "ab":
        salted_members = members.select(
            F.expr(f"leader AS id_{side}"),
            lane("id", "n_copies", tile_size).alias(f"lane_{side}"),
            F.expr(f"id AS member_{side}"),
        )
        expanded = lookup(expanded, salted_members, [f"id_{side}", f"lane_{side}"])
    ordered_ids = {
        "id_a": F.least("member_a", "member_b"),
        "id_b": F.greatest("member_a", "member_b"),
    }
    return (
        expanded.filter("id_a <> id_b OR member_a < member_b")
        .withColumns(ordered_ids)
        .select(*(name for name in pairs.columns if not name.startswith("n_copies_")))
    )
