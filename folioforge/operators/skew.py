"""Join and partitioning helpers that preserve parallelism under data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Group members per salt bucket ("lane") before each is expanded over a calendar, and the maximum
# buckets per group, which bounds the number of partial aggregates to merge.
LANE_SIZE = 2_000
MAX_LANES = 8_192

# Target rows per key and side in one task of a many-to-many join.
TILE_SIZE = 1_000

# Maximum narrow rows a task can aggregate or sort without spilling, and the minimum to justify one.
ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 20_000

# Maximum Bloom filter size in 64-bit words. The false positive rate is 10% at six million keys.
FILTER_WORDS = 1 << 19


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise, AQE splits skewed partitions, but
    only if both sides read directly from the join's own shuffle and no downstream operator reuses
    that partitioning. Joining a group's total back to its rows silently breaks the first condition,
    and aggregating the result silently breaks the second. Adding a hash of the keys as an extra
    join key gives the join its own partitioning, so skew join optimisation can always apply.

    The key columns must have the same types on both sides.
    """
    projection = ("*", f"hash({', '.join(keys)}) AS key_hash")
    joined = rows.selectExpr(*projection).join(
        table.selectExpr(*projection), [*keys, "key_hash"], how
    )
    return joined.drop("key_hash")


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a large DataFrame into possible key matches in ``table`` and definite non-matches.

    ``rows`` is not shuffled. Only a bounded-size Bloom filter of the table's keys is broadcast.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (40, 46, 52)
    )
    bloom = table.groupBy(F.expr(f"{word_index} AS word_no")).agg(
        F.expr(f"bit_or({bitmask}) AS word_bits")
    )
    probed = rows.join(F.broadcast(bloom), F.expr(f"word_no = {word_index}"), "left")
    might_match = F.expr(f"(~coalesce(word_bits, 0) & ({bitmask})) = 0")
    return probed.filter(might_match).drop(*bloom.columns), probed.filter(
        ~might_match
    ).drop(*bloom.columns)


def upsert_by_keys(
    stored: DataFrame,
    keys_to_replace: DataFrame,
    keys: Sequence[str],
    new_rows: DataFrame,
) -> DataFrame:
    """Drop all stored rows that match ``keys_to_replace``, then append ``new_rows``."""
    unchanged = lookup(
        stored, keys_to_replace.select(*keys).distinct(), keys, "left_anti"
    )
    return unchanged.unionByName(new_rows.select(*stored.columns))


def lane(id_column: str, group_size: str, lane_size: int) -> Column:
    """Return a salt that hashes a group's members into buckets of about ``lane_size``."""
    return F.expr(
        f"pmod(xxhash64({id_column}), {_salt_count_sql(group_size, lane_size)})"
    )


def explode_salts(group_size: str, lane_size: int) -> Column:
    """Generate one row for each salt that ``lane`` can produce for a group of this size."""
    return F.expr(
        f"explode(sequence(0L, {_salt_count_sql(group_size, lane_size)} - 1))"
    )


def repartition_with_salt(
    rows: DataFrame,
    keys: Sequence[str],
    id_column: str,
    size: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Repartition by ``keys`` and a ``lane`` salt whose cardinality scales with group size.

    A typical group has a single salt, so it can be fully aggregated without another shuffle.
    If ``n_rows``, the aggregate's row count, is given, ``repartition_by_size`` sizes partitions.
    """
    salt = lane(id_column, f"least({size}, {LANE_SIZE * MAX_LANES})", LANE_SIZE)
    salted = rows.withColumn("lane", salt)
    return (
        repartition_by_size(salted, n_rows, *keys, "lane")
        if n_rows
        else salted.repartition(*keys, "lane")
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before compute-intensive work.

    AQE sizes partitions by input bytes and would coalesce these rows into too few tasks.
    """
    spark = rows.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return rows.repartition(
        int(shuffle_partitions or spark.sparkContext.defaultParallelism), *keys
    )


def compute_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return enough partitions to stay within ``ROWS_PER_TASK`` and use all cores if worthwhile.

    With a fixed number of shuffle partitions, each task's memory would grow with the input.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(math.ceil(n_rows / ROWS_PER_TASK), parallelism, 1)


def repartition_by_size(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, using ``compute_partition_count`` for a workload of ``n_rows``."""
    return rows.repartition(compute_partition_count(rows.sparkSession, n_rows), *keys)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    id_columns: tuple[str, str],
    tile_size: int = TILE_SIZE,
    *,
    self_join: bool = False,
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    Each side is salted by its column in ``id_columns``, and every pair of salt buckets is joined
    independently. Filter the result immediately so that the predicate is pushed into the join and
    rejected pairs are never shuffled. With ``self_join``, keys where a row would only match
    itself are skipped.
    """
    key_counts = (
        left.selectExpr(key, "true AS is_left", f"{id_columns[0]} AS id")
        .union(right.selectExpr(key, "false", id_columns[1]))
        .groupBy(key)
        .agg(
            F.expr("count_if(is_left) AS n_left"),
            F.expr("count_if(NOT is_left) AS n_right"),
            F.expr(f"{self_join} AND min(id) = max(id) AS is_alone"),
        )
        .filter("n_left > 0 AND n_right > 0 AND NOT is_alone")
    )
    join_keys = [key, "left_lane", "right_lane"]

    def salt_and_replicate(
        rows: DataFrame, id_column: str, side: str, other_side: str
    ) -> DataFrame:
        replicated = lookup(rows, key_counts, [key]).select(
            *rows.columns,
            lane(id_column, f"n_{side}", tile_size).alias(f"{side}_lane"),
            explode_salts(f"n_{other_side}", tile_size).alias(f"{other_side}_lane"),
        )
        return spread(replicated, *join_keys)

    return (
        salt_and_replicate(left, id_columns[0], "left", "right")
        .join(
            salt_and_replicate(right, id_columns[1], "right", "left").hint("merge"),
            join_keys,
        )
        .drop("left_lane", "right_lane")
    )


def _salt_count_sql(group_size: str, lane_size: int) -> str:
    return f"greatest(ceil({group_size} / {lane_size}), 1)"
