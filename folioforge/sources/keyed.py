"""Merge-on-read tables whose update cost scales with the update size, regardless of key spread.

An update appends only the changed keys, as a small Parquet folder under ``_changes``. On read,
each key's latest change supersedes its earlier rows. Compaction, a separate step, merges the
changes into the base partitions, after which any tool can read the folder as plain Parquet.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge import schemas
from folioforge.operators.skew import lookup, split_by_bloom_filter
from folioforge.sources import files
from folioforge.sources.partitioned import PartitionedTable

# Above this many change folders, they are merged into one.
MAX_CHANGE_FOLDERS = 16
# Compact once the changes exceed this fraction of the table, which bounds write amplification.
MAX_CHANGE_SHARE = 0.25
# Larger tables are pre-filtered with a Bloom filter before the shuffle join with an update's keys.
SIEVE_ABOVE_BYTES = 16 << 20


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer partitioned table in which all rows of a key are replaced together.

    Keys are non-null and determine the partition. A change is committed once the table's marker
    lists its folder, so an interrupted update leaves either the old state or the new one.
    """

    base: PartitionedTable
    keys: tuple[str, ...]

    @classmethod
    def with_changes_at(cls, spark: SparkSession, path: str) -> KeyedTable | None:
        """Open a table using the layout in its change marker, or return None if it has none."""
        if not (marker := files.read_marker(spark, f"{path}/_changes/marker")):
            return None
        metadata = json.loads(marker)
        return cls(
            PartitionedTable(spark, path, *metadata["layout"]), tuple(metadata["keys"])
        )

    def read(self) -> DataFrame:
        """Read all rows with the committed changes applied."""
        return self._overlay_partitions(self.base.read(), self._changes())

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``df``, scanning only files that can hold them."""
        keys_df = df.select(*self.keys).distinct()
        base_df = self.base.read_near(df)
        if self.base.size() > SIEVE_ABOVE_BYTES:
            base_df, _ = split_by_bloom_filter(base_df, df, self.keys)
        if (changes := self._changes()) is not None:
            changes = self._join(changes, keys_df)
        return self._overlay(self._join(base_df, keys_df), changes)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition so that each key's rows are aggregated and written by the same task."""
        return self.base.arrange(df, self.keys, df.count())

    def has_changes(self) -> bool:
        """Return whether there are uncompacted changes, which a plain Parquet reader would miss."""
        return bool(self._sizes())

    def merge(
        self,
        df: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        existing_df: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert one row per key, using ``reduce_fn`` to combine existing and incoming rows.

        A caller that has already materialized ``df`` and its ``matching`` rows can pass the latter
        as ``existing_df`` to avoid rereading the table. Returns the merged rows for these keys.
        """
        if self._fill_if_new(df):
            return df
        incoming_df = df
        if existing_df is None:
            incoming_df = self.base.stage(self._in_order(df), "incoming")
            existing_df = self.base.stage(self.matching(incoming_df), "stored")
        merged_df = reduce_fn(existing_df.unionByName(incoming_df))
        self._append(
            self._in_order(merged_df)
            .subtract(existing_df)
            .withColumn("is_gone", F.lit(False))
        )
        return merged_df

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace the rows for the keys in ``keys_df`` with ``df``, deleting keys that it lacks."""
        if self._fill_if_new(df):
            return
        comparison_df = self._in_order(df).withColumn("is_gone", F.lit(False))
        comparison_df = comparison_df.union(
            self.matching(keys_df).withColumn("is_gone", F.lit(True))
        )
        comparison_df = self.base.stage(comparison_df, "compared")
        changed_keys_df = (
            comparison_df.groupBy(*schemas.columns(self.base.schema))
            .agg(F.expr("sum(if(is_gone, -1, 1)) AS gain"))
            .filter("gain <> 0")
            .select(*self.keys)
            .distinct()
        )
        self.put(
            changed_keys_df,
            self._join(comparison_df.filter("NOT is_gone"), changed_keys_df),
        )

    def put(self, changed_keys_df: DataFrame, df: DataFrame) -> None:
        """Replace the rows for keys known to have changed, without reading the existing rows."""
        if self._fill_if_new(df):
            return
        tombstones_df = (
            changed_keys_df.select(*self.keys)
            .distinct()
            .withColumn("is_gone", F.lit(True))
        )
        new_df = self._in_order(df).withColumn("is_gone", F.lit(False))
        self._append(new_df.unionByName(tombstones_df, allowMissingColumns=True))

    def compact(self) -> None:
        """Rewrite the partitions that have changes, then clear the change log."""
        self.base.recover()
        if (changes := self._changes()) is not None:
            affected_partitions = self.base.partitions_of(changes)
            self.base.update(
                affected_partitions,
                lambda base_df: self._overlay_partitions(base_df, changes),
            )
            self._mark({})

    def _fill_if_new(self, df: DataFrame) -> bool:
        self.base.recover()
        if is_new := self.base.is_new():
            self.base.append(df)
        return is_new

    def _append(self, changes: DataFrame) -> None:
        if not (new_folder_sizes := self._write(changes)):
            return
        self._mark(sizes := self._sizes() | new_folder_sizes)
        if sum(sizes.values()) > MAX_CHANGE_SHARE * self.base.size():
            self.compact()
        elif len(sizes) > MAX_CHANGE_FOLDERS:
            self._mark(self._write(self._changes()))

    def _write(self, changes: DataFrame) -> dict[str, int]:
        """Write changes to an unused folder and return ``{name: size}``, or ``{}`` if empty."""
        committed_folders = self._sizes()
        spark = self.base.spark
        name = next(name for name in map(str, count()) if name not in committed_folders)
        changes.hint("rebalance").write.mode("overwrite").parquet(
            folder := self._folder(name)
        )
        is_empty = spark.read.schema(changes.schema).parquet(folder).isEmpty()
        return {} if is_empty else {name: files.size(spark, folder)}

    def _changes(self) -> DataFrame | None:
        """Return the rows of each key's latest change; ``is_gone`` marks tombstones."""
        if not (folder_names := list(self._sizes())):
            return None
        schema = f"{self.base.schema}, is_gone boolean, folder string"
        root = f"{self.base.path}/_changes"
        reader = self.base.spark.read.schema(schema).option("basePath", root)
        df = reader.parquet(*map(self._folder, folder_names))
        if len(folder_names) > 1:
            df = df.withColumn(
                "folder", F.array_position(F.lit(folder_names), F.col("folder"))
            )
            latest_df = df.groupBy(*self.keys).agg(F.max("folder").alias("folder"))
            df = lookup(df, latest_df, latest_df.columns, "left_semi")
        return df.drop("folder")

    def _overlay(self, base_df: DataFrame, changes: DataFrame | None) -> DataFrame:
        if changes is None:
            return self._in_order(base_df)
        changed_keys_df = (
            changes.select(*self.keys).distinct().withColumn("is_hidden", F.lit(True))
        )
        unchanged_df = self._join(base_df, changed_keys_df, "left").filter(
            "is_hidden IS NULL"
        )
        return self._in_order(unchanged_df).union(
            self._in_order(changes.filter("NOT is_gone"))
        )

    def _overlay_partitions(
        self, base_df: DataFrame, changes: DataFrame | None
    ) -> DataFrame:
        if changes is None or self.base.size() <= SIEVE_ABOVE_BYTES:
            return self._overlay(base_df, changes)
        candidates_df, unchanged_df = split_by_bloom_filter(base_df, changes, self.keys)
        return self._overlay(candidates_df, changes).union(self._in_order(unchanged_df))

    def _join(self, df: DataFrame, keys: DataFrame, how: str = "inner") -> DataFrame:
        """Sort-merge join ``df`` to distinct keys, so the keys never pass through the driver.

        Keys compress so well that Spark, estimating from file size, would broadcast millions.
        It would also repeat a semi or anti join for each of the scans unioned in ``df``.
        """
        return lookup(df, keys.hint("merge"), self.keys, how)

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.select(*schemas.columns(self.base.schema))

    def _sizes(self) -> dict[str, int]:
        """Return the size in bytes of each committed change folder, oldest first."""
        marker = files.read_marker(self.base.spark, f"{self.base.path}/_changes/marker")
        return json.loads(marker)["folders"] if marker else {}

    def _mark(self, sizes: dict[str, int]) -> None:
        base = self.base
        layout = [base.schema, base.partition, base.derived_as, base.sorted_by]
        marker = json.dumps({"layout": layout, "keys": self.keys, "folders": sizes})
        files.write_marker(base.spark, f"{base.path}/_changes/marker", marker)

    def _folder(self, name: str) -> str:
        return f"{self.base.path}/_changes/folder={name}"
