"""Partitioned Parquet tables that jobs update a few partitions at a time."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from folioforge import schemas
from folioforge.operators.skew import compute_partition_count
from folioforge.sources import files, key_ranges

_log = logging.getLogger(__name__)

# Final token of the state marker that lists the partitions a staged update has yet to replace.
_PENDING = "pending"
# A lookup scans each partition separately, unless partitions are small or very numerous.
_BYTES_PER_SCAN = 96 << 10
# Compact when the file count exceeds this many per partition plus one per _BYTES_PER_FILE.
MAX_FILES_PER_PARTITION = 16
_BYTES_PER_FILE = 8 << 20


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table stored as a plain Parquet folder that any tool can read.

    ``partition`` names the partition column, which is either in ``schema`` or computed by the SQL
    expression ``derived_as``. It is always a date or a hash bucket, so its cardinality is low
    enough to list, and its values are passed as the strings used in folder names. Files are sorted
    by the column ``sorted_by``, if set, so that a scan filtering on it can skip most of the data.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str
    derived_as: str | None = None
    sorted_by: str | None = None

    def stored_partitions(self) -> set[str]:
        """Return the partition values that exist in storage."""
        folders = files.list_matching_names(self.spark, self._folder("*"))
        return {folder.partition("=")[2] for folder in folders}

    def is_new(self) -> bool:
        """Return True if no rows have ever been written."""
        return not files.glob_exists(self.spark, self._folder("*"))

    def size(self) -> int:
        """Return the total size of all partitions in bytes."""
        return files.size(self.spark, self._folder("*"))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        values_df = df.selectExpr(
            f"{self.derived_as or self.partition} AS value"
        ).distinct()
        return {row[0] for row in values_df.selectExpr("string(value)").collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only ``partitions`` without listing the rest. Empty for a new table."""
        pattern = (
            self.path
            if partitions is None
            else self._folder(f"{{{','.join(partitions)}}}")
        )
        if not files.glob_exists(self.spark, pattern):
            # limit(0) lets the optimizer eliminate every join with this empty DataFrame.
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(pattern)
        )
        return df.select(*schemas.columns(self.schema))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read a superset of the stored rows that match ``df`` on partition and sort key.

        Only matching partitions are listed, and in each only the pages near its keys are read.
        Filter the result with an inner join, as Spark would repeat a semi join for each scan.
        """
        if self.is_new() or not (
            matching_partitions := self.partitions_of(df) & self.stored_partitions()
        ):
            return self.read([])
        partitions = sorted(matching_partitions)
        n_bytes = files.size(self.spark, self._folder(f"{{{','.join(partitions)}}}"))
        if not (
            n_sections := min(
                len(partitions), n_bytes // _BYTES_PER_SCAN, key_ranges.MAX_SCANS
            )
        ):
            return self.read(partitions)
        partition_literals = ", ".join(f"'{name}'" for name in partitions)
        index_expr = f"array_position(array({partition_literals}), string({self.derived_as or self.partition})) - 1"
        keys_df = df.selectExpr(f"{index_expr} AS place", self.sorted_by).filter(
            "place >= 0"
        )
        keys_df = keys_df.withColumn("section", F.col("place") % n_sections)
        scans = [
            self.read(
                partitions if section is None else partitions[section::n_sections]
            ).filter(predicate)
            for section, predicate in key_ranges.plan_scans(
                keys_df, self.sorted_by, n_sections, n_bytes
            )
        ]
        # Union pairwise so that each scan is analyzed O(log n) times rather than O(n).
        while len(scans) > 1:
            scans = [
                reduce(DataFrame.union, scans[i : i + 2])
                for i in range(0, len(scans), 2)
            ]
        return scans[0] if scans else self.read([])

    def arrange(self, df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
        """Add the derived partition column and range-partition by it and ``keys``.

        Grouping by that column and the keys then needs no shuffle. Neither does a write, provided
        the DataFrame still has the partition column.
        """
        with_partition_df = df.withColumn(self.partition, F.expr(self.derived_as))
        return with_partition_df.repartitionByRange(
            compute_partition_count(self.spark, n_rows), self.partition, *keys
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        writer = self._writer(df).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing files."""
        # With Hadoop's default attempt ID, this would also commit files left by a killed write.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df).options(**attempt_options).mode("append").parquet(self.path)

    def replace_partitions(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite the partitions present in ``df``, and truncate the rest of ``partitions``.

        ``df`` must not read from this table, so that the write can be retried.
        """
        if self.is_new():
            self.append(df)
            return
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)
        for name in set(partitions) - self.partitions_of(df):
            if files.exists(self.spark, self._folder(name)):
                empty_df = self.read([]).drop(self.partition)
                empty_df.write.mode("overwrite").parquet(self._folder(name))

    def update(
        self,
        partitions: Collection[str],
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform_fn``, which must be idempotent.

        Overwriting partitions is not atomic, and there is no other copy of their rows. The new
        rows are therefore staged first, so that ``recover`` can replay the write after a failure.
        """
        self.recover()
        if self.is_new():
            self.append(transform_fn(self.read([])))
        elif partitions:
            self._begin_update(transform_fn(self.read(partitions)), partitions)
            self._finish_update()

    def repartition(
        self, derived_as: str, record: Callable[[], None]
    ) -> PartitionedTable:
        """Repartition all rows by a new expression, and return the table with its new layout.

        ``record`` must persist the new layout. It runs after the rows are staged and before any
        move, so after a failure ``recover`` restores the table under whichever layout is persisted.
        """
        self.recover()
        self._begin_update(self.read(), self.stored_partitions())
        record()
        table = replace(self, derived_as=derived_as)
        table._finish_update()
        return table

    def merge(
        self, df: DataFrame, combine_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by ``df`` as ``combine_fn(existing_df, df)``.

        If the table is new, ``df`` is appended unchanged.
        """
        self.recover()
        if self.is_new():
            self.append(df)
        else:
            incoming_df = self.stage(df, "incoming")
            self.update(
                self.partitions_of(incoming_df),
                lambda existing_df: combine_fn(existing_df, incoming_df),
            )

    def consolidate(self) -> None:
        """Compact the small files left by appends, once there are too many for the table's size.

        The threshold grows with the table, so the amortized cost per append stays constant.
        """
        self.recover()
        partitions = self.stored_partitions()
        max_files = (
            MAX_FILES_PER_PARTITION * len(partitions) + self.size() // _BYTES_PER_FILE
        )
        if files.count_files(self.spark, self._folder("*/part-*")) > max_files:
            self.update(partitions, lambda df: df)

    def recover(self) -> None:
        """Complete an update that was staged but may not have been fully applied."""
        state = files.read_marker(self.spark, self._staged("state")).split()
        if state[-1:] == [_PENDING]:
            _log.info("Replacing %d partitions of %s", len(state) - 1, self.path)
            staged_df = self.spark.read.schema(self.schema).parquet(
                self._staged("update")
            )
            self.replace_partitions(staged_df, state[:-1])
            files.write_marker(self.spark, self._staged("state"), "")

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a staging folder that table readers ignore, and read it back.

        This computes it only once and gives Spark accurate size statistics. Each name's folder is
        reused, so a long-running stream leaves nothing to clean up.
        """
        df.write.mode("overwrite").parquet(self._staged(name))
        return self.spark.read.schema(df.schema).parquet(self._staged(name))

    def _begin_update(self, df: DataFrame, partitions: Collection[str]) -> None:
        self.stage(df, "update")
        files.write_marker(
            self.spark, self._staged("state"), " ".join([*partitions, _PENDING])
        )

    def _finish_update(self) -> None:
        self.recover()
        self.stage(self.read([]), "update")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.derived_as and self.partition in df.columns:
            df = df.select(*schemas.columns(self.schema), self.partition)
        else:
            df = df.select(*schemas.columns(self.schema))
            if self.derived_as:
                df = df.withColumn(self.partition, F.expr(self.derived_as))
            # Rebalancing gives a small partition one file and splits a large one over many tasks.
            df = df.hint("rebalance", self.partition)
        if not self.sorted_by:
            return df.write.partitionBy(self.partition)
        df = df.sortWithinPartitions(self.partition, self.sorted_by)
        return df.write.partitionBy(self.partition).options(
            **key_ranges.SMALL_PAGE_OPTIONS
        )

    def _folder(self, name: str) -> str:
        return f"{self.path}/{self.partition}={name}"

    def _staged(self, name: str) -> str:
        return f"{self.path}/_staged/{name}"
