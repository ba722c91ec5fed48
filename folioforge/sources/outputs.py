"""Storage layouts for the Parquet tables that the jobs maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folioforge import schemas
from folioforge.sources import files
from folioforge.sources.keyed import KeyedTable
from folioforge.sources.partitioned import PartitionedTable

# Minimum bucket count for a new hash-partitioned table. Large buckets are written by many tasks.
BUCKETS_SETTING = "spark.folioforge.hashBuckets"
DEFAULT_BUCKETS = 16
# Target bucket size for larger tables. The bucket count is capped to keep listing fast.
BYTES_PER_BUCKET = 256 << 20
MAX_BUCKETS = 4096


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_monthly_table(
    spark: SparkSession, path: str, schema: str, day: str, sorted_by: str | None = None
) -> PartitionedTable:
    """Open a table partitioned by the calendar month of the date column ``day``."""
    return PartitionedTable(
        spark, path, schema, "month", f"trunc({day}, 'month')", sorted_by
    )


def open_hashed_table(
    spark: SparkSession, path: str, schema: str, key: str, sized_like: str | None = None
) -> PartitionedTable:
    """Open a table that is hash-partitioned and sorted by the column ``key``.

    A new table's bucket count is based on the size of its input, at ``sized_like``. The count is
    encoded in folder names such as ``bucket_of_16=3``, so an existing table keeps its original one.
    """
    if bucket_folders := files.list_matching_names(spark, f"{path}/bucket_of_*=*"):
        n_buckets = int(bucket_folders[0].removeprefix("bucket_of_").partition("=")[0])
    else:
        n_buckets = _compute_bucket_count(
            spark, files.size(spark, sized_like) if sized_like else 0
        )
    return PartitionedTable(
        spark,
        path,
        schema,
        f"bucket_of_{n_buckets}",
        _build_bucket_expr(key, n_buckets),
        key,
    )


def open_keyed_table(
    spark: SparkSession, path: str, schema: str, key: str, sized_like: str | None = None
) -> KeyedTable:
    """Open a hash-partitioned table that supports upserts on ``key``."""
    return KeyedTable(open_hashed_table(spark, path, schema, key, sized_like), (key,))


def open_append_log(
    spark: SparkSession, path: str, schema: str, key: str
) -> PartitionedTable:
    """Open an append-only, hash-partitioned table and prepare it for the next lookups and appends.

    Its size is not known in advance, so it is repartitioned once it needs twice as many buckets.
    In total, these rewrites cost at most twice its size. Small files are also compacted.
    """
    marker_path = f"{path}/_buckets"
    if not (n_buckets := int(files.read_marker(spark, marker_path) or 0)):
        n_buckets = _compute_bucket_count(spark, 0)
        files.write_marker(spark, marker_path, str(n_buckets))
    log_table = PartitionedTable(
        spark, path, schema, "bucket", _build_bucket_expr(key, n_buckets), key
    )
    log_table.recover()
    target_buckets = _compute_bucket_count(spark, log_table.size())
    if target_buckets < 2 * n_buckets:
        log_table.consolidate()
        return log_table
    return log_table.repartition(
        _build_bucket_expr(key, target_buckets),
        record=lambda: files.write_marker(spark, marker_path, str(target_buckets)),
    )


def open_ticker_date_table(
    spark: SparkSession, path: str, schema: str, day: str
) -> KeyedTable:
    """Open a table with one row per ticker and ``day``, partitioned by month, sorted by ticker."""
    return KeyedTable(
        open_monthly_table(spark, path, schema, day, "ticker"), ("ticker", day)
    )


def prices_daily(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of cleaned daily closing prices."""
    return open_ticker_date_table(spark, path, schemas.PRICES_DAILY, "trade_date")


def monthly_closes(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of each ticker's last close per month, with its fetch timestamp."""
    schema = f"{schemas.MONTHLY_CLOSES}, fetched_at timestamp"
    return open_ticker_date_table(spark, path, schema, "period")


def open_snapshot_history(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the history of position snapshots, partitioned by date and sorted by portfolio."""
    schema = schemas.SNAPSHOT_HISTORY
    return PartitionedTable(
        spark, path, schema, "snapshot_date", sorted_by="portfolio_id"
    )


def open_latest_snapshot_dates(spark: SparkSession, history_path: str) -> KeyedTable:
    """Open the table of each portfolio's latest snapshot date in a snapshot history."""
    schema = "portfolio_id bigint, snapshot_date date"
    return open_keyed_table(
        spark, f"{history_path}/_latest_dates", schema, "portfolio_id"
    )


def holdings_history(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the table of every snapshot's valued positions, partitioned by date."""
    return PartitionedTable(spark, path, schemas.HOLDINGS, "as_of")


def rejected_snapshots(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the table of reasons that snapshots failed valuation, partitioned by date."""
    return PartitionedTable(spark, path, schemas.VALUATION_VIOLATIONS, "as_of")


def _compute_bucket_count(spark: SparkSession, n_bytes: int) -> int:
    min_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    return max(min_buckets, min(n_bytes // BYTES_PER_BUCKET, MAX_BUCKETS))


def _build_bucket_expr(key: str, n_buckets: int) -> str:
    return f"pmod(xxhash64({key}), {n_buckets})"
