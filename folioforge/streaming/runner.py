"""Read a directory as a file stream and process its micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from folioforge.sources import files
from folioforge.sources.lease import exclusive


@dataclass(frozen=True)
class Feed:
    """A streaming source of Parquet files at ``path``, with its trigger and rate limit settings.

    With an ``interval`` such as "1 minute" the job keeps polling. Without one it stops after
    processing the available files, and the next run picks up any files added since.
    """

    path: str
    interval: str | None = None
    max_files_per_batch: int = 10_000


def start(
    spark: SparkSession,
    source: Feed,
    schema: str,
    output_dir: str,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``process_batch`` at least once per micro-batch, passing its increasing batch ID.

    Each batch holds the lease on ``output_dir``, so merges and compactions there run between
    batches, never during one. ``job_name`` identifies the checkpoint within that directory.
    """

    def process_batch_with_lease(batch_df: DataFrame, batch_id: int) -> None:
        with exclusive(spark, output_dir):
            process_batch(batch_df, batch_id)

    path = source.path
    if files.is_file(spark, path):
        # A file stream requires a directory or a glob, so express a single file as a glob.
        directory, separator, filename = path.rpartition("/")
        path = f"{directory}{separator}{{{filename}}}"
    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", source.max_files_per_batch)
        # By default Spark skips files that are a week older than the newest it has seen.
        .option("maxFileAge", "36500d")
        .parquet(path)
        .writeStream.foreachBatch(process_batch_with_lease)
        .option("checkpointLocation", f"{output_dir}/_streams/{job_name}")
        .trigger(**trigger)
        .start()
    )
