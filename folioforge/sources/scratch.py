"""Intermediate results, materialized in shared storage so that they survive executor loss."""

from __future__ import annotations

import os
from contextlib import AbstractContextManager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from folioforge.session import configured
from folioforge.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Fallback for that setting in local mode, where a session may already be running.
LOCAL_SCRATCH_ENV_VAR = "FOLIOFORGE_LOCAL_SCRATCH"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return files.make_temporary_folder(spark, _get_scratch_root(spark), purpose)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, computing it once and truncating lineage.

    Unlike an RDD checkpoint, a Parquet table supports column pruning and gives the optimizer
    accurate size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "rows")
    df.write.mode("append").parquet(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _materialized_paths[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames, which must not be read again."""
    for df in dfs:
        files.remove_temporary_folder(df.sparkSession, _materialized_paths.pop(df))


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's DataFrame and release the previous one."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each write's shuffle files when it ends instead of waiting for garbage collection."""
    return configured(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and spark.sparkContext.master.partition("[")[0] == "local":
        root = os.environ.get(LOCAL_SCRATCH_ENV_VAR)
    if not root:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return root.rstrip("/")
