"""Run job stages sequentially with resume support, or concurrently."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import dropwhile
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from folioforge.sources import files

_log = logging.getLogger(__name__)


def default_run_id(
    spark: SparkSession, input_paths: Sequence[str], *settings: object
) -> str:
    """Return a deterministic run ID derived from the input fingerprint and the settings."""
    parts = [files.fingerprint(spark, input_paths), *map(str, settings)]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


def get_completed_run_id(spark: SparkSession, progress_dir: str, stage: str) -> str:
    """Return the ID of the run that last completed a stage, or "" if the latest run has not."""
    return files.read_marker(spark, f"{progress_dir}/{stage}")


def run_stages(
    spark: SparkSession,
    progress_dir: str,
    run_id: str,
    stages: Mapping[str, Callable[[], object]],
    *,
    repeat_finished: bool = False,
) -> None:
    """Run the stages in order, skipping those completed by an earlier attempt of this run.

    A stage is marked complete only after it returns, so partial output is always rewritten before
    it is read. A different ``run_id`` restarts from the first stage. With ``repeat_finished``, a
    fully completed run also restarts.
    """
    remaining = list(
        dropwhile(
            lambda s: get_completed_run_id(spark, progress_dir, s) == run_id, stages
        )
    )
    if repeat_finished and not remaining:
        remaining = list(stages)
    for stage in stages:
        if stage in remaining:
            files.write_marker(spark, f"{progress_dir}/{stage}", "")
        else:
            _log.info("Skipping stage %s, which this run has already finished", stage)
    for stage in remaining:
        _log.info("Running stage %s", stage)
        stages[stage]()
        files.write_marker(spark, f"{progress_dir}/{stage}", run_id)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to make use of otherwise idle cores.

    Results are returned in input order. Exceptions propagate only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
