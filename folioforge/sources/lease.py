"""A single-writer lease on a folder, implemented using only the file system.

A writer claims the next *epoch* by renaming its own temporary folder to that number, so only one
concurrent writer can succeed. It renews the lease while it works and releases it at the end. A
crashed writer's lease expires and is revoked by the next holder. This also fences a writer that
had only stalled: it sees the revocation before its next commit and aborts.

This requires atomic folder renames, as on HDFS and POSIX, and clock skew well below the lease's
lifetime. On an object store, two simultaneous claims can both succeed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Event, Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from folioforge.sources import files

# In seconds: the lease's lifetime after its last renewal, and the timeout for acquiring it.
LIFETIME_SETTING = "spark.folioforge.lease.lifetime"
WAIT_SETTING = "spark.folioforge.lease.wait"
_DEFAULT_LIFETIME = "60"
_DEFAULT_WAIT = "120"
_POLL_SECONDS = 0.5


class LeaseError(RuntimeError):
    """Raised when another run holds the folder's lease or has taken it over."""


@dataclass(frozen=True)
class Lease:
    """A lease held by ``owner`` for one ``epoch``, stored under ``root``."""

    spark: SparkSession
    root: str
    epoch: int
    owner: str

    @property
    def claim(self) -> str:
        """The path of the folder that records this lease."""
        return f"{self.root}/{self.epoch}"

    @property
    def revocation(self) -> str:
        """The revocation marker's path. If it exists, this writer and its tasks must not commit."""
        return f"{self.root}/revoked-{self.owner}"

    def check(self) -> None:
        """Raise ``LeaseError`` if the lease has been revoked. Call this before each commit."""
        if files.exists(self.spark, self.revocation):
            raise LeaseError(
                f"This run stalled, and another has taken over {self.root}."
            )


@contextmanager
def exclusive(spark: SparkSession, folder: str) -> Iterator[Lease]:
    """Acquire and hold a folder's lease, waiting if necessary; raise ``LeaseError`` on timeout."""
    lifetime = float(spark.conf.get(LIFETIME_SETTING, _DEFAULT_LIFETIME))
    deadline = time.monotonic() + float(spark.conf.get(WAIT_SETTING, _DEFAULT_WAIT))
    while not (lease := _try_acquire(spark, f"{folder}/_lease", lifetime)):
        if time.monotonic() >= deadline:
            raise LeaseError(f"Another run is writing to {folder}.")
        time.sleep(_POLL_SECONDS)
    stop_event = Event()

    def keep_alive() -> None:
        while not stop_event.wait(lifetime / 4):
            _renew(lease, lease.claim, lifetime)

    renewal_thread = Thread(target=keep_alive, daemon=True)
    renewal_thread.start()
    try:
        yield lease
        lease.check()
    finally:
        stop_event.set()
        renewal_thread.join()
        files.remove_temporary_folder(spark, lease.claim)


def _try_acquire(spark: SparkSession, root: str, lifetime: float) -> Lease | None:
    expirations = _read_lease_expirations(spark, root)
    if any(expiry > time.time() for expiry in expirations.values()):
        return None
    epoch = max((existing_lease.epoch for existing_lease in expirations), default=0) + 1
    lease = Lease(spark, root, epoch, uuid.uuid4().hex)
    with files.temporary_folder(spark, root, "offer") as temp_dir:
        _renew(lease, temp_dir, lifetime)
        files.rename_folder(spark, temp_dir, lease.claim)
    expirations = _read_lease_expirations(spark, root)
    if not expirations.pop(lease, None):
        return None
    files.mark_temporary(spark, lease.claim)
    # Epochs are reused after release, so an active lease may have appeared under another epoch.
    if any(expiry > time.time() for expiry in expirations.values()):
        files.remove_temporary_folder(spark, lease.claim)
        return None
    for expired_lease in expirations:
        files.write_marker(spark, expired_lease.revocation, lease.owner)
    return lease


def _renew(lease: Lease, folder: str, lifetime: float) -> None:
    files.write_marker(
        lease.spark, f"{folder}/holder", f"{lease.owner} {time.time() + lifetime}"
    )


def _read_lease_expirations(spark: SparkSession, root: str) -> dict[Lease, float]:
    """Return the expiration time of every lease under ``root``."""
    expirations = {}
    for epoch in files.list_matching_names(spark, f"{root}/[0-9]*"):
        try:
            holder = files.read_marker(spark, f"{root}/{epoch}/holder")
        except Py4JJavaError:
            # The read raced with the owner renewing or releasing the lease, so retry once.
            time.sleep(_POLL_SECONDS)
            holder = files.read_marker(spark, f"{root}/{epoch}/holder")
        owner, _, expiry = holder.partition(" ")
        expirations[Lease(spark, root, int(epoch), owner)] = float(expiry or 0)
    return expirations
