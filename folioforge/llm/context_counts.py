"""Exact next-byte counts per context, stored in a table that scales with the corpus.

A *key* packs a context with the byte that follows it, stored in the lowest byte. The table is
sharded by context hash, so all counts needed for a context's odds are in the same shard. Rows hold
packed arrays, which keeps per-key work in NumPy and reduces the number of shuffled rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from folioforge.llm import batches
from folioforge.operators.skew import spread
from folioforge.sources.scratch import materialize

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Greater than every real key, so binary search always returns a valid index.
_SENTINEL_KEY = 0xFF << 56
# Maximum keys per row, and the approximate number of distinct keys a task buffers before flushing.
_KEYS_PER_ROW, _KEYS_PER_TALLY = 1 << 16, 1 << 22
# Multipliers that derive one key's log odds from another's, indexed by their XOR: 1 for the common
# bit prefix, -1 for the first differing bit, and 0 for later bits or when the contexts differ.
_SIGNS = np.int8(
    [([1] * 8 + [-1] + [0] * 8)[xor.bit_length() :][:8] for xor in range(257)]
)
_PRIOR_COUNT = 0.4
# Log odds are quantized to int8 in steps of 1/12.
LOG_ODDS_UNIT = 12


@dataclass(frozen=True)
class OddsTable:
    """In-memory table of sorted ``keys`` and the eight per-bit ``log_odds`` of each last byte.

    ``slots`` is a hash index that maps each hash to the position of its most frequent key. Other
    keys fall back to binary search, so the number of slots only affects performance.
    """

    keys: np.ndarray
    log_odds: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, packed: Iterable[bytes], slot_bits: int | None = None) -> OddsTable:
        """Build a table from packed (key, log odds, count) triples.

        The hash index defaults to between two and four slots per key.
        """
        parts = [
            *(np.frombuffer(part, np.uint64) for part in packed),
            np.uint64([_SENTINEL_KEY, 0, 0]),
        ]
        keys, log_odds, counts = np.concatenate(parts).reshape(-1, 3).T
        order = np.argsort(keys)
        keys = keys[order]
        log_odds = log_odds[order]
        count_order = np.argsort(counts[order])
        slot_bits = slot_bits or len(keys).bit_length() + 1
        slots = np.zeros(1 << slot_bits, np.min_scalar_type(len(keys)))
        slots[_hash_keys(keys[count_order], slot_bits)] = count_order
        return cls(keys, log_odds, slots)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's log odds packed into 64 bits, with zero where there is no training data."""
        indices = self.slots.take(
            _hash_keys(keys, len(self.slots).bit_length() - 1)
        ).astype(np.intp)
        result = self.log_odds.take(indices)
        miss_indices = np.flatnonzero(self.keys.take(indices) != keys)
        miss_indices = miss_indices[np.argsort(keys[miss_indices])]
        missed_keys = keys[miss_indices]
        nearest = np.searchsorted(self.keys, missed_keys)
        nearest -= (self.keys[nearest - 1] ^ missed_keys) < (
            self.keys[nearest] ^ missed_keys
        )
        signs = _SIGNS[np.minimum(self.keys[nearest] ^ missed_keys, 256)].ravel()
        result[miss_indices] = (self.log_odds[nearest].view(np.int8) * signs).view(
            np.uint64
        )
        return result


@dataclass(frozen=True)
class ShardedOdds:
    """A materialized ``table`` of ``shard`` and packed ``triples``, holding ``n_keys`` keys."""

    table: DataFrame
    shard_bits: int
    n_keys: int

    @classmethod
    def count(
        cls,
        rows: DataFrame,
        extract_keys: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
        shard_bits: int,
    ) -> ShardedOdds:
        """Count the keys in all rows. A task holds at most a bounded count buffer or one shard."""

        def compute_partial_counts(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parts = (
                np.unique(part, return_counts=True)
                for part in extract_keys(record_batches)
            )
            for first_part in parts:
                keys, counts = _aggregate_counts(
                    chain([first_part], parts), _KEYS_PER_TALLY
                )
                pairs = np.column_stack([keys, counts.view(np.uint64)])
                yield pa.record_batch(_pack_by_shard(pairs, shard_bits))

        def reduce_shards(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, shard_rows in groupby(_iter_rows(record_batches), itemgetter(0)):
                parts = (np.frombuffer(packed, np.uint64) for _, packed in shard_rows)
                keys, counts = _aggregate_counts(
                    (part[::2], part[1::2].view(np.int64)) for part in parts
                )
                triples = np.column_stack(
                    [keys, _compute_log_odds(keys, counts), counts.view(np.uint64)]
                )
                for part in np.split(
                    triples, range(_KEYS_PER_ROW, len(keys), _KEYS_PER_ROW)
                ):
                    row = {
                        "shard": [shard],
                        "n_keys": [len(part)],
                        "triples": [part.tobytes()],
                    }
                    yield pa.record_batch(row)

        table = materialize(
            rows.mapInArrow(compute_partial_counts, "shard bigint, packed binary")
            .repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(reduce_shards, "shard bigint, n_keys bigint, triples binary")
        )
        return cls(
            table, shard_bits, table.selectExpr("coalesce(sum(n_keys), 0)").first()[0]
        )

    def collected(self, slot_bits: int | None = None) -> OddsTable:
        """Collect the table to the driver. Check ``n_keys`` first to ensure it fits in memory."""
        return OddsTable.of(
            (row[0] for row in self.table.select("triples").collect()), slot_bits
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Look up ``build_lookup_request`` rows, returning each ``block`` with packed ``triples``.

        Each task loads one shard at a time and streams that shard's requests against it.
        """

        def look_up_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            odds = OddsTable.of([])
            for (_, is_request), shard_rows in groupby(
                _iter_rows(record_batches), itemgetter(0, 1)
            ):
                if not is_request:
                    odds = OddsTable.of(map(itemgetter(3), shard_rows))
                    continue
                # An empty shard reuses the previous table. This is safe: shards share no contexts.
                for *_, block, packed in shard_rows:
                    keys = np.frombuffer(packed, np.uint64)
                    triples = np.column_stack(
                        [keys, odds.look_up(keys), np.zeros_like(keys)]
                    )
                    yield pa.record_batch(
                        {"block": [block], "triples": [triples.tobytes()]}
                    )

        table_rows = self.table.selectExpr(
            "shard", "false AS is_request", "0L AS block", "triples"
        )
        combined = table_rows.union(
            requests.selectExpr("shard", "true", "block", "packed")
        )
        sorted_rows = spread(combined, "shard").sortWithinPartitions(
            "shard", "is_request"
        )
        return sorted_rows.mapInArrow(look_up_partition, "block bigint, triples binary")


def build_lookup_request(
    block: int, keys: Iterable[np.ndarray], shard_bits: int
) -> pa.RecordBatch:
    """Deduplicate a block's keys and pack them into rows of ``shard``, ``packed`` and ``block``."""
    distinct_keys, _ = _aggregate_counts(
        np.unique(part, return_counts=True) for part in keys
    )
    columns = _pack_by_shard(distinct_keys[:, None], shard_bits)
    return pa.record_batch(columns | {"block": np.full(len(columns["shard"]), block)})


def _hash_keys(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys * _HASH_MULTIPLIER >> 64 - bits).view(np.int64)


def _iter_rows(record_batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in record_batches for row in zip(*batch.to_pydict().values()))


def _pack_by_shard(rows: np.ndarray, shard_bits: int) -> dict[str, pa.Array]:
    """Group rows, keyed by their first column, into one ``packed`` value per ``shard``."""
    shard_ids = _hash_keys(rows[:, 0] >> 8, shard_bits).astype(
        np.min_scalar_type(1 << shard_bits)
    )
    sizes = np.bincount(shard_ids)
    shards = np.flatnonzero(sizes)
    offsets = batches.lengths_to_offsets(sizes[shards] * rows.shape[1] * rows.itemsize)
    packed = batches.from_bytes(
        rows[np.argsort(shard_ids, kind="stable")].ravel(), offsets
    )
    return {"shard": pa.array(shards), "packed": packed.cast(pa.binary())}


def _aggregate_counts(
    parts: Iterable[tuple[np.ndarray, np.ndarray]], flush_threshold: float = np.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial (keys, counts) pairs into sorted distinct keys and their total counts.

    Stops consuming ``parts`` once a merge yields at least ``flush_threshold`` distinct keys.
    """

    def merge_pending() -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*pending))
        order = np.argsort(keys, kind="stable")
        starts = _run_starts(keys := keys[order])
        return keys[starts], np.add.reduceat(counts[order], starts)

    pending, n_unmerged = [(np.empty(0, np.uint64), np.empty(0, np.int64))], 0
    for part in parts:
        pending.append(part)
        n_unmerged += len(part[0])
        if n_unmerged > len(pending[0][0]):
            pending, n_unmerged = [merge_pending()], 0
            if len(pending[0][0]) >= flush_threshold:
                break
    return merge_pending()


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _compute_log_odds(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the packed log odds of each bit given its prefix. ``keys`` must be sorted."""

    def sum_by_prefix(ignored_bits: int) -> np.ndarray:
        starts = _run_starts(keys >> ignored_bits)
        return np.repeat(
            np.add.reduceat(counts, starts), np.diff(starts, append=len(keys))
        )

    result = np.empty((len(keys), 8), np.int8)
    prefix_counts = sum_by_prefix(8)
    for bit in range(8):
        bit_counts = sum_by_prefix(7 - bit)
        log_odds = np.log(bit_counts + _PRIOR_COUNT) - np.log(
            prefix_counts - bit_counts + _PRIOR_COUNT
        )
        result[:, bit], prefix_counts = (
            np.rint(LOG_ODDS_UNIT * log_odds).clip(-127, 127),
            bit_counts,
        )
    return result.ravel().view(np.uint64)
