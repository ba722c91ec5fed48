"""Finds benchmark items inside documents by size-partitioned MinHash containment search.

The MinHash collision probability equals the Jaccard similarity, which is near zero between a short
item and a long document that contains it. As in LSH Ensemble (Zhu et al. 2016), the items are
therefore partitioned by size. For each partition, a document is split into blocks no larger than
the partition's items. If the document contains a fraction ``t`` of an item's shingles, at any
positions, then for each hash function some block has the item's MinHash value with probability at
least ``t / 2``, regardless of document length. Candidates are verified against the exact shingles.

Items with common boilerplate share MinHash values, so a document with that boilerplate would
collide with all of them. These hot keys are handled by prefix filtering: a match can miss only a
few of an item's shingles, so it must contain one of the rarest few. A collision on a hot key
therefore yields as candidates only the items with a rare shingle that appears in the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.llm import batches
from folioforge.llm.text import ascii_lower, sanitize_text, words
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.operators.skew import lookup
from folioforge.sources.scratch import materialize

# Approximate size of each benchmark index shard sent to the tasks. Each shard costs one corpus scan.
SHARD_BYTES = 64 << 20
MAX_BLOCK_SIZE = 64
SHINGLE_WORDS = 5
# A MinHash value shared by more than this many items is a hot key.
HOT_KEY_ITEMS = 16

_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            ("item_key", pa.string()),
            ("n_shared", pa.int64()),
            ("n_shingles", pa.int64()),
        ]
    )
)
_SIGNATURE_SCHEMA = (
    "width bigint, n_shingles bigint, minima binary, hashes array<bigint>"
)
_WHITE_SPACE = list(b" \t\n\v\f\r")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 1 << 19


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = 0.8,
    miss_rate: float = 1e-7,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the (document, benchmark item) pairs with shingle containment of at least ``threshold``.

    ``benchmark`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``,
    ``n_shared``, ``n_shingles`` and their ratio ``containment``. There are no false positives, and
    a true match is missed with probability below ``miss_rate``. Documents are never shuffled.

    Word comparison ignores ASCII case. An item shorter than a shingle is treated as a single
    shingle and matches wherever its words appear consecutively. Null, empty and whitespace-only
    texts match nothing, results are deduplicated, and the output is empty if either input is.
    Other columns are ignored, regardless of their names.
    """
    items = _add_item_key(benchmark)
    matches_df = _find_matches(
        docs, items, shingle_words, threshold, miss_rate, shard_bytes
    )
    return (
        lookup(matches_df, items.select("item_key", "item_id").distinct(), ["item_key"])
        .select("doc_id", "item_id", "n_shared", "n_shingles")
        .distinct()
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    originals: DataFrame | None = None,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = 0.8,
    miss_rate: float = 1e-7,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not reported by ``find_contamination``.

    Trimming a text can push a leak below the threshold while leaving part of it in place. If
    ``originals`` is given, a document is also dropped if it retains any shingle of an item found
    in its original. Both DataFrames are searched with the same index.
    """

    def tag_source(df: DataFrame, is_original: bool) -> DataFrame:
        return df.selectExpr(
            f"struct(doc_id, {is_original} AS is_original) AS doc_id", "text"
        )

    tagged_df = tag_source(docs, False)
    items = _add_item_key(benchmark)
    if originals is not None:
        tagged_df = tagged_df.union(tag_source(originals, True))
    matches_df = _find_matches(
        tagged_df, items, shingle_words, threshold, miss_rate, shard_bytes
    )
    matches_df = matches_df.select("doc_id.*", "item_key")
    leaked_ids = matches_df.where("NOT is_original").select("doc_id")
    if originals is not None:
        original_only_df = matches_df.where("is_original").join(
            leaked_ids, "doc_id", "left_anti"
        )
        leaked_ids = leaked_ids.union(
            _find_residual_leaks(
                docs, materialize(original_only_df), items, shingle_words
            )
        )
    return docs.join(materialize(leaked_ids.distinct()), "doc_id", "left_anti").select(
        docs["*"]
    )


def _add_item_key(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select("item_id", sanitize_text("text").alias("text"))
    return items.withColumn("item_key", F.sha2("text", 256))


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int,
    threshold: float,
    miss_rate: float,
    shard_bytes: int,
) -> DataFrame:
    """Return ``doc_id``, ``item_key``, ``n_shared`` and ``n_shingles`` for each match in each row."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    n_hashes = math.ceil(math.log(miss_rate) / math.log(1 - threshold / 2))
    hasher = MinHasher(shingle_words, n_hashes)
    unique_items = items.select("item_key", "text").distinct()
    signatures = batches.map_texts("text", hasher.sign, _SIGNATURE_SCHEMA, _CHUNK_BYTES)
    unique_items = materialize(unique_items.withColumn("signature", signatures))
    item_bytes_expr = (
        f"octet_length(text) + 16L * size(signature.hashes) + {32 * n_hashes}"
    )
    index_bytes = unique_items.selectExpr(f"sum({item_bytes_expr})").first()[0] or 1
    n_shards = math.ceil(index_bytes / shard_bytes)

    def search_shard(shard: int) -> DataFrame:
        shard_df = unique_items.where(
            F.pmod(F.xxhash64("item_key"), F.lit(n_shards)) == shard
        )
        signatures_df = shard_df.select("item_key", "text", "signature.*").where(
            "width > 0"
        )
        index = ContainmentIndex(signatures_df.toArrow(), hasher, threshold)
        return_type = (
            "array<struct<item_key string, n_shared bigint, n_shingles bigint>>"
        )
        matches = batches.map_texts("text", index.search, return_type, _CHUNK_BYTES)
        return materialize(docs.select("doc_id", F.inline(matches)))

    return reduce(DataFrame.union, map(search_shard, range(n_shards)))


def _find_residual_leaks(
    docs: DataFrame, leaks: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ids of documents that retain a shingle of an item paired with them in ``leaks``."""
    unique_items = items.select(
        "item_key", ascii_lower("text").alias("text")
    ).distinct()
    starts_expr = f"sequence(1, greatest(size(words) - {shingle_words} + 1, 1))"
    shingle_expr = f"concat_ws(' ', '', slice(words, start, {shingle_words}), '')"
    shingles_df = with_columns_evaluated_once(
        unique_items, {"words": words("text")}
    ).selectExpr(
        "item_key", f"transform({starts_expr}, start -> {shingle_expr}) AS shingles"
    )
    candidates_df = lookup(docs.select("doc_id", "text"), leaks, ["doc_id"])
    candidates_df = with_columns_evaluated_once(
        candidates_df, {"text": ascii_lower(sanitize_text("text"))}
    )
    padded_text = F.concat_ws(" ", F.lit(""), words("text"), F.lit(""))
    joined_df = lookup(
        with_columns_evaluated_once(candidates_df, {"text": padded_text}),
        shingles_df,
        ["item_key"],
    )
    return joined_df.where(
        "exists(shingles, shingle -> contains(text, shingle))"
    ).select("doc_id")


def _shingle_width(item: str, shingle_words: int) -> int:
    """Return the number of words per shingle for an item, capped at its word count."""
    return min(shingle_words, len(item.encode().split()))


def _build_shingles(text: str, width: int) -> set[tuple[bytes, ...]]:
    tokens = text.encode().lower().split()
    return set(zip(*(tokens[offset:] for offset in range(width))))


class MinHasher:
    """The MinHash functions applied to both benchmark items and documents."""

    def __init__(self, width: int, n_hashes: int) -> None:
        self.width = width
        rng = np.random.default_rng(0)
        self.multipliers = rng.integers(
            1 << 64, size=n_hashes, dtype=np.uint64
        ) | np.uint64(1)
        byte_values = rng.integers(1 << 64, size=256, dtype=np.uint64)
        self.byte_values = byte_values[list(bytes(range(256)).lower())]
        self.byte_values[_WHITE_SPACE] = 0

    def sign(self, items: pa.Array) -> pa.Array:
        """Compute the MinHash signature of each item.

        Each struct has the shingle ``width``, ``n_shingles``, the packed MinHash values ``minima``
        and the distinct shingle ``hashes``. An item with no words has a width of zero.
        """
        widths = np.array(
            [_shingle_width(text, self.width) for text in items.to_pylist()], np.int64
        )
        n_shingles = np.array(
            [*map(len, map(_build_shingles, items.to_pylist(), widths))], np.int64
        )
        minhashes = np.zeros((len(items), len(self.multipliers)), np.uint64)
        unique_hashes = [np.empty(0, np.int64)] * len(items)
        for width in np.unique(widths[widths > 0]):
            item_indices = np.flatnonzero(widths == width)
            hashes, offsets = self.shingle_hashes(items.take(item_indices), width)
            for column, multiplier in enumerate(self.multipliers):
                minhashes[item_indices, column] = np.minimum.reduceat(
                    hashes * multiplier, offsets[:-1]
                )
            for item, item_hashes in zip(
                item_indices, np.split(hashes.view(np.int64), offsets[1:-1])
            ):
                unique_hashes[item] = np.unique(item_hashes)
        packed_minhashes = pa.array([row.tobytes() for row in minhashes], pa.binary())
        fields = [
            widths,
            n_shingles,
            packed_minhashes,
            pa.array(unique_hashes, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(
            fields, ["width", "n_shingles", "minima", "hashes"]
        )

    def shingle_hashes(
        self, texts: pa.Array, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes of all texts as a ragged array of (hashes, offsets).

        Words that are anagrams have the same hash, which only adds candidates to verify.
        """
        data, offsets = batches.to_bytes(texts)
        byte_hashes = self.byte_values.take(data)
        after_boundary = np.append(True, byte_hashes == 0)
        in_word = ~after_boundary[1:]
        after_boundary[offsets] = True
        word_starts = np.flatnonzero(in_word & after_boundary[:-1])
        word_offsets = np.searchsorted(word_starts, offsets)

        word_hashes = np.add.reduceat(byte_hashes, word_starts)
        hashes = np.zeros_like(word_hashes)
        for shift in range(width):
            hashes = (hashes + np.roll(word_hashes, -shift)) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        counts = np.maximum(np.diff(word_offsets) - width + 1, 0)
        return hashes[
            batches.concat_ranges(word_offsets[:-1], counts)
        ], batches.lengths_to_offsets(counts)


class _Postings:
    """An inverted index from hash values to the items that contain them."""

    def __init__(self, values: np.ndarray, items: np.ndarray) -> None:
        unique_values, self.sizes = np.unique(values, return_counts=True)
        self.values = pd.Index(unique_values)
        self.items = items[np.argsort(values)]
        self.starts = batches.lengths_to_offsets(self.sizes)

    def hits(
        self, rows: np.ndarray, probes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``probes`` and return the distinct (row, posting list index) pairs that match.

        ``rows`` gives the row that each column of ``probes`` belongs to.
        """
        list_indices = self.values.get_indexer(probes.ravel())
        matched = np.flatnonzero(list_indices >= 0)
        return _distinct_pairs(rows[matched % len(rows)], list_indices[matched])

    def walk(
        self, rows: np.ndarray, list_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (row, posting list index) pairs into (row, item) pairs."""
        sizes = self.sizes[list_indices]
        return (
            np.repeat(rows, sizes),
            self.items[batches.concat_ranges(self.starts[list_indices], sizes)],
        )


class ContainmentIndex:
    """A MinHash index of benchmark items, partitioned by item size.

    Built from a table of ``item_key``, ``text`` and the signature fields.
    """

    def __init__(self, items: pa.Table, hasher: MinHasher, threshold: float) -> None:
        self.keys, self.texts = (
            items[name].combine_chunks() for name in ("item_key", "text")
        )
        self.hasher, self.threshold = hasher, threshold
        widths, n_shingles = (
            items[name].to_numpy() for name in ("width", "n_shingles")
        )
        hash_lists = items["hashes"].combine_chunks()
        self.hashes = hash_lists.flatten().to_numpy().view(np.uint64)
        self.n_hashes = hash_lists.value_lengths().to_numpy()
        self.starts = batches.lengths_to_offsets(self.n_hashes)[:-1]
        self.may_lack = (n_shingles * (1 - threshold) + 1e-6).astype(np.int64)

        minhashes = np.frombuffer(b"".join(items["minima"].to_pylist()), np.uint64)
        minhashes = minhashes.reshape(len(items), len(hasher.multipliers))
        block_sizes = np.minimum(
            1 << np.log2(n_shingles).astype(np.int64), MAX_BLOCK_SIZE
        )
        rare_hashes, rare_items = self._rarest()
        self.partitions: dict[int, dict[int, _Postings]] = {}
        self.rare: dict[int, _Postings] = {}
        for width in np.unique(widths).tolist():
            width_mask = widths[rare_items] == width
            self.rare[width] = _Postings(
                rare_hashes[width_mask], rare_items[width_mask]
            )
            self.partitions[width] = {}
            for block_size in np.unique(block_sizes[widths == width]).tolist():
                partition_items = np.flatnonzero(
                    (widths == width) & (block_sizes == block_size)
                )
                item_indices = np.repeat(partition_items, minhashes.shape[1])
                self.partitions[width][block_size] = _Postings(
                    minhashes[partition_items].ravel(), item_indices
                )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of verified item matches for each text."""
        matches = [[] for _ in range(len(texts))]
        for width in self.partitions:
            hashes, offsets = self.hasher.shingle_hashes(texts, width)
            pairs = map(np.concatenate, zip(*self._collisions(width, hashes, offsets)))
            rows, items = _distinct_pairs(*pairs)
            rows, row_starts = np.unique(rows, return_index=True)
            for row, candidates in zip(rows.tolist(), np.split(items, row_starts[1:])):
                filtered_items = self._lacking_few(
                    candidates, hashes[offsets[row] : offsets[row + 1]]
                )
                doc_shingles = (
                    _build_shingles(texts[row].as_py(), width)
                    if len(filtered_items)
                    else set()
                )
                for item in filtered_items.tolist():
                    item_shingles = _build_shingles(self.texts[item].as_py(), width)
                    if (n_shared := len(item_shingles & doc_shingles)) / len(
                        item_shingles
                    ) >= self.threshold:
                        matches[row].append(
                            (self.keys[item].as_py(), n_shared, len(item_shingles))
                        )
        return pa.array(matches, _MATCHES_TYPE)

    def _rarest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's rarest hashes and their item indices, for prefix filtering.

        The prefix length is one more than the number of shingles a match is allowed to miss.
        """
        item_indices = np.repeat(np.arange(len(self.n_hashes)), self.n_hashes)
        _, inverse, counts = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        rarity_order = np.lexsort([counts[inverse], item_indices])
        prefixes = rarity_order[
            batches.concat_ranges(
                self.starts, np.minimum(self.may_lack + 1, self.n_hashes)
            )
        ]
        return self.hashes[prefixes], item_indices[prefixes]

    def _collisions(
        self, width: int, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (row, item) pairs where a block of the row shares a MinHash with the item.

        Hot keys are not expanded; rows that hit one are looked up in the rare-shingle index instead.
        """
        lengths, hot_key_rows = np.diff(offsets), []
        for block_size, postings in self.partitions[width].items():
            n_blocks = -(-lengths // block_size)
            rows = np.repeat(np.arange(len(lengths)), n_blocks)
            starts = offsets[rows] + block_size * batches.concat_ranges(
                np.zeros_like(n_blocks), n_blocks
            )
            blocks = hashes[
                np.minimum(
                    starts + np.arange(block_size)[:, None], offsets[rows + 1] - 1
                )
            ]
            minhashes = np.array(
                [(blocks * m).min(axis=0) for m in self.hasher.multipliers]
            )
            rows, list_indices = postings.hits(rows, minhashes)
            is_hot_key = postings.sizes[list_indices] > HOT_KEY_ITEMS
            hot_key_rows.append(rows[is_hot_key])
            yield postings.walk(rows[~is_hot_key], list_indices[~is_hot_key])
        rows = np.unique(np.concatenate(hot_key_rows))
        rare_postings = self.rare[width]
        probes = hashes[batches.concat_ranges(offsets[rows], lengths[rows])]
        yield rare_postings.walk(
            *rare_postings.hits(np.repeat(rows, lengths[rows]), probes)
        )

    def _lacking_few(self, items: np.ndarray, doc_hashes: np.ndarray) -> np.ndarray:
        """Keep the items with no more hashes missing from ``doc_hashes`` than the threshold allows."""
        item_hashes = self.hashes[
            batches.concat_ranges(self.starts[items], self.n_hashes[items])
        ]
        doc_hashes = np.sort(doc_hashes)
        is_missing = (
            doc_hashes.take(np.searchsorted(doc_hashes, item_hashes), mode="clip")
            != item_hashes
        )
        n_missing = batches.sums(
            is_missing, batches.lengths_to_offsets(self.n_hashes[items])
        )
        return items[n_missing <= self.may_lack[items]]


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 1 << 32)
