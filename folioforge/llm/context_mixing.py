"""Scores texts by online logistic context mixing, as in the PAQ compressors (Mahoney 2005).

Each text is normalized: it is split into words, A to Z are lowercased, each word is followed by a
space, and an end-of-text byte is appended. Each bit is then predicted in three stages:

1. Three predictors look up its log odds given a context: the last 2 bytes, the last 4, and the
   current word prefix. Each context has its own counts, aggregated over the whole training corpus.
2. A mixer computes a weighted sum of the three. A gate selects the weights by the bit's position in
   the byte and by whether the byte starts a word.
3. An adaptive map calibrates the result based on past accuracy at that confidence level.

The mixer and the map are reset for each text and updated by gradient descent every 64 bytes. Scores
therefore do not depend on partitioning, and many texts can be scored in one vectorized pass.

The counts grow with the corpus. Small models are broadcast. Larger ones stay in a sharded table,
and each block of documents fetches the odds for its own keys. Both paths give the same scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.llm import batches
from folioforge.llm.context_counts import (
    LOG_ODDS_UNIT,
    OddsTable,
    ShardedOdds,
    build_lookup_request,
)
from folioforge.llm.text import sanitize_text
from folioforge.operators.skew import spread
from folioforge.sources.scratch import materialize, release

CONTEXT_ORDERS = (2, 4)
N_PREDICTORS = len(CONTEXT_ORDERS) + 1
# Maximum length of the word-prefix context.
HISTORY_BYTES = 6
STEP_BYTES = 64
MIXER_RATE = 0.004
MAP_RATE = 0.0005

_SPACE_BYTE = ord(" ")
_ONE_PER_BYTE = np.uint64(0x0101010101010101)
_INITIAL_WEIGHTS = (0.3, 0.35, 0.35)
# Lower bound on the predicted probability of any bit.
_MIN_PROBABILITY = 2.0**-14
_KEYS_PER_BATCH = 1 << 21
_LANES = 64
_SPAN_BYTES = 1 << 17
_SORTED_BYTES = 32 << 20
# Key layout: the predictor index in the top byte, then the context bytes, then the predicted byte.
_PREDICTOR_SHIFT = 56
_SCORES_SCHEMA = "score double, bits_per_byte double"


def fit(
    training_df: DataFrame,
    slot_bits: int | None = None,
    *,
    shard_bits: int | None = None,
    max_broadcast_keys: int = 1 << 22,
) -> OddsTable | ShardedOdds:
    """Fit the predictors' log odds on the full ``text`` of every row. Empty input gives even odds.

    Counts are exact: contexts are never merged or pruned. A model with up to ``max_broadcast_keys``
    keys (24 to 32 bytes each) is collected to the driver; for a larger one, only its size is.
    ``shard_bits`` must be large enough for a shard to fit in a task's memory. The default gives at
    least four shards per shuffle partition.
    """
    n_partitions = int(
        training_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sharded_model = ShardedOdds.count(
        training_df.select(sanitize_text("text").alias("text")),
        lambda record_batches: _iter_key_batches(
            batch["text"] for batch in record_batches
        ),
        shard_bits or max(n_partitions.bit_length() + 2, 8),
    )
    if sharded_model.n_keys > max_broadcast_keys:
        return sharded_model
    local_model = sharded_model.collected(slot_bits)
    release(sharded_model.table)
    return local_model


def score(
    docs: DataFrame, model: OddsTable | ShardedOdds, block_bytes: int = 2 << 20
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the log10 probability of the whole text) and ``bits_per_byte``.

    A null or empty text is scored as a single end-of-text byte. Duplicate rows and null ids are
    preserved, empty input gives empty output, and other columns are ignored. Scoring with an
    in-memory model requires no shuffle.
    """
    if isinstance(model, ShardedOdds):
        return _score_in_blocks(docs, model, block_bytes)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scores = batches.map_texts(
        "text",
        lambda x: _score_texts(broadcast_model.value, x),
        _SCORES_SCHEMA,
        _SORTED_BYTES,
    )
    return docs.select("doc_id", scores.alias("scores")).select("doc_id", "scores.*")


def _score_in_blocks(
    docs: DataFrame, model: ShardedOdds, block_bytes: int
) -> DataFrame:
    """Score blocks of documents against a sharded model.

    Lookup keys are deduplicated per block, so frequent contexts do not become hot keys.
    """
    texts_df = docs.select("doc_id", sanitize_text("text").alias("text"))
    shard_bits = model.shard_bits
    id_type = texts_df.schema["doc_id"].dataType.simpleString()

    def pack_blocks(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            slices = batches.chunk_slices(
                pc.binary_length(batch["text"]).to_numpy(), block_bytes
            )
            offsets = [0, *(block_slice.stop for block_slice in slices)]
            list_arrays = [
                pa.ListArray.from_arrays(offsets, column) for column in batch.columns
            ]
            yield pa.record_batch(list_arrays, ["ids", "texts"])

    def build_requests(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for block_id, texts in zip(batch["block"].to_pylist(), batch["texts"]):
                yield build_lookup_request(
                    block_id, _iter_key_batches([texts.values]), shard_bits
                )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        scores = _score_texts(
            OddsTable.of(responses["triples"].to_pylist()), block["texts"][0].values
        )
        return pa.table(
            [block["ids"][0].values, *scores.flatten()], ["doc_id", *scores.type.names]
        )

    packed_df = texts_df.mapInArrow(
        pack_blocks, f"ids array<{id_type}>, texts array<string>"
    )
    # Materialize the blocks so that their ids stay stable across task retries.
    blocks_df = materialize(
        packed_df.withColumn("block", F.monotonically_increasing_id())
    )
    requests_df = blocks_df.drop("ids").mapInArrow(
        build_requests, "shard bigint, packed binary, block bigint"
    )
    block_groups, response_groups = (
        spread(x, "block").groupBy("block")
        for x in (blocks_df, model.answer(requests_df))
    )
    return block_groups.cogroup(response_groups).applyInArrow(
        score_block, f"doc_id {id_type}, {_SCORES_SCHEMA}"
    )


def _score_texts(model: OddsTable, texts: pa.Array) -> pa.Array:
    n_bits = np.zeros(len(texts))
    n_bytes = np.ones(len(texts))
    for rows, lanes, lengths in _batch_by_length(texts):
        n_bits[rows], n_bytes[rows] = (
            _compute_code_lengths(model, lanes, lengths),
            lengths,
        )
    columns = [-n_bits * np.log10(2), n_bits / n_bytes]
    return pa.StructArray.from_arrays(columns, ["score", "bits_per_byte"])


def _compute_code_lengths(
    model: OddsTable, lanes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the code length in bits of each text, given one text per lane (column of ``lanes``).

    The working arrays have one column per lane and bit position. Log odds are in favour of the
    observed bit and are halved, so the cheaper ``tanh`` can replace the logistic function. They are
    zero past the end of a text, so padding affects neither the weights nor the code length.
    """
    n_columns = 8 * len(lengths)
    in_word_weights = np.repeat(
        np.float32(_INITIAL_WEIGHTS)[:, None] / (2 * LOG_ODDS_UNIT), n_columns, axis=1
    )
    word_start_weights = in_word_weights.copy()
    learning_rate = MIXER_RATE / (2 * LOG_ODDS_UNIT) ** 2
    gains = np.ones(n_columns, np.float32)
    map_offsets = np.float32(np.arange(n_columns) & ~7)
    bits_saved = np.zeros(n_columns)

    for span, valid_mask in _iter_spans(lanes, lengths):
        packed_odds = np.empty((N_PREDICTORS, *valid_mask.shape), np.uint64)
        for predictor, keys in enumerate(_iter_context_keys(span)):
            packed_odds[predictor] = model.look_up(keys.ravel()).reshape(
                valid_mask.shape
            )
        packed_odds[:, ~valid_mask] = 0
        log_odds = packed_odds.view(np.int8).reshape(N_PREDICTORS, -1, n_columns)
        gates = ((span[HISTORY_BYTES - 1 : -1] <= _SPACE_BYTE) * _ONE_PER_BYTE).view(
            np.int8
        )

        for start in range(0, len(valid_mask), STEP_BYTES):
            inputs = log_odds[:, start : start + STEP_BYTES].astype(np.float32)
            gate = gates[start : start + STEP_BYTES].astype(np.float32)
            logits = np.einsum(
                "ktn,kn->tn", inputs, word_start_weights - in_word_weights
            )
            logits *= gate
            logits += np.einsum("ktn,kn->tn", inputs, in_word_weights)
            confidence_bins = (np.abs(logits).clip(0, 7) + map_offsets).astype(np.intp)
            margins = np.tanh(logits * gains.take(confidence_bins))
            margins *= 1 - 2 * _MIN_PROBABILITY
            bits_saved += np.log2(
                (1 + margins).reshape(8, -1, n_columns).prod(axis=0)
            ).sum(axis=0)

            errors = np.subtract(1, margins, out=margins)
            gate *= errors
            logits *= errors
            word_start_gradient = np.einsum("ktn,tn->kn", inputs, gate)
            word_start_weights += learning_rate * word_start_gradient
            in_word_weights += learning_rate * (
                np.einsum("ktn,tn->kn", inputs, errors) - word_start_gradient
            )
            gains += MAP_RATE * np.bincount(
                confidence_bins.ravel(), logits.ravel(), n_columns
            )
    return 8 * lengths - bits_saved.reshape(-1, 8).sum(axis=1)


def _batch_by_length(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of similar-length texts as (row indices, byte matrix, normalized lengths).

    The matrix has one column per text. Each text is left-padded with ``HISTORY_BYTES`` end-of-text
    bytes and right-padded with the same byte to a multiple of ``STEP_BYTES``.
    """
    sizes = pc.binary_length(texts).to_numpy()
    order = np.argsort(sizes, kind="stable")
    sorted_sizes, start = sizes[order], 0
    while start < len(order):
        bucket_end = np.searchsorted(
            sorted_sizes, 1.5 * sorted_sizes[start] + STEP_BYTES
        )
        rows = order[start : min(start + _LANES, bucket_end)]
        start += len(rows)
        raw_texts = texts.take(rows).cast(pa.binary()).to_pylist()
        normalized_texts = [
            b" ".join([*text.lower().split(), b"\n"]) for text in raw_texts
        ]
        lengths = np.array([len(text) for text in normalized_texts])
        padded_length = -(-lengths.max() // STEP_BYTES) * STEP_BYTES
        padded = b"".join(
            b"\n" * HISTORY_BYTES + text.ljust(padded_length, b"\n")
            for text in normalized_texts
        )
        yield rows, np.frombuffer(padded, np.uint8).reshape(len(rows), -1).T, lengths


def _iter_spans(
    lanes: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield slices of ``lanes``, each with its preceding context and a mask that excludes padding."""
    span_length = _SPAN_BYTES // len(lengths) // STEP_BYTES * STEP_BYTES
    for start in range(0, len(lanes) - HISTORY_BYTES, span_length):
        span = np.ascontiguousarray(lanes[start : start + HISTORY_BYTES + span_length])
        yield span, np.arange(start, start + len(span) - HISTORY_BYTES)[
            :, None
        ] < lengths


def _iter_context_keys(span: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one array per predictor, holding the lookup key for each byte and its context."""
    window = np.zeros(span[HISTORY_BYTES:].shape, np.uint64)
    for offset in range(HISTORY_BYTES + 1):
        window <<= 8
        window |= span[offset : offset + len(window)]
    is_word_byte = (span > _SPACE_BYTE).view(np.uint8)
    prefix_lengths = np.zeros(window.shape, np.uint8)
    for offset in range(HISTORY_BYTES):
        prefix_lengths += 1
        prefix_lengths *= is_word_byte[offset : offset + len(window)]
    masks = np.uint64([(256 << 8 * order) - 1 for order in range(HISTORY_BYTES + 1)])
    for predictor, order in enumerate([*CONTEXT_ORDERS, prefix_lengths]):
        yield window & masks.take(order) | predictor << _PREDICTOR_SHIFT


def _iter_key_batches(chunks: Iterable[pa.Array]) -> Iterator[np.ndarray]:
    """Yield the context keys for every byte of every text, in batches of about ``_KEYS_PER_BATCH``."""
    pending = []
    for texts in chunks:
        for _, lanes, lengths in _batch_by_length(texts):
            for span, valid_mask in _iter_spans(lanes, lengths):
                pending += [keys[valid_mask] for keys in _iter_context_keys(span)]
                if sum(map(len, pending)) >= _KEYS_PER_BATCH:
                    yield np.concatenate(pending)
                    pending = []
    if pending:
        yield np.concatenate(pending)
