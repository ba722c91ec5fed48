"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and each run of non-letter characters is collapsed into a single space, so
digits and markup do not affect the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.llm import batches
from folioforge.llm.text import sanitize_text
from folioforge.sources.scratch import materialize

UNDETERMINED = "und"
LONGEST_NGRAM = 3

_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 18
# A task flushes its counts once it holds this many, regardless of how many languages it sees.
_MAX_COUNT_CELLS = 1 << 23


@dataclass(frozen=True)
class SparseRow:
    """Sparse log-likelihoods for one language: ``values`` at ``buckets``, ``unseen`` elsewhere."""

    buckets: np.ndarray
    values: np.ndarray
    unseen: float

    def dense(self, bucket_bits: int) -> np.ndarray:
        """Return a dense array with the log-likelihood of every bucket."""
        row = np.full(1 << bucket_bits, self.unseen, np.float32)
        row[self.buckets] = self.values
        return row


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with one row of ``log_likelihoods`` per language, indexed by n-gram bucket.

    ``typical`` is each language's mean log-likelihood per n-gram on its own training text.
    """

    languages: tuple[str, ...]
    bucket_bits: int
    log_priors: np.ndarray
    log_likelihoods: tuple[SparseRow, ...]
    typical: np.ndarray


def fit(
    labelled: DataFrame,
    bucket_bits: int = 16,
    smoothing: float = 0.1,
    max_cells: int = 1 << 26,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` of all rows with a non-null ``lang``, including duplicates.

    Every language uses the full bucket space, but only non-empty buckets are stored, at eight bytes
    each. The model is broadcast, so storing more than ``max_cells`` buckets raises ``ValueError``
    rather than reducing the hash resolution.
    """
    labelled = labelled.filter(F.col("lang").isNotNull())
    docs_per_language = dict(sorted(labelled.groupBy("lang").count().collect()))
    languages = tuple(docs_per_language)
    n_buckets = 1 << bucket_bits

    def count_ngrams(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_label: dict[int, np.ndarray] = {}

        def flush_counts() -> Iterator[pa.RecordBatch]:
            while counts_by_label:
                label, counts = counts_by_label.popitem()
                nonzero = np.flatnonzero(counts)
                yield pa.record_batch(
                    {"cell": label * n_buckets + nonzero, "n": counts[nonzero]}
                )

        for batch in record_batches:
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for label in np.unique(labels).tolist():
                texts = batch["text"].filter(labels == label)
                for chunk in batches.chunk_slices(
                    pc.binary_length(texts).to_numpy(), _CHUNK_BYTES
                ):
                    buckets = _hash_ngrams(texts[chunk], bucket_bits)[0].ravel()
                    counts_by_label[label] = counts_by_label.get(
                        label, 0
                    ) + np.bincount(buckets, minlength=n_buckets)
                if len(counts_by_label) * n_buckets >= _MAX_COUNT_CELLS:
                    yield from flush_counts()
        yield from flush_counts()

    totals = (
        labelled.select("lang", sanitize_text("text").alias("text"))
        .mapInArrow(count_ngrams, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    if len(languages) * n_buckets > max_cells:
        totals = materialize(totals)
        if totals.count() > max_cells:
            raise ValueError(
                f"{len(languages)} languages fill over max_cells={max_cells} buckets."
            )
    cells, counts = (
        column.to_numpy() for column in totals.toArrow().sort_by("cell").columns
    )
    rows, mean_log_likelihoods = [], []
    for start, end in pairwise(
        np.searchsorted(cells, np.arange(len(languages) + 1) * n_buckets)
    ):
        lang_counts, buckets = counts[start:end], (cells[start:end] % n_buckets).astype(
            np.uint32
        )
        smoothed_total = lang_counts.sum() + smoothing * n_buckets
        values = np.log((lang_counts + smoothing) / smoothed_total).astype(np.float32)
        rows.append(SparseRow(buckets, values, np.log(smoothing / smoothed_total)))
        mean_log_likelihoods.append(lang_counts @ values / max(lang_counts.sum(), 1))
    doc_counts = np.array(list(docs_per_language.values()), float)
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        languages, bucket_bits, log_priors, tuple(rows), np.array(mean_log_likelihoods)
    )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior ``score`` per row, using the full text.

    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the
    model has no languages. Ties go to the language that sorts first. Duplicate rows are preserved,
    empty input gives empty output, and other columns are ignored regardless of their names.
    """
    prediction = _build_prediction_column(docs.sparkSession, model)
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows whose predicted language scores above ``min_score``.

    The score only compares the trained languages and approaches 1 for any long text, so
    out-of-distribution texts are rejected as well: the mean log-likelihood per n-gram must be
    closer to the language's training mean than to that of a uniform distribution over n-grams.

    If the model has no languages, only texts without letters are rejected.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(
        _build_prediction_column(docs.sparkSession, model, only_familiar=True)["score"]
        > min_score
    )


def _build_prediction_column(
    spark: SparkSession, model: LanguageModel, only_familiar: bool = False
) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    broadcast_weights = spark.sparkContext.broadcast(model.log_likelihoods)
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    bucket_bits = model.bucket_bits
    thresholds = (model.typical - bucket_bits * np.log(2)) / 2

    def classify(texts: pa.Array) -> pa.Array:
        buckets, offsets = _hash_ngrams(texts, bucket_bits)
        has_letters = np.diff(offsets) > 0
        log_likelihoods = np.zeros((len(texts), len(log_priors)))
        for lang_index, row in enumerate(broadcast_weights.value):
            log_likelihoods[has_letters, lang_index] = np.add.reduceat(
                row.dense(bucket_bits).take(buckets).sum(axis=0),
                offsets[:-1][has_letters],
                dtype=float,
            )
        # Each character ends one n-gram of every length, so scale down to avoid overcounting it.
        log_joint = log_priors + log_likelihoods / LONGEST_NGRAM
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        best = log_joint.argmax(axis=1)
        if only_familiar:
            n_ngrams = LONGEST_NGRAM * np.diff(offsets)
            posterior *= (
                log_likelihoods[np.arange(len(texts)), best]
                >= thresholds[best] * n_ngrams
            )
        best = np.where(has_letters, best, len(log_priors))
        return pa.StructArray.from_arrays(
            [labels.take(best), pa.array(posterior * has_letters)],
            ["lang_pred", "score"],
        )

    return batches.map_texts(
        "text", classify, "lang_pred string, score double", _CHUNK_BYTES
    )


def _hash_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-gram features: one row of buckets per n-gram length, and per-text offsets.

    N-grams end on a letter or on the space after a word, and start no earlier than the space
    before that word.
    """
    code_points, offsets = batches.to_code_points(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype="<u4")
    symbols = np.where(
        np.strings.isalpha(alphabet.view("<U1")), alphabet, _SPACE_CODE_POINT
    ).take(code_points)
    is_letter = symbols != _SPACE_CODE_POINT
    follows_letter = np.roll(is_letter, 1)
    ngram_ends = np.flatnonzero(is_letter | follows_letter)

    hashes = symbols * _HASH_MULTIPLIER
    buckets = np.empty((LONGEST_NGRAM, len(ngram_ends)), np.intp)
    for length in range(LONGEST_NGRAM):
        buckets[length] = hashes.take(ngram_ends) >> (32 - bucket_bits)
        prefix_hashes = np.roll(hashes, 1) * follows_letter + np.uint32(
            (length + 1) << 21
        )
        hashes = (prefix_hashes ^ prefix_hashes >> 15 ^ symbols) * _HASH_MULTIPLIER
    return buckets, np.searchsorted(ngram_ends, offsets)
