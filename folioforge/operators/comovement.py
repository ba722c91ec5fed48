"""Correlation search and PCA on the unit vectors of tickers' monthly returns."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioforge.functions.arrow import from_matrix, to_matrix
from folioforge.functions.numbers import array_sum_sql
from folioforge.operators.columns import with_columns_evaluated_once
from folioforge.operators.copies import (
    add_side_suffix,
    expand_pairs,
    with_canonical_ids,
)
from folioforge.operators.skew import lookup, tiled_join
from folioforge.sources.scratch import materialize

# Probability that two unrelated stocks fall on the same side of a random hyperplane. They share the
# market factor, so this is above one half.
_BACKGROUND_AGREEMENT = 0.6
_WORD_BITS = 63
_SKETCH_WORDS = 4


def find_correlated_pairs(
    vectors: DataFrame, threshold: float, miss_rate: float = 0.005
) -> DataFrame:
    """Find ticker pairs correlated at or above ``threshold``, with their exact ``correlation``.

    Random-hyperplane LSH (Charikar 2002) hashes the tickers into buckets that get finer as the
    number of tickers grows. The number of bands is chosen so that a pair exactly at the threshold
    is missed with probability ``miss_rate``; more correlated pairs are missed far less often.
    Tickers with identical signatures are deduplicated before bucketing.
    """
    vectors = materialize(vectors.selectExpr("ticker AS id", "vector"))
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    n_bits = min(
        math.ceil(math.log(vectors.count() + 2, 1 / _BACKGROUND_AGREEMENT)), _WORD_BITS
    )
    n_bands = math.ceil(math.log(miss_rate) / math.log1p(-(bit_match_prob**n_bits)))
    signatures = vectors.select(
        "id",
        _hyperplane_signature(n_bands, n_bits, seed=1).alias("bands"),
        _hyperplane_signature(_SKETCH_WORDS, _WORD_BITS, seed=2).alias("sketch"),
    ).selectExpr("*", "xxhash64(bands, sketch) AS digest")
    tickers = with_canonical_ids(materialize(signatures), ["digest"])

    pairs = expand_pairs(
        _collisions(tickers.filter("id = leader"), bit_match_prob), tickers
    )
    for side in "ab":
        pairs = lookup(pairs, vectors.toDF(f"id_{side}", side), [f"id_{side}"])
    dot_product = array_sum_sql("zip_with(a, b, (x, y) -> x * y)")
    return (
        with_columns_evaluated_once(pairs, {"correlation": f"least({dot_product}, 1)"})
        .filter(f"correlation >= {threshold}d")
        .selectExpr("id_a AS ticker_a", "id_b AS ticker_b", "correlation")
    )


def compute_principal_components(
    vectors: DataFrame, periods: Sequence[date], n_components: int = 3
) -> DataFrame:
    """Return the top principal components, with a unit-norm ``score`` per component and period.

    Tasks compute partial periods-by-periods Gram matrices of their tickers. Only their sum, whose
    size does not depend on the number of tickers, is collected and decomposed on the driver.
    """
    n_periods = len(periods)
    gram = np.zeros(n_periods * n_periods)
    partials = vectors.select("vector").mapInArrow(
        _compute_gram_entries, "entry bigint, product double"
    )
    for entry, product in partials.groupBy("entry").sum("product").collect():
        gram[entry] = product
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(n_periods, n_periods))

    variance_shares = eigenvalues[::-1][:n_components] / (eigenvalues.sum() or 1.0)
    variance_shares = variance_shares[variance_shares >= 1e-9]
    scores = eigenvectors.T[::-1][: len(variance_shares)]
    dominant_scores = np.take_along_axis(
        scores, np.abs(scores).argmax(axis=1, keepdims=True), axis=1
    )
    components = {
        "component": np.repeat(np.arange(1, len(variance_shares) + 1), n_periods),
        "period": pa.array(list(periods) * len(variance_shares), pa.date32()),
        "score": (scores * np.sign(dominant_scores)).ravel(),
        "variance_share": np.repeat(variance_shares, n_periods),
    }
    return vectors.sparkSession.createDataFrame(pa.table(components))


def _collisions(canonical_tickers: DataFrame, bit_match_prob: float) -> DataFrame:
    """Return the distinct candidate pairs of canonical tickers that share any LSH bucket.

    A ticker that has duplicates is also paired with itself. Most false positives are dropped inside
    the join, where the Hamming distance between their sketches is more than five standard
    deviations above that expected of a true pair.
    """
    buckets = canonical_tickers.selectExpr(
        "*", "posexplode(bands) AS (band, sides)"
    ).selectExpr("xxhash64(band, sides) AS bucket", "id", "n_copies", "sketch")
    expected_distance = _SKETCH_WORDS * _WORD_BITS * (1 - bit_match_prob)
    hamming_terms = (
        f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(_SKETCH_WORDS)
    )
    return (
        tiled_join(
            *(add_side_suffix(buckets, side, "bucket") for side in "ab"),
            "bucket",
            ("id_a", "id_b"),
        )
        .filter("id_a < id_b OR (id_a = id_b AND n_copies_a > 1)")
        .filter(
            f"{' + '.join(hamming_terms)} <= {math.ceil(expected_distance + 5 * math.sqrt(expected_distance))}"
        )
        .select("id_a", "id_b", "n_copies_a", "n_copies_b")
        .distinct()
    )


def _hyperplane_signature(n_words: int, n_bits: int, seed: int) -> Column:
    """Hash ``vector`` into ``n_words`` integers, with one sign bit per seeded random hyperplane."""

    def compute_signatures(vector_array: pa.Array) -> pa.Array:
        vectors = to_matrix(vector_array)
        normals = np.random.default_rng(seed).standard_normal(
            (n_words, vectors.shape[1], n_bits)
        )
        words = [
            (vectors @ word_normals > 0) @ (1 << np.arange(n_bits))
            for word_normals in normals
        ]
        return from_matrix(np.column_stack(words))

    return F.arrow_udf(compute_signatures, "array<bigint>")("vector")


def _compute_gram_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = to_matrix(batch["vector"])
        products = (vectors.T @ vectors).ravel()
        yield pa.record_batch({"entry": np.arange(len(products)), "product": products})
