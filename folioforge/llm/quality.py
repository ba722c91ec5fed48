"""Quality filtering by the likelihood ratio of trusted text to the raw corpus.

As in DSIR (Xie et al. 2023), both are modelled as multinomials over hashed n-grams: here word
unigrams, word bigrams, and each word's last character. Last characters have low cardinality, so
they reveal markup and all-caps text even in words too rare to have been learned. Instead of
resampling, each document's mean log ratio is compared with a fixed threshold. Everything runs as
native Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioforge.llm.expressions import constant_array, let
from folioforge.llm.text import WORD_PATTERN, words
from folioforge.operators.columns import with_columns_evaluated_once

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20

# Log ratios are stored as integer thousandths so that their sums are exact.
_FIXED_POINT_SCALE = 1000
_NGRAMS_PER_WORD = 3


def fit(
    docs: DataFrame,
    trusted_df: DataFrame,
    bucket_bits: int = 16,
    max_trusted: int = 200_000,
    prior_count: float = 10.0,
) -> list[int]:
    """Return each hash bucket's log ratio of trusted to raw frequency, in thousandths.

    Raw counts cover all of ``docs``. Trusted counts cover documents whose ``doc_id`` is in
    ``trusted_df``, sampled by hash down to ``max_trusted`` ids if there are more. That limit lets
    the ids be broadcast, so no text is shuffled. ``prior_count`` smooths rare buckets toward a
    ratio of 1, and without any trusted text all ratios are 1.
    """
    trusted_ids = (
        trusted_df.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_trusted)
    )
    word = F.col("word")
    next_word_hash = F.when(F.isnotnull("next"), F.hash("next"))
    ngrams = F.array(
        F.hash(word), F.hash(F.hash(word), next_word_hash), _hash_last_char(word)
    )
    bucket_counts = (
        _with_words(docs)
        .join(
            F.broadcast(trusted_ids.withColumn("trusted", F.lit(True))),
            "doc_id",
            "left",
        )
        .selectExpr(
            "trusted",
            "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)",
        )
        .select("trusted", F.explode(ngrams).alias("ngram"))
        .groupBy(F.col("ngram").bitwiseAND((1 << bucket_bits) - 1))
        .agg(F.count("trusted"), F.count("*"))
        .collect()
    )
    trusted_fraction = sum(row[1] for row in bucket_counts) / max(
        sum(row[2] for row in bucket_counts), 1
    )
    log_ratios = [0] * (1 << bucket_bits)
    for bucket, trusted_count, raw_count in bucket_counts:
        ratio = (trusted_count + prior_count) / (
            raw_count * trusted_fraction + prior_count
        )
        log_ratios[bucket] = round(_FIXED_POINT_SCALE * math.log(ratio))
    return log_ratios


def score_quality(
    docs: DataFrame, log_ratios: Sequence[int], min_log_ratio: float = -0.25
) -> DataFrame:
    """Compute each row's quality metrics, mean ``log_ratio`` per n-gram, and ``kept`` flag.

    - ``n_words`` and ``word_chars``: the number of words and of code points in those words.
    - ``n_symbols``: characters that match ``SYMBOL_PATTERN``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text.
    - ``n_repeat_words``: words covered by a five-word window that occurs more than once.
    - ``base_failed``: fewer than ten words, or more than 20% of them repeated.

    A row is kept if ``base_failed`` is false and ``log_ratio`` is at least ``min_log_ratio``. A
    null or empty text has all-zero metrics and fails. Duplicate rows are preserved, and there is
    no shuffle. Empty input gives empty output, and other columns are ignored regardless of their
    names.
    """
    ngrams_df = with_columns_evaluated_once(
        _with_words(docs), {"unigrams": "transform(words, word -> hash(word))"}
    )
    ngrams_df = with_columns_evaluated_once(
        ngrams_df,
        {
            "bigrams": "transform(unigrams, (word, i) -> hash(word, get(unigrams, i + 1)))"
        },
    )
    ratio_lookup = constant_array(log_ratios, "bigint")
    log_ratio_sum = F.aggregate(
        F.concat("unigrams", "bigrams", F.transform("words", _hash_last_char)),
        F.lit(0).cast("bigint"),
        lambda acc, ngram: acc
        + F.get(ratio_lookup, ngram.bitwiseAND(len(log_ratios) - 1)),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(),
    }
    metrics = {name: count.cast("bigint") for name, count in counts.items()}
    metrics["log_ratio"] = (
        log_ratio_sum
        / (_NGRAMS_PER_WORD * _FIXED_POINT_SCALE)
        / F.expr("greatest(size(words), 1)")
    )
    failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        with_columns_evaluated_once(ngrams_df, metrics)
        .selectExpr("doc_id", *counts, f"{failed_sql} AS base_failed", "log_ratio")
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
        )
        .select("doc_id", *counts, "base_failed", "kept", "log_ratio")
    )


def _with_words(docs: DataFrame) -> DataFrame:
    text_df = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    return with_columns_evaluated_once(text_df, {"words": words("text")})


def _hash_last_char(word: Column) -> Column:
    return F.hash(F.lit(0), F.substring(word, -1, 1))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words() -> Column:
    """Count words in repeated windows, finding candidates by hash and verifying them by text."""
    unigrams = F.col("unigrams")
    bigrams = F.col("bigrams")
    leading_bigrams = F.slice(
        bigrams, 1, F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(0))
    )
    hashes = F.transform(
        leading_bigrams,
        lambda bigram, i: F.hash(bigram, bigrams[i + 2], unigrams[i + 4]),
    )

    def pack_window(window_hash: Column, start: Column) -> Column:
        return F.shiftleft(window_hash.cast("bigint"), 32).bitwiseOR(start)

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        text = F.concat_ws(" ", F.slice("words", start + 1, WINDOW_WORDS))
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(WINDOW_WORDS))
        )

    def count_repeats(window_hashes: Column) -> Column:
        candidates = _filter_duplicate_keys(
            F.transform(window_hashes, pack_window),
            lambda packed: F.shiftright(packed, 32),
        )
        repeated = _filter_duplicate_keys(
            F.transform(candidates, unpack_window), lambda window: window["text"]
        )
        n_covered = let(F.sort_array(repeated["start"]), count_covered_words)
        return F.when(_count_duplicates(window_hashes) == 0, 0).otherwise(n_covered)

    return let(hashes, count_repeats)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep items whose ``key`` occurs more than once. ``key`` must be their primary sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_duplicates)
