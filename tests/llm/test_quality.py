"""Test quality metrics against a reference and filter decisions against held-out labels."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from folioforge.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    generate_text,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_on_edge_cases_and_duplicate_rows(documents):
    phrase = "a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        "one\n \none\n \none \none",
        f"{phrase} {generate_text(1, 40)} {phrase}",
        f"{phrase} {generate_text(1, 39)} {phrase}",
        f"{phrase} {phrase.upper()}",
        generate_text(2, 100_000, vocabulary=20),
    ]
    docs = documents(texts)
    scored = quality.score_quality(
        docs.union(docs), quality.fit(docs, docs.limit(0), bucket_bits=6)
    )
    expected = [
        (
            i,
            *reference_quality_metrics(text),
            not reference_quality_metrics(text)[-1],
            0.0,
        )
        for i, text in enumerate(texts)
    ]
    assert sorted(scored.collect()) == sorted(expected * 2)


def test_metrics_match_reference_on_sample(spark, sample_dir, sample_texts):
    result = queries.quality_verdicts(spark, sample_dir)
    rows = sorted(result.collect())
    assert [row[:7] for row in rows] == [
        (i, *reference_quality_metrics(t)) for i, t in sorted(sample_texts.items())
    ]
    assert not any(row.kept and row.base_failed for row in rows)
    assert_no_python_udfs(result)


def test_filter_agrees_with_held_out_labels(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    log_ratios = quality.fit(
        docs, labels.filter("quality = 1 AND doc_id % 2 = 0"), max_trusted=150
    )
    held_out = quality.score_quality(docs, log_ratios).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    retained_counts = Counter(row.quality for row in held_out.filter("kept").collect())
    baseline_counts = dict(
        held_out.filter("NOT base_failed").groupBy("quality").count().collect()
    )
    assert retained_counts[1] > 0.97 * baseline_counts[1]
    assert retained_counts[0] < 0.1 * baseline_counts[0]


def test_empty_input_returns_no_rows(documents):
    docs = documents([])
    assert (
        quality.score_quality(docs, quality.fit(docs, docs, bucket_bits=6)).collect()
        == []
    )


def test_log_ratios_match_reference(documents):
    def extract_features(text):
        words = split_words(text)
        bigrams = zip(words, [*words[1:], None])
        return [*words, *bigrams, *((word[-1],) for word in words)]

    texts = [
        "good plain words " * 20,
        "plain good prose",
        "BUY now !!! " * 30,
        "good now prose",
    ]
    trusted_counts, raw_counts = (
        Counter(x for t in corpus for x in extract_features(t))
        for corpus in (texts[:2], texts)
    )
    size_ratio = trusted_counts.total() / raw_counts.total()
    log_ratios = [
        [
            math.log((trusted_counts[x] + 10) / (raw_counts[x] * size_ratio + 10))
            for x in extract_features(t)
        ]
        for t in texts
    ]
    docs = documents(texts)
    scored = sorted(
        quality.score_quality(
            docs, quality.fit(docs, docs.filter("doc_id < 2"))
        ).collect()
    )
    expected = [sum(doc_ratios) / len(doc_ratios) for doc_ratios in log_ratios]
    assert [row.log_ratio for row in scored] == pytest.approx(expected, abs=1e-3)
