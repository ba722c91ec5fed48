"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from folioforge.llm import line_dedup, queries
from folioforge.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    generate_text,
    split_words,
)


def brute_force_dedup(texts, threshold="0.8"):
    min_jaccard = Fraction(threshold)
    inverted_index = defaultdict(list)
    sizes = []
    rows = []
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            words = set(split_words(line))
            overlap_counts = Counter(
                line_id for word in words for line_id in inverted_index[word]
            )
            jaccard_terms = (
                (n, len(words) + sizes[line_id] - n)
                for line_id, n in overlap_counts.items()
            )
            if not any(
                n * min_jaccard.denominator >= union * min_jaccard.numerator
                for n, union in jaccard_terms
            ):
                retained_lines.append(line)
            for word in words:
                inverted_index[word].append(len(sizes))
            sizes.append(len(words))
        rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


def generate_near_duplicate_lines(seed, n_lines):
    """Yield near-duplicate lines of varied length, with similarities above and below any threshold."""
    rng = random.Random(seed)
    for _ in range(n_lines):
        size = rng.choice([1, 2, 4, 5, 9, 10, 20, 45, 300])
        words = generate_text(size + rng.randrange(2) * 1000, size).split()
        for _ in range(rng.randrange(size // 4 + 2)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = [f"x{rng.randrange(30)}"][: pos % 2]
        yield " ".join(words)


@pytest.mark.parametrize("threshold", ["0.8", "0.55"])
def test_matches_brute_force_on_near_duplicates_and_edge_cases(documents, threshold):
    long_line = generate_text(7, 30_000, vocabulary=10**6)
    texts = [*EDGE_CASE_TEXTS, long_line, f"{generate_text(8, 2000)} {long_line}"]
    texts += ["\n".join(generate_near_duplicate_lines(seed, 12)) for seed in range(80)]
    docs = documents(texts)
    actual = line_dedup.deduplicate_lines(docs.union(docs), float(threshold)).collect()
    assert sorted(actual) == sorted(
        brute_force_dedup(dict(enumerate(texts)), threshold) * 2
    )


def test_removed_lines_still_match_later_lines_and_other_columns_are_preserved(
    documents,
):
    docs = documents(
        ["a b c d", "e d c b a\n\na b c d e f\n \na b c", "a b c d\na b c d"]
    )
    docs = docs.withColumns(
        {"doc_id": F.nullif("doc_id", F.lit(2)), "line_numbers": F.lit(1)}
    )
    deduplicated = line_dedup.remove_repeated_lines(docs)
    assert deduplicated.columns == docs.columns
    assert dict(deduplicated.select("doc_id", "text").collect()) == {
        0: "a b c d",
        1: "\n \na b c",
        None: "a b c d\na b c d",
    }


def prefix_filter_dedup(texts):
    """Faster ``brute_force_dedup`` at 0.8: a match must share one of any n // 5 + 1 of a line's n words."""
    inverted_index, rows = defaultdict(list), []
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            words = frozenset(split_words(line))
            prefix = sorted(words, key=lambda word: len(inverted_index[word]))[
                : len(words) // 5 + 1
            ]
            candidates = {other for word in prefix for other in inverted_index[word]}
            if not any(
                9 * len(words & other) >= 4 * (len(words) + len(other))
                for other in candidates
            ):
                retained_lines.append(line)
            for word in words:
                inverted_index[word].append(words)
        rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


def test_matches_reference_on_sample(spark, sample_dir, sample_texts):
    result = queries.deduplicated_lines(spark, sample_dir)
    rows = sorted(result.collect())
    assert rows == prefix_filter_dedup(sample_texts)
    assert rows[:300] == brute_force_dedup(dict(sorted(sample_texts.items())[:300]))
    assert_no_python_udfs(result)


@pytest.mark.parametrize(("threshold", "common_level"), [("0.8", 0), ("0.5", 17)])
def test_lines_without_rare_words_match_via_token_pairs_and_split_buckets(
    documents, monkeypatch, threshold, common_level
):
    monkeypatch.setattr(line_dedup, "COMMON_LEVEL", common_level)
    monkeypatch.setattr(line_dedup, "LANE_ENTRIES", 40)
    rng, lines = random.Random(1), []
    for _ in range(300):
        tokens = list(
            {int(rng.triangular(0, 100, 0)) for _ in range(rng.randint(1, 30))}
        )
        for _ in range(3):
            sampled_tokens = rng.sample(
                tokens, rng.randint(len(tokens) // 2, len(tokens))
            )
            lines.append(" ".join(map(str, sampled_tokens)))
    texts = ["\n".join(lines[start::90]) for start in range(90)]
    actual = line_dedup.deduplicate_lines(documents(texts), float(threshold)).collect()
    assert sorted(actual) == brute_force_dedup(dict(enumerate(texts)), threshold)


def test_handles_duplicate_ids_and_empty_input(frame):
    docs = frame("doc_id bigint, text string", [(1, "a"), (2, "b\na\nc"), (2, "d\na")])
    actual = line_dedup.deduplicate_lines(docs).collect()
    assert sorted(actual) == [(1, "a", 1, 0), (2, "b\nc", 3, 1), (2, "d", 2, 1)]
    assert line_dedup.deduplicate_lines(docs.limit(0)).collect() == []


def test_frequency_masks_are_not_copied_into_rows(spark, documents, capsys):
    frequency_masks = spark.range(3).selectExpr("collect_list(id)")
    lines = line_dedup._tokenize_lines(documents(["a"]), frequency_masks)
    line_dedup._deduplicate_token_sets(lines, Fraction(1)).explain()
    plan = capsys.readouterr().out
    assert "Subquery" in plan and " AS levels" not in plan


def test_tokens_are_distinct_and_sorted_by_ascending_frequency(documents):
    words_by_frequency = [f"word{rank}" for rank in range(8)]
    texts = [f"{word} " * 3**rank for rank, word in enumerate(words_by_frequency)]
    docs = documents([*texts, " \t".join(words_by_frequency[::-1] * 2)])
    lines = line_dedup._tokenize_lines(
        docs, materialize(line_dedup._build_frequency_masks(docs))
    )
    *single_word_rows, all_words_row = sorted(lines.collect())
    assert all_words_row.size == len(words_by_frequency)
    assert [[token] for token in all_words_row.tokens] == [
        row.tokens for row in single_word_rows
    ]


def test_avoids_quadratic_pairs_when_cluster_differs_from_first_lines_in_bucket(
    documents, monkeypatch
):
    rare_words, cluster_words, other_words = (
        " ".join(f"{x}{i}" for i in range(n)) for x, n in zip("abc", (4, 16, 16))
    )
    texts = [
        f"{cluster_words} {other_words} " * 5000,
        f"{rare_words} {other_words} first",
        f"{rare_words} {other_words} second",
    ]
    texts += [f"{rare_words} {cluster_words} copy{i}" for i in range(600)]
    pair_counts = []
    original_verify = line_dedup._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    actual = line_dedup.deduplicate_lines(documents(texts)).collect()
    assert sorted(actual) == brute_force_dedup(dict(enumerate(texts)))
    assert pair_counts[0] == 1
    assert sum(pair_counts) < 20 * len(texts)
