"""Tests that containment search matches a brute-force comparison of documents and benchmark items."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from folioforge.llm import batches, decontamination, queries
from folioforge.llm.decontamination import find_contamination, remove_contaminated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_lowercase_words,
    generate_text,
    make_shingles,
)

BENCHMARK = "item_id bigint, text string"
# Synthetic items covering every size partition, plus edge cases and duplicate rows.
BENCHMARK_ITEMS = [(n, generate_text(n, n)) for n in (5, 6, 9, 14, 24, 59, 400)]
BENCHMARK_ITEMS += [
    (1, "Same again"),
    (1, "Same again"),
    (2, None),
    (3, " "),
    (None, generate_text(14, 14)),
]


def brute_force_contamination(texts, items, threshold=0.8):
    matches = set()
    shingled_items = [
        (i, set(make_shingles(text, 5)), min(len(split_lowercase_words(text)), 5))
        for i, text in items
    ]
    for doc_id, text in texts.items():
        doc_shingles = {
            width: set(make_shingles(text, width))
            for width in {width for *_, width in shingled_items}
        }
        for item_id, shingles, width in shingled_items:
            if (
                shingles
                and (n_shared := len(shingles & doc_shingles[width])) / len(shingles)
                >= threshold
            ):
                matches.add(
                    (doc_id, item_id, n_shared, len(shingles), n_shared / len(shingles))
                )
    return matches


@pytest.mark.parametrize(("threshold", "shard_bytes"), [(0.8, 1 << 20), (0.5, 8_000)])
def test_detects_injected_benchmark_items(frame, documents, threshold, shard_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(0, 200_000)} {generate_text(5, 5)} {generate_text(1, 100)}",
    ]
    for n, item in BENCHMARK_ITEMS[:7]:
        words = item.split()
        texts += [
            f"{generate_text(n + 1, 3000)}\n{item.upper()}\t{generate_text(n + 2, 777)}",
            " ".join(
                [*words[: n // 2 + 2], generate_text(n + 3, 500), *words[n // 2 - 2 :]]
            ),
            *(
                " ".join(words[:prefix_length])
                for prefix_length in (n - 2, n - 3, n * 2 // 3)
            ),
        ]
    docs = documents(texts)
    benchmark = frame(BENCHMARK, BENCHMARK_ITEMS)
    matches = find_contamination(
        docs.union(docs), benchmark, threshold=threshold, shard_bytes=shard_bytes
    ).collect()
    assert set(matches) == brute_force_contamination(
        dict(enumerate(texts)), BENCHMARK_ITEMS, threshold
    )
    assert len(matches) == len(set(matches)) > 20


def test_detects_short_items_in_longer_documents(frame, documents):
    items = [
        (1, "Alpha"),
        (2, "beta gamma"),
        (3, "one two three"),
        (4, "up down left right"),
    ]
    texts = [
        f"{generate_text(n, 500)}\n{item.upper()} {generate_text(n + 9, 50)}"
        for n, item in items
    ]
    texts += ["gamma beta alphabet", "one two", "three up down left", "right"]
    matches = find_contamination(documents(texts), frame(BENCHMARK, items)).collect()
    assert sorted(matches) == [(n - 1, n, 1, 1, 1.0) for n, _ in items]


def test_sample_contamination_matches_brute_force(spark, sample_dir, sample_texts):
    items = queries.read_table(spark, sample_dir, "benchmark").collect()
    expected = brute_force_contamination(sample_texts, items)
    assert (
        set(queries.benchmark_contamination(spark, sample_dir).collect())
        == expected
        != set()
    )


def test_preserves_uncontaminated_rows(frame, documents):
    docs = documents(
        [generate_text(24, 24), "the same again and more", "again the same", None]
    )
    clean_docs = remove_contaminated(docs, frame(BENCHMARK, BENCHMARK_ITEMS))
    assert sorted(clean_docs.collect()) == sorted(docs.filter("doc_id > 1").collect())


def test_items_are_hashed_only_on_executors(frame, documents, monkeypatch):
    original_to_bytes = batches.to_bytes
    driver_pid = os.getpid()

    def to_bytes_on_executor(texts):
        if os.getpid() == driver_pid:
            raise RuntimeError("texts were hashed outside a task")
        return original_to_bytes(texts)

    monkeypatch.setattr(batches, "to_bytes", to_bytes_on_executor)
    matches = find_contamination(
        documents([generate_text(24, 24)]), frame(BENCHMARK, BENCHMARK_ITEMS)
    )
    assert matches.collect() == [(0, 24, 20, 20, 1.0)]


def test_empty_inputs_return_no_matches(frame, documents):
    assert (
        find_contamination(documents([]), frame(BENCHMARK, BENCHMARK_ITEMS)).collect()
        == []
    )
    assert (
        find_contamination(documents(EDGE_CASE_TEXTS), frame(BENCHMARK, [])).collect()
        == []
    )


def test_common_prefix_yields_few_candidates_and_no_false_negatives(monkeypatch):
    prefix = "which of the following statements is true"
    items = [
        (str(n), f"{prefix} {generate_text(n, 1 + n % 20)}") for n in range(1000)
    ] + [("stem", prefix)]
    texts = [
        f"{generate_text(-5000 - n, 50)} {prefix} {generate_text(n, n % 20)}"
        for n in range(60)
    ]
    hasher = decontamination.MinHasher(5, 32)
    item_keys, item_texts = map(pa.array, zip(*items))
    signatures = pa.Table.from_struct_array(hasher.sign(item_texts))
    table = signatures.append_column("item_key", item_keys).append_column(
        "text", item_texts
    )
    index = decontamination.ContainmentIndex(table, hasher, 0.8)
    candidates = []
    original_filter = index._lacking_few
    monkeypatch.setattr(
        index,
        "_lacking_few",
        lambda x, y: candidates.extend(x) or original_filter(x, y),
    )

    matches = index.search(pa.array(texts)).to_pylist()
    actual = {
        (doc_id, *match.values())
        for doc_id, doc_matches in enumerate(matches)
        for match in doc_matches
    }
    assert actual == {
        match[:4] for match in brute_force_contamination(dict(enumerate(texts)), items)
    }
    assert len(texts) < len(actual) <= len(candidates) < 20 * len(texts)
