"""Test SimHash fingerprints and connected components against a brute-force all-pairs reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from folioforge.llm import queries, simhash
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, make_shingles

FINGERPRINTS_SCHEMA = "doc_id bigint, fingerprint bigint"


def reference_simhash(text):
    hashes = np.array(
        [xxh64_intdigest(s.encode(), 42) for s in make_shingles(text, 4)], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_connected_components(fingerprints, max_distance=4):
    labels = {}
    for root in sorted(fingerprints):
        frontier = [] if root in labels else [root]
        while frontier:
            labels[current := frontier.pop()] = root
            for other in fingerprints.keys() - labels.keys():
                if (
                    fingerprints[current] ^ fingerprints[other]
                ).bit_count() <= max_distance:
                    labels[other] = root
                    frontier.append(other)
    return labels


def test_fingerprints_match_reference_on_edge_cases_and_duplicate_rows(documents):
    texts = [*EDGE_CASE_TEXTS, "two shingles tie on bits", generate_text(1, 200_000)]
    docs = documents(texts)
    expected = [
        (i, to_signed_int64(reference_simhash(text))) for i, text in enumerate(texts)
    ]
    assert sorted(simhash.compute_fingerprints(docs.union(docs)).collect()) == expected


@pytest.mark.parametrize("max_distance", [3, 4])
def test_components_match_reference_on_hamming_splits_chain_and_dense_cluster(
    frame, max_distance
):
    rng, values = random.Random(1), []

    def random_bit_mask(count, positions):
        return sum(1 << bit for bit in rng.sample(positions, count))

    for low, high in [(low, high) for low in range(6) for high in range(6 - low)] * 12:
        base = rng.getrandbits(64)
        values += [
            base,
            base
            ^ random_bit_mask(low, range(32))
            ^ random_bit_mask(high, range(32, 64)),
        ]
    for _ in range(40):
        values.append(values[-1] ^ random_bit_mask(max_distance, range(64)))
    values += [random_bit_mask(rng.randrange(7), range(24, 64)) for _ in range(200)]
    rng.shuffle(values)

    fingerprints = frame(
        FINGERPRINTS_SCHEMA,
        [(i, to_signed_int64(value)) for i, value in enumerate(values)],
    )
    actual = simhash.components(fingerprints, max_distance, tile_size=7).drop(
        "fingerprint"
    )
    assert dict(actual.collect()) == reference_connected_components(
        dict(enumerate(values)), max_distance
    )


def test_components_match_reference_on_sample(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in sample_texts.items()
    }
    expected = [
        (i, f"{fingerprints[i]:016x}", label)
        for i, label in reference_connected_components(fingerprints).items()
    ]
    assert sorted(queries.simhash_components(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_dedup_keeps_first_document_per_component_and_groups_blank_texts(documents):
    text = generate_text(2, 2000)
    docs = documents(
        [None, text, " ", f"{text} more", generate_text(3, 2000), text.upper()]
    )
    deduplicated = simhash.deduplicate_by_simhash(docs).collect()
    assert sorted(deduplicated) == sorted(docs.filter("doc_id IN (0, 1, 4)").collect())


def test_empty_input_returns_no_rows(documents):
    assert (
        simhash.components(simhash.compute_fingerprints(documents([]))).collect() == []
    )
