"""Test the unigram baseline and context-mixing model against references and expected properties."""

from __future__ import annotations

import base64
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from folioforge.llm import context_mixing, queries, unigram
from folioforge.llm.context_counts import ShardedOdds
from tests.llm.corpus import EDGE_CASE_TEXTS, split_lowercase_words, generate_text
from tests.tables import write_table


def reference_unigram_scores(texts, training_texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in sorted(texts.items()):
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = sum(math.log10((n + 1) / denominator) for n in token_counts)
        yield doc_id, len(token_counts), sum(
            n > 0 for n in token_counts
        ), counts.total(), pytest.approx(score)


@pytest.fixture(scope="module")
def model(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 500, vocabulary=300) for seed in range(40)),
    ]
    return context_mixing.fit(documents(texts), slot_bits=14)


@pytest.mark.parametrize("n_training", [0, 12])
def test_unigram_matches_reference_on_edge_cases_with_few_common_words(
    documents, n_training
):
    texts = [
        generate_text(1, 3000, 400),
        *EDGE_CASE_TEXTS,
        "École\vécole\fÉCOLE",
        generate_text(2, 100_000, 900).upper(),
    ]
    scored = unigram.score(
        documents(texts), documents(texts[:n_training]), common_words=50
    )
    assert sorted(scored.collect()) == list(
        reference_unigram_scores(dict(enumerate(texts)), texts[:n_training])
    )


def test_language_model_scores_on_sample(spark, sample_dir, sample_texts):
    held_out = {i for i in sample_texts if zlib.crc32(str(i).encode()) % 7 == 2}
    training_texts = [text for i, text in sample_texts.items() if i not in held_out]
    rows = sorted(queries.language_model_scores(spark, sample_dir).collect())
    assert [(row[0], *row[2:6]) for row in rows] == list(
        reference_unigram_scores(sample_texts, training_texts)
    )
    assert {row.doc_id for row in rows if row.held_out} == held_out
    assert all(-math.inf < row.score < 0 for row in rows)

    byte_counts = Counter(
        " ".join(split_lowercase_words(" ".join(training_texts))).encode()
    )
    byte_probs = np.array([*byte_counts.values()]) / byte_counts.total()
    byte_entropy = -byte_probs @ np.log2(byte_probs)
    assert (
        np.mean([row.bits_per_byte for row in rows if row.held_out])
        < 0.6 * byte_entropy
    )


def compute_code_lengths(model, *encoded_texts):
    rows = [
        b"\n" * context_mixing.HISTORY_BYTES + text.ljust(4096, b"\n")
        for text in encoded_texts
    ]
    byte_matrix = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1).T
    return context_mixing._compute_code_lengths(
        model, byte_matrix, np.array([*map(len, encoded_texts)])
    )


def test_next_byte_probabilities_sum_to_one(model):
    prefix = generate_text(99, 40, vocabulary=300).encode()
    extended_lengths = compute_code_lengths(
        model, *(prefix + bytes([byte]) for byte in range(256))
    )
    assert (
        2 ** (compute_code_lengths(model, prefix) - extended_lengths)
    ).sum() == pytest.approx(1, abs=1e-3)


def test_in_domain_text_compresses_better_and_both_stages_adapt_out_of_domain(
    model, monkeypatch
):
    out_of_domain = b"w1w22w3w44w5w66 " * 200
    code_lengths = [compute_code_lengths(model, out_of_domain)]
    assert (
        compute_code_lengths(
            model,
            generate_text(100, 900, vocabulary=300).encode()[: len(out_of_domain)],
        )
        < code_lengths[0]
    )
    for rate_name in ("MIXER_RATE", "MAP_RATE"):
        monkeypatch.setattr(context_mixing, rate_name, 0)
        code_lengths.append(compute_code_lengths(model, out_of_domain))
    assert code_lengths[0] < code_lengths[1] < code_lengths[2]


def test_scores_are_independent_of_partitioning_case_and_whitespace(documents, model):
    texts = [*EDGE_CASE_TEXTS, "SAME \t again\n", generate_text(5, 50_000)]
    docs = documents(texts)
    coalesced_rows = sorted(
        context_mixing.score(docs.union(docs).coalesce(1), model).collect()
    )
    repartitioned_rows = sorted(
        context_mixing.score(docs.repartition(8), model).collect()
    )
    scores = [row.score for row in repartitioned_rows]
    assert [row.score for row in coalesced_rows[::2]] == pytest.approx(scores, rel=1e-4)
    assert scores[:4] == pytest.approx([scores[0]] * 4) and scores[-2] == pytest.approx(
        scores[-3]
    )


def test_hash_slot_collisions_do_not_change_scores(documents):
    training_docs = documents([generate_text(1, 3000)])
    docs = documents([generate_text(2, 300), "unseen letters"])
    default_scores, small_table_scores = (
        sorted(
            context_mixing.score(
                docs, context_mixing.fit(training_docs, **options)
            ).collect()
        )
        for options in ({}, {"slot_bits": 4})
    )
    assert small_table_scores == default_scores


def extract_bit_contexts(text):
    """Yield ``((predictor, context, bit_prefix), bit)`` for each predictor and each bit of text."""
    encoded = b"\n" * 6 + " ".join([*split_lowercase_words(text), "\n"]).encode()
    for predictor in range(3):
        for pos in range(6, len(encoded)):
            history, bits = encoded[pos - 6 : pos], f"{encoded[pos]:08b}"
            context = (history[-2:], history[-4:], re.split(rb"[\0- ]", history)[-1])[
                predictor
            ]
            yield from (
                ((predictor, context, bits[:n]), bits[n] == "1") for n in range(8)
            )


def test_log_odds_match_reference_for_seen_and_unseen_contexts(documents):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 2000), generate_text(2, 2000)]
    counts = Counter(
        context_bit for text in texts for context_bit in extract_bit_contexts(text)
    )
    text = " ".join([generate_text(3, 300), "unseen w1x w12é", *EDGE_CASE_TEXTS[4:12]])
    odds = [
        (counts[context, bit] + 0.4) / (counts[context, not bit] + 0.4)
        for context, bit in extract_bit_contexts(text)
    ]

    model = context_mixing.fit(documents(texts))
    [(_, byte_matrix, [length])] = context_mixing._batch_by_length(pa.array([text]))
    keys = np.concatenate(
        [keys[:length, 0] for keys in context_mixing._iter_context_keys(byte_matrix)]
    )
    expected = np.rint(12 * np.log(odds)).clip(-127, 127)
    assert model.look_up(keys).view(np.int8).tolist() == expected.tolist()


def test_untrained_model_scores_eight_bits_per_byte(documents):
    untrained_model = context_mixing.fit(documents([]), slot_bits=8)
    scored = context_mixing.score(
        documents([None, "abc de"]), untrained_model
    ).collect()
    assert [row.bits_per_byte for row in scored] == pytest.approx([8, 8])
    assert context_mixing.score(documents([]), untrained_model).collect() == []
    assert unigram.score(documents([]), documents([])).collect() == []


def reference_context_mixing_score(text, training_texts):
    """Compute the log10 probability of text by applying the mixer and adaptive map bit by bit."""
    counts = Counter(
        context_bit
        for training_text in training_texts
        for context_bit in extract_bit_contexts(training_text)
    )
    odds = [
        (counts[context, bit] + 0.4) / (counts[context, not bit] + 0.4)
        for context, bit in extract_bit_contexts(text)
    ]
    half_log_odds = np.rint(12 * np.log(odds)).clip(-127, 127).reshape(3, -1, 8) / 24
    previous_bytes = b"\n" + " ".join([*split_lowercase_words(text), ""]).encode()
    weights = defaultdict(lambda: np.array([0.3, 0.35, 0.35]))
    gains = defaultdict(lambda: 1.0)
    score, pending_updates = 0.0, []
    for pos, previous_byte in enumerate(previous_bytes):
        for bit in range(8):
            mixer_context = (bit, previous_byte <= 32)
            inputs = half_log_odds[:, pos, bit]
            mixed = weights[mixer_context] @ inputs
            bucket = min(int(abs(mixed)), 7)
            probability = 2**-14 + (1 - 2**-13) / (
                1 + math.exp(-2 * mixed * gains[bucket])
            )
            score += math.log10(probability)
            pending_updates.append(
                (mixer_context, bucket, inputs, mixed, 2 * (1 - probability))
            )
        while pos % 64 == 63 and pending_updates:
            mixer_context, bucket, inputs, mixed, error = pending_updates.pop()
            weights[mixer_context] += context_mixing.MIXER_RATE * error * inputs
            gains[bucket] += context_mixing.MAP_RATE * error * mixed
    return score


def test_context_mixing_scores_match_reference(documents):
    training_texts = [generate_text(1, 1500, vocabulary=200)]
    texts = [None, generate_text(2, 200, vocabulary=300), "w1w22 Unseen é " * 30]
    scored = context_mixing.score(
        documents(texts), context_mixing.fit(documents(training_texts))
    )
    expected = [reference_context_mixing_score(text, training_texts) for text in texts]
    assert [row.score for row in sorted(scored.collect())] == pytest.approx(
        expected, rel=1e-3
    )


def test_sharded_model_matches_broadcast_model_without_collecting_to_driver(
    documents, monkeypatch
):
    noise = base64.b64encode(random.Random(1).randbytes(30_000)).decode()
    training_docs = documents([noise, *EDGE_CASE_TEXTS, generate_text(1, 3000)])
    docs = documents(
        [*EDGE_CASE_TEXTS, noise[5000:9000] + noise[::-9], generate_text(2, 20_000)]
    )
    docs = docs.selectExpr("nullif(doc_id, 4) AS doc_id", "text")

    def collect_scores(df, model):
        return (
            context_mixing.score(df, model, block_bytes=4000)
            .orderBy("doc_id")
            .collect()
        )

    expected = collect_scores(docs.union(docs), context_mixing.fit(training_docs))
    monkeypatch.delattr(ShardedOdds, "collected")
    sharded_model = context_mixing.fit(training_docs, max_broadcast_keys=1000)
    assert sharded_model.n_keys > len(noise)
    actual = [
        (row[0], row[1:]) for row in collect_scores(docs.union(docs), sharded_model)
    ]
    assert actual == [(row[0], pytest.approx(row[1:], rel=1e-4)) for row in expected]
    assert collect_scores(docs.limit(0), sharded_model) == []


def test_sharded_model_matches_broadcast_model_on_sample(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    sharded_model = context_mixing.fit(
        docs.filter("doc_id % 7 > 0"), max_broadcast_keys=0
    )
    actual, expected = (
        dict(context_mixing.score(docs, model).select("doc_id", "score").collect())
        for model in (sharded_model, sharded_model.collected(None))
    )
    assert len(actual) == docs.count()
    assert actual == pytest.approx(expected, rel=1e-4)


def test_both_models_sum_scores_for_duplicate_ids(spark, tmp_path):
    rows = [(1, "a b"), (2, "a b"), (2, "a b"), (None, "a b")]
    write_table(tmp_path / "documents.parquet", "doc_id bigint, text string", rows)
    scored = queries.language_model_scores(spark, str(tmp_path)).orderBy("doc_id")
    null_id_row, unique_id_row, duplicate_id_row = scored.select(
        "n_tokens", "base_score", "score"
    ).collect()
    assert null_id_row == pytest.approx(
        unique_id_row
    ) and duplicate_id_row == pytest.approx([2 * x for x in unique_id_row])
