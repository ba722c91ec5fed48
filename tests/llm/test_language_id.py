"""Tests for language identification: held-out accuracy and edge-case handling."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from folioforge.llm import language_id, queries
from tests.llm.corpus import EDGE_CASE_TEXTS

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(frame):
    # Two symmetric synthetic languages, plus rows with no text or label to train on.
    rows = [
        ("abab baba", "ab"),
        ("xyxy yxyx", "xy"),
        (None, "ab"),
        ("", "xy"),
        ("abab", None),
    ]
    return language_id.fit(frame(LABELLED_SCHEMA, rows * 2))


def test_held_out_accuracy(spark, sample_dir):
    ground_truth = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.predicted_languages(spark, sample_dir)
        .join(ground_truth, "doc_id")
        .collect()
    )
    held_out_results = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == ground_truth.count()
    assert 0.15 < len(held_out_results) / len(rows) < 0.25
    assert sum(held_out_results) / len(held_out_results) > 0.95
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    docs = queries.read_table(spark, sample_dir, "documents")
    masked_label = F.expr("if(crc32(CAST(doc_id AS string)) % 5 = 0, 'secret', lang)")
    docs.withColumn("lang", masked_label).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.predicted_languages(spark, str(tmp_path)).collect()
    assert sorted(predictions) == sorted(
        queries.predicted_languages(spark, sample_dir).collect()
    )


def test_only_texts_without_letters_are_undetermined(documents, model):
    rows = sorted(
        language_id.predict_languages(documents(EDGE_CASE_TEXTS), model).collect()
    )
    for row, text in zip(rows, EDGE_CASE_TEXTS, strict=True):
        has_letters = any(map(str.isalpha, text or ""))
        assert (row.lang_pred != "und") == (row.score > 0) == has_letters


def test_scores_full_text_and_breaks_ties_by_language_order(documents, model):
    texts = ["abab " * 100_000 + "XYXY " * 100_100, "q"]
    rows = sorted(language_id.predict_languages(documents(texts), model).collect())
    assert [(row.lang_pred, round(row.score, 6)) for row in rows] == [
        ("xy", 1.0),
        ("ab", 0.5),
    ]


def test_filter_keeps_high_confidence_rows_and_preserves_columns(documents, model):
    docs = documents(["abab", "q", "123", None])
    assert (
        language_id.filter_by_language_score(docs, model).collect()
        == docs.filter("doc_id = 0").collect()
    )


def test_filter_drops_long_texts_in_unknown_languages(documents, model):
    # Synthetic gibberish, with a few letters that bias the prediction towards one language.
    docs = documents(
        ["abab baba " * 200, "qwrt zkpa mnvc " * 200, "жук шум лес a " * 200]
    )
    assert all(
        row.score > 0.99 for row in language_id.predict_languages(docs, model).collect()
    )
    assert [
        row.doc_id
        for row in language_id.filter_by_language_score(docs, model).collect()
    ] == [0]


def test_handles_empty_training_set_and_empty_input(frame, documents, model):
    empty_model = language_id.fit(frame(LABELLED_SCHEMA, []))
    docs = documents(["abab", "1", None])
    assert {
        row[1:] for row in language_id.predict_languages(docs, empty_model).collect()
    } == {("und", 0.0)}
    assert [
        row.doc_id
        for row in language_id.filter_by_language_score(docs, empty_model).collect()
    ] == [0]
    assert language_id.predict_languages(documents([]), model).collect() == []


def test_fit_with_many_languages_keeps_bucket_count_or_raises(frame, documents):
    training_df = frame(
        LABELLED_SCHEMA, [(chr(0x4E00 + n) * 3, f"l{n}") for n in range(257)]
    )
    model = language_id.fit(training_df.coalesce(1))
    assert (len(model.languages), model.bucket_bits) == (257, 16)
    assert (
        language_id.predict_languages(
            documents([chr(0x4E00 + 256) * 9]), model
        ).first()[1]
        == "l256"
    )
    with pytest.raises(ValueError, match="257 languages"):
        language_id.fit(training_df, max_cells=1000)


def extract_ngrams(text):
    """Yield the character 1- to 3-grams ending at each letter and at each word's trailing space."""
    for word in (f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())):
        for end in range(2, len(word) + 1):
            yield from (
                (length, word[max(end - length, 0) : end]) for length in (1, 2, 3)
            )


def test_posteriors_match_reference_naive_bayes_with_duplicate_rows(frame, documents):
    rows = [("ab ba, AB", "p"), ("abc cab", "p"), ("bc 7 cb bé", "q")]
    texts = ["ab", "b c", "cb ab é", "bcb"]
    n_buckets = 1 << 20
    expected = []
    for doc_id, text in enumerate(texts):
        joint_probs = {}
        for language, n_rows in Counter(lang for _, lang in rows).items():
            counts = Counter(
                extract_ngrams(
                    " ".join(text for text, lang in rows if lang == language)
                )
            )
            likelihoods = (
                (counts[x] + 0.1) / (counts.total() + 0.1 * n_buckets)
                for x in extract_ngrams(text)
            )
            joint_probs[language] = n_rows * math.prod(likelihoods) ** (1 / 3)
        best = max(joint_probs, key=joint_probs.get)
        expected += [
            (
                doc_id,
                best,
                pytest.approx(joint_probs[best] / sum(joint_probs.values()), rel=1e-4),
            )
        ] * 2
    docs = documents(texts)
    model = language_id.fit(frame(LABELLED_SCHEMA, rows), bucket_bits=20)
    assert (
        sorted(language_id.predict_languages(docs.union(docs), model).collect())
        == expected
    )
