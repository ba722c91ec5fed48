"""Test that each corpus pipeline stage correctly filters the output of the previous stage."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from folioforge.llm import queries
from folioforge.llm.merges import resolve_tokenizer_path
from folioforge.sources.scratch import materialize
from tests.tables import write_table

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary"
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, n_chars bigint, score string, ids string"
)
BENCHMARK = "item_id bigint, text string"


def generate_line(seed, n_words, alphabet="abcdef"):
    """Generate a line of random seven-letter words from the given alphabet."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=7)) for _ in range(n_words))


def test_each_stage_produces_expected_output(spark, tmp_path):
    repetitive_text = "la di da " * 300
    texts = {
        1: f"{generate_line(1, 30)}\n{generate_line(2, 30)}",
        2: f"{generate_line(3, 30)}\n{generate_line(2, 29)}",
        3: generate_line(4, 50_000, "uvwxyz"),
        4: f"{repetitive_text} {generate_line(5, 9)}",
        10: None,
        11: "",
        12: "12 34",
        20: generate_line(1, 30),
        30: f"{repetitive_text} {generate_line(6, 9)}",
        40: f"{generate_line(7, 200)} {generate_line(8, 20)}",
    }
    languages = {2: None, 3: "uz"}
    rows = [
        (i, text, languages.get(i, "af"), None, "own", None)
        for i, text in texts.items()
    ]
    path = write_table(
        tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [*rows, rows[0]]
    )
    write_table(tmp_path / "benchmark.parquet", BENCHMARK, [(1, generate_line(8, 20))])

    docs = original_docs = spark.read.parquet(path)
    *filters, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, [{10, 11, 12}, {20}, {30}, {40}], strict=True
    ):
        input_docs, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == original_docs.dtypes
        assert {row[0] for row in input_docs.collect()} - {
            row[0] for row in docs.collect()
        } == dropped_ids
    assert docs.filter("doc_id = 2").first() == (
        2,
        generate_line(3, 30),
        None,
        239,
        "own",
        None,
    )

    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_VOCABULARY)
    )
    expected_ids = [
        (row.doc_id, tokenizer.encode(row.text, add_eos=True)) for row in docs.collect()
    ]
    encoded = sorted(encode(spark, docs, str(tmp_path)).collect())
    assert encoded == sorted(
        (doc_id, token_ids, len(token_ids)) for doc_id, token_ids in expected_ids
    )
    assert [row.doc_id for row in encoded] == [1, 1, 2, 3, 4]
    expected_docs = [
        (1, texts[1]),
        (1, texts[1]),
        (2, generate_line(3, 30)),
        (3, texts[3]),
        (4, texts[4]),
    ]
    pipeline_rows = (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids").collect()
    )
    assert sorted(pipeline_rows) == [
        (i, tokenizer.encode(text, add_eos=True)) for i, text in expected_docs
    ]


def test_drops_contaminated_document_after_line_dedup(spark, tmp_path):
    question = generate_line(1, 15)
    answer = "\n".join(generate_line(seed, 4) for seed in range(10, 15))
    item = f"{question}\n{answer}"
    texts = [
        f"{generate_line(2, 30)}\n{question}",
        f"{generate_line(3, 30)}\n{item}",
        f"{generate_line(4, 30)}\n{item}",
    ]
    rows = [(i, text, "af", None, None, None) for i, text in enumerate(texts)]
    docs = spark.read.parquet(
        write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    )
    write_table(tmp_path / "benchmark.parquet", BENCHMARK, [(None, item)])

    deduplicated = materialize(
        corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    )
    assert (
        deduplicated.filter("doc_id = 1").first().text
        == f"{generate_line(3, 30)}\n{answer}"
    )
    decontaminated = corpus_pipeline.decontaminate(spark, deduplicated, str(tmp_path))
    assert sorted(row[:2] for row in decontaminated.collect()) == [
        (0, texts[0]),
        (2, generate_line(4, 30)),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    write_table(tmp_path / "benchmark.parquet", BENCHMARK, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
