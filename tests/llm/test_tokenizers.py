"""Test token counts and token IDs against the ``tokenizers`` and ``sentencepiece`` libraries."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from folioforge.llm import pieces, queries
from folioforge.llm.merges import resolve_tokenizer_path
from folioforge.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, sha256

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip(
        "TOKENIZER_DIR does not name the vocabulary files", allow_module_level=True
    )

BYTE_TOKENIZER_FILE = resolve_tokenizer_path(queries.BYTE_VOCABULARY)
SENTENCEPIECE_MODEL_FILE = resolve_tokenizer_path(queries.PIECE_VOCABULARY)
REFERENCE_BYTE_TOKENIZER = Tokenizer.from_file(BYTE_TOKENIZER_FILE)
REFERENCE_SENTENCEPIECE_TOKENIZER = SentencePieceProcessor(
    model_file=SENTENCEPIECE_MODEL_FILE
)
COUNTER = TokenCounter(BYTE_TOKENIZER_FILE)
MODEL = pieces.SentencePieceModel(SENTENCEPIECE_MODEL_FILE)

TEXT_LISTS = st.lists(st.text() | st.text("  \n\t'strevmld1.▁ é"), max_size=6)


def library_count(text):
    return len(REFERENCE_BYTE_TOKENIZER.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=300)
@given(TEXT_LISTS)
def test_token_counts_match_reference_on_arbitrary_text(texts):
    assert COUNTER.count(pa.array(texts, pa.string())).to_pylist() == [
        *map(library_count, texts)
    ]


def test_token_counts_match_reference_on_edge_cases_and_duplicate_rows(documents):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 400_000)]
    docs = documents(texts)
    expected = [
        (i, len((t or "").encode()), library_count(t)) for i, t in enumerate(texts)
    ]
    assert sorted(
        count_tokens(docs.union(docs), BYTE_TOKENIZER_FILE).collect()
    ) == sorted(expected * 2)
    assert count_tokens(documents([]), BYTE_TOKENIZER_FILE).collect() == []


def test_fast_path_excludes_tokens_unreachable_by_merges(tmp_path):
    # Synthetic merges: "abc" is a token, but "bc" merges first and there is no "a" + "bc" rule.
    spec = json.loads(Path(BYTE_TOKENIZER_FILE).read_text(encoding="utf-8"))
    byte_vocab = {token: i for token, i in spec["model"]["vocab"].items() if i < 256}
    spec["model"]["vocab"] = byte_vocab | {"bc": 256, "ab": 257, "abc": 258}
    spec["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    (path := tmp_path / "small.json").write_text(
        json.dumps(spec | {"added_tokens": []})
    )
    counter = TokenCounter(str(path))
    assert {token for token in counter.whole_tokens.to_pylist() if token[1:]} == {
        b"ab",
        b"bc",
    }
    assert counter.count(pa.array(["abc", "ab"])).to_pylist() == [2, 1]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(resolve_tokenizer_path("word_bpe_49k.json"))


def test_token_counts_match_reference_on_sample(spark, sample_dir, sample_texts):
    counts = {doc_id: library_count(text) for doc_id, text in sample_texts.items()}
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == sorted(
        (i, len(sample_texts[i].encode()), n, n > 512) for i, n in counts.items()
    )


@settings(deadline=None, max_examples=300)
@given(TEXT_LISTS)
def test_encode_matches_reference_on_arbitrary_text(texts):
    expected = [
        REFERENCE_SENTENCEPIECE_TOKENIZER.encode(text, add_eos=True) for text in texts
    ]
    assert MODEL.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 31_999) | st.sampled_from([0, 1, 2, 35, 172, 198, 28705])
        )
    )
)
def test_decode_matches_reference_on_arbitrary_ids(id_lists):
    expected = [
        REFERENCE_SENTENCEPIECE_TOKENIZER.decode(ids) if ids else "" for ids in id_lists
    ]
    assert (
        MODEL.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == expected
    )


def test_round_trips_edge_cases_and_long_texts(documents):
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 400_000)]
    model = pieces.SentencePieceModel(SENTENCEPIECE_MODEL_FILE, add_begin=True)
    expected_ids = [
        REFERENCE_SENTENCEPIECE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)
        for text in texts
    ]
    encoded = pieces.encode(documents(texts), model)
    assert dict(encoded.collect()) == dict(enumerate(expected_ids))
    assert dict(pieces.decode(encoded, model).collect()) == {
        i: (text or "").replace(pieces.SPACE_MARK, " ") for i, text in enumerate(texts)
    }
    assert pieces.round_trip(documents([]), model).collect() == []


def test_decode_skips_null_ids_and_preserves_duplicate_rows(spark):
    encoded = spark.sql(
        "VALUES (1, NULL), (1, NULL), (2, array(NULL, 264)) AS t(doc_id, ids)"
    )
    assert sorted(pieces.decode(encoded, MODEL).collect()) == [
        (1, ""),
        (1, ""),
        (2, "a"),
    ]


def test_piece_digests_match_reference_on_sample(spark, sample_dir, sample_texts):
    encoded = {
        i: REFERENCE_SENTENCEPIECE_TOKENIZER.encode(text, add_eos=True)
        for i, text in sample_texts.items()
    }
    assert sorted(queries.piece_digests(spark, sample_dir).collect()) == sorted(
        (
            i,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(REFERENCE_SENTENCEPIECE_TOKENIZER.decode(ids)),
        )
        for i, ids in encoded.items()
    )


def test_round_trip_preserves_duplicate_rows(documents):
    docs = documents(["twice over", None])
    path = resolve_tokenizer_path(queries.PIECE_VOCABULARY)
    tokenizer = SentencePieceProcessor(model_file=path)
    expected = [
        (i, tokenizer.encode(text, add_eos=True), text)
        for i, text in enumerate(["twice over", ""])
    ]
    actual = pieces.round_trip(
        docs.union(docs), pieces.SentencePieceModel(path)
    ).collect()
    assert sorted(actual) == sorted(expected * 2)
