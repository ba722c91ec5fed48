"""Exact byte-level BPE token counts, with a fast path that skips merging for most of the text.

Applying the merges to a vocabulary entry's bytes does not always yield that entry. Entries that do
encode to a single token are identified once, when the vocabulary is loaded. Pre-tokens that match
one of them count as one token; the rest are deduplicated within each chunk and then merged.
"""

from __future__ import annotations

import json
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from folioforge.llm.batches import (
    from_bytes,
    map_texts,
    lengths_to_offsets,
    sums,
    to_bytes,
    to_code_points,
)
from folioforge.llm.merges import MergeTable
from folioforge.llm.text import sanitize_text

# Suffixes that the byte-level pre-tokenizer splits off after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHUNK_BYTES = 2 << 20


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, including duplicates.

    ``tokenizer_path`` is a byte-level BPE file in the ``tokenizers`` format. Counts match that
    library's with no tokens added and no truncation. A special token appearing in a text counts as
    one token. Null or empty text has zero bytes and zero tokens, and empty input returns no rows.
    Other columns are ignored, regardless of their names.
    """
    counter = TokenCounter(tokenizer_path)
    return docs.select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        map_texts("text", counter.count, "bigint", _CHUNK_BYTES).alias("n_tokens"),
    )


class TokenCounter:
    """BPE token counter. ``whole_tokens`` holds the entries verified to encode to one token."""

    def __init__(self, tokenizer_path: str) -> None:
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _check_supported(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        merge_pairs = (
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        )
        self.merges = MergeTable(
            (vocab[left], vocab[right], vocab[left + right], rank)
            for rank, (left, right) in enumerate(merge_pairs)
        )
        self.byte_ids = np.array([vocab[char] for char in alphabet])
        self.kinds = _build_char_class_table()
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self.special_pattern = "|".join(map(re.escape, reversed(special_tokens)))

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        ordinary_tokens = vocab.keys() - set(special_tokens)
        token_bytes = pa.array(
            [
                token.translate(char_to_byte).encode("latin-1")
                for token in ordinary_tokens
            ]
        )
        self.whole_tokens = token_bytes.filter(self._count_by_merging(token_bytes) == 1)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        if not self.special_pattern:
            return pa.array(self._count_ordinary(texts))
        segments = pc.split_pattern_regex(texts, self.special_pattern)
        n_segments = segments.value_lengths().to_numpy()
        ordinary_counts = sums(
            self._count_ordinary(segments.flatten()), lengths_to_offsets(n_segments)
        )
        return pa.array(ordinary_counts + n_segments - 1)

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_bytes(texts)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        bounds = char_offsets[self._pre_token_bounds(*to_code_points(texts))]
        pre_tokens = from_bytes(data, bounds).dictionary_encode()
        needs_merge = pc.invert(pc.is_in(pre_tokens.dictionary, self.whole_tokens))
        counts = np.ones(len(needs_merge), np.int64)
        counts[np.asarray(needs_merge)] = self._count_by_merging(
            pre_tokens.dictionary.filter(needs_merge)
        )
        return sums(
            counts[pre_tokens.indices.to_numpy()], np.searchsorted(bounds, offsets)
        )

    def _count_by_merging(self, strings: pa.Array) -> np.ndarray:
        data, offsets = to_bytes(strings)
        return np.diff(self.merges.merge(self.byte_ids[data], offsets)[1])

    def _pre_token_bounds(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the start offset of each pre-token, followed by the end offset of the last one.

        A pre-token is a run of characters of the same class. When more text follows a whitespace
        run, its last character is split off: a space is prepended to the next pre-token, and any
        other whitespace becomes its own pre-token. Contractions are also separate pre-tokens.
        """
        char_classes = self.kinds.take(code_points)
        is_interior = np.ones(len(code_points) + 1, bool)
        is_interior[offsets] = False
        is_start = ~is_interior
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        last_spaces = np.flatnonzero(
            (char_classes == _SPACE) & is_start[1:] & is_interior[1:]
        )
        is_start[last_spaces] = True
        is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for i, char in enumerate(contraction, 1):
                matches = matches[is_interior[matches + i]]
                matches = matches[code_points[matches + i] == ord(char)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(contraction)] = True
        return np.flatnonzero(is_start)


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers without a normalizer are supported."
        )


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else one from U+0100 onwards."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(0x100))
    ]


def _build_char_class_table() -> np.ndarray:
    """Classify every code point with the tokenizer's regex engine, to match its Unicode version."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in splitter.pre_tokenize_str(all_chars):
            char_classes[code_points[start:end]] = char_class
    return char_classes
