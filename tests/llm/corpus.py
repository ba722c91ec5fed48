"""Synthetic texts and pure Python reference implementations of logic shared across operators."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import DataFrame

CONFLICTING_COLUMNS = (
    "words",
    "word",
    "line",
    "lines",
    "score",
    "n_tokens",
    "ids",
    "fingerprint",
    "component_id",
    "item_id",
    "key_hash",
    "size",
    "kept",
    "lang_pred",
    "removed",
    "n_removed",
    "trusted",
)

# Synthetic texts covering whitespace, contractions, special tokens and unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  blanks \t\n and a tab\r\n",
    "it's we'll they're I'M 'tis ''s x 'd 've'm'",
    "12345 6,7 ½ ٣٤ !!! ...",
    "<|endoftext|>a <|endoftext|> b<|endoftext|><|endoftext|>",
    "<s></s><unk><0x41> ▁marked▁▁",
    "École STRAßE İ é ﬁ � \x00\x1c\x85  x　",
    "日本語の文 \U0001f600\U0001f9ff\U0010ffff \U000323b0",
    " " * 1000 + "x",
    "a" * 5000,
    "thequickbrownfox" * 200,
    "same again",
    "same again",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text by sampling words uniformly from a synthetic vocabulary of the given size."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def make_shingles(text: str | None, width: int) -> list[str]:
    words = split_lowercase_words(text)
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return [" ".join(words[start : start + width]) for start in starts]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
