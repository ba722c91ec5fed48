"""Fixtures that provide small corpora for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS


@pytest.fixture(scope="session")
def documents(frame) -> Callable[[Sequence[str | None]], DataFrame]:
    """Return a factory that builds a documents DataFrame with ``doc_id`` starting at 0.

    Extra columns reuse the names of columns that the operators create, to expose name collisions.
    """

    def make_documents(texts: Sequence[str | None]) -> DataFrame:
        docs = frame("doc_id bigint, text string", list(enumerate(texts))).repartition(
            3
        )
        return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own")))

    return make_documents


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    """Return the sample corpus texts, keyed by ``doc_id``."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
