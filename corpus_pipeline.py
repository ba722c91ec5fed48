"""Five-stage preprocessing pipeline from raw documents to token ids for training.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, regardless of column names.

Texts are never truncated, and empty input produces empty output. Deduplication keeps the lowest
``doc_id``. Identical rows count as one document, so they are kept or dropped together. A null
``lang`` only excludes a document from language model training, and a row with a null id is never
flagged as a duplicate or as contaminated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.llm import decontamination, language_id, line_dedup, pieces, simhash
from folioforge.llm.merges import resolve_tokenizer_path
from folioforge.llm.queries import PIECE_VOCABULARY, read_table
from folioforge.llm.text import WORD_PATTERN
from folioforge.sources.scratch import materialize, replace_materialized


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and filter by language score.

    Drops texts that are null, contain no letters, or match none of the trained languages.
    """
    return language_id.filter_by_language_score(docs, language_id.fit(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words."""
    deduped_df = line_dedup.remove_repeated_lines(docs).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster connected by a SimHash Hamming distance of at most 4.

    Null texts and texts without words all have fingerprint 0, so they form a single cluster.
    """
    return simhash.deduplicate_by_simhash(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles.

    Line deduplication may have removed part of the overlap, so a document whose original text met
    the threshold is also dropped, unless none of that item's shingles remain. Null and empty texts
    have no shingles and are kept. If the benchmark is empty, all documents are kept.
    """
    benchmark_df, original_df = (
        read_table(spark, sf_dir, name) for name in ("benchmark", "documents")
    )
    return decontamination.remove_contaminated(docs, benchmark_df, original_df)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece and return ``doc_id``, EOS-terminated ``ids`` and ``n_tokens``.

    A null or empty text encodes to the EOS id alone.
    """
    encoded_df = pieces.encode(
        docs, pieces.SentencePieceModel(resolve_tokenizer_path(PIECE_VOCABULARY))
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    (_, first_stage), *remaining_stages = STAGES
    docs = materialize(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs
