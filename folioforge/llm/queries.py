"""Predefined corpus queries over a directory of input tables stored as ``<name>.parquet``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.llm import (
    context_mixing,
    decontamination,
    embedding_dedup,
    language_id,
    line_dedup,
    pieces,
    quality,
    simhash,
    unigram,
    vector_codes,
    vectors,
    whitening,
)
from folioforge.llm.merges import resolve_tokenizer_path
from folioforge.llm.text import assign_fold
from folioforge.llm.token_counts import count_tokens
from folioforge.operators.skew import lookup
from folioforge.sources.scratch import materialize, release

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 512-token context."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to benchmark items when they contain 80%+ of the item's five-word shingles."""
    return decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = pieces.SentencePieceModel(
        resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return pieces.round_trip(
        read_table(spark, data_dir, "documents"), model
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS bigint) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one ``held_out`` fold of five from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 5) == 0
    predictions = language_id.predict_languages(
        docs, language_id.fit(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's context-mixing log10 probability and its unigram ``base_score``.

    One fold of seven is marked ``held_out`` and excluded from training both models. Rows that
    share an id, including null, are aggregated as one document under both models.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 7) == 2
    train_df = docs.filter(~held_out)
    mixing_scores = context_mixing.score(docs, context_mixing.fit(train_df))
    mixing_totals = mixing_scores.groupBy(F.col("doc_id").alias("mixed_id")).agg(
        F.expr("sum(score) AS score"),
        F.expr("sum(score) / sum(score / bits_per_byte) AS bits_per_byte"),
    )
    joined = unigram.score(docs, train_df).join(
        mixing_totals, F.expr("doc_id <=> mixed_id")
    )
    return joined.select(
        "doc_id", held_out.alias("held_out"), *joined.drop("mixed_id").columns[1:]
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines with 80%+ word-set similarity to an earlier line."""
    return line_dedup.deduplicate_lines(read_table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component at a Hamming distance of up to 4."""
    components = simhash.components(
        simhash.compute_fingerprints(read_table(spark, data_dir, "documents"))
    )
    return components.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents resembling those labelled good and non-toxic."""
    docs = read_table(spark, data_dir, "documents")
    trusted_df = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT (toxic <=> 1)"
    )
    return quality.score_quality(docs, quality.fit(docs, trusted_df))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite vector's top four whitened components.

    Vectors are first quantized to 256 steps per unit, and the model is fitted on the ``n`` distinct
    quantized vectors. ``deviation`` is exactly ``n`` squared times a vector's squared distance
    from their mean, or null if that overflows 64 bits.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id", vectors.quantize_embedding(256).alias("embedding")
    )
    distinct_vectors = materialize(quantized.select("embedding").distinct())
    model = whitening.fit(distinct_vectors, n_components=4)
    valid_vectors = vectors.filter_valid_vectors(distinct_vectors, len(model.mean))
    explode_sql = (
        "posexplode(CAST(embedding AS array<decimal(28, 0)>)) AS (cell, value)"
    )
    totals_sql = ", ".join(
        f"'{total}'"
        for total in vectors.collect_cell_sums(valid_vectors.selectExpr(explode_sql))
    )
    release(distinct_vectors)
    diffs_sql = f"""zip_with(embedding, try_cast(array({totals_sql}) AS array<bigint>),
        (x, total) -> try_subtract(try_multiply(x, {model.n_rows}L), total))"""
    deviation_sql = f"aggregate({diffs_sql}, 0L, (so_far, gap) -> try_add(so_far, try_multiply(gap, gap)))"
    variance_ratios = F.lit((model.variances / model.total_variance).tolist()).cast(
        "array<double>"
    )
    return (
        whitening.whiten(quantized, model)
        .selectExpr("vec_id", f"{deviation_sql} AS deviation", "whitened")
        .selectExpr("vec_id", "deviation", "posexplode(whitened) AS (place, whitened)")
        .select(
            "vec_id",
            F.expr("place + 1 AS component"),
            F.expr(f"{model.n_rows}L AS n"),
            "deviation",
            "whitened",
            F.get(variance_ratios, "place").alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at cosine similarity >= 0.93, and its component."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicates(
        embeddings, min_cosine=0.93, within="label"
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each finite vector as a four-byte code and report its reconstruction error.

    Vectors are first quantized to 1,024 steps per unit. ``label_error`` is the total error per
    label, with all null labels treated as one group.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id",
        F.struct("label").alias("label"),
        vectors.quantize_embedding(1024).alias("embedding"),
    )
    codebooks = vector_codes.fit(quantized, n_parts=4, n_entries=256, rounds=4)
    encoded = materialize(vector_codes.encode(quantized, codebooks).drop("embedding"))
    label_errors = encoded.groupBy("label").agg(
        F.expr("if(count(error) = count(*), try_sum(error), NULL) AS label_error")
    )
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel()))
    return lookup(encoded, label_errors, ["label"]).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{hashlib.sha256(serialized_codebooks.encode()).hexdigest()}' AS codebooks_sha256",
    )
