"""Unigram model with add-one smoothing, used as the baseline for other language models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.llm.text import ascii_lower, words
from folioforge.operators.skew import lookup
from folioforge.sources.scratch import materialize

# The most frequent short words are broadcast. All other words use a shuffle join.
COMMON_WORDS = 1 << 18
_COMMON_WORD_BYTES = 64
# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""


def score(
    docs: DataFrame, training: DataFrame, common_words: int = COMMON_WORDS
) -> DataFrame:
    """Compute each ``doc_id``'s log10 probability ``base_score`` from the ``training`` counts.

    Tokens are the ASCII-lowercased words plus one end-of-text token. ``n_tokens`` is the document's
    token count, ``n_known`` is how many of those were seen in training, and ``train_tokens`` is the
    total training token count. Null or empty text has only the end-of-text token. Rows with the
    same id, including null, are aggregated as one document. If ``training`` is empty, every score
    is 0.
    """
    token_counts = materialize(
        _explode_tokens(training)
        .groupBy("token")
        .count()
        .groupBy(ascii_lower("token").alias("token"))
        .agg(F.sum("count").alias("seen"))
    )
    total_tokens, vocab_size = token_counts.selectExpr(
        "coalesce(sum(seen), 0)", "count(*)"
    ).first()
    common_tokens = (
        token_counts.filter(F.octet_length("token") <= _COMMON_WORD_BYTES)
        .orderBy(F.desc("seen"), "token")
        .limit(common_words)
        .selectExpr("token", "log10(seen + 1) AS log")
    )
    # Aggregate each document's common words map-side into a single row with a null token.
    doc_token_counts = (
        _explode_tokens(docs)
        .withColumn("token", ascii_lower("token"))
        .join(F.broadcast(common_tokens), "token", "left")
        .groupBy("doc_id", F.expr("if(log IS NULL, token, NULL) AS token"))
        .agg(F.expr("count(*) AS n"), F.expr("sum(log) AS common_logs"))
    )
    log_sum_sql = "sum(coalesce(common_logs, n * log10(seen + 1), 0))"
    return (
        lookup(doc_token_counts, token_counts, ["token"], "left")
        .groupBy("doc_id")
        .agg(
            F.expr("sum(n) AS n_tokens"),
            F.expr("sum(if(token IS NULL OR seen > 0, n, 0)) AS n_known"),
            F.expr(f"{total_tokens}L AS train_tokens"),
            F.expr(
                f"{log_sum_sql} - sum(n) * log10({total_tokens + vocab_size + 1}) AS base_score"
            ),
        )
    )


def _explode_tokens(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", F.explode(F.array_append(words("text"), _END_TOKEN)).alias("token")
    )
