"""Round-trip audit to verify that chat formatting neither drops nor leaks content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.llm.chat_format import INSTRUCT, ChatTemplate, format_chats


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Compute per-conversation digests of the parsed turns and the segments included in the loss.

    Null and duplicate rows are handled as in ``format_chats``, whose validation columns are
    appended after the digests.
    """
    chats = format_chats(turns, template)
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed_parts = chats.parts.select(
        "conv_id",
        F.struct(
            "part",
            template.parse(F.col("text")).alias("turns"),
            template.unescape(F.concat_ws("", loss_texts)).alias("learned"),
        ).alias("read"),
        F.length("text").alias("n_chars"),
    )
    # Partial SHA-256 digests cannot be combined, so only this step needs one row per conversation.
    conversations = parsed_parts.groupBy("conv_id").agg(
        F.expr("sort_array(collect_list(read)) AS parts"),
        F.expr("sum(n_chars) AS formatted_chars"),
    )
    lines_expr = (
        r"transform(flatten(parts.turns), t -> concat(t.role, '\n', t.text, '\n'))"
    )
    digests = conversations.selectExpr(
        "conv_id",
        "bigint(size(flatten(parts.turns))) AS n_turns",
        f"sha2(concat_ws('', {lines_expr}), 256) AS turns_sha256",
        "bigint(length(concat_ws('', parts.learned))) AS loss_chars",
        "sha2(concat_ws('', parts.learned), 256) AS loss_sha256",
        "formatted_chars",
    )
    validation_results = chats.verdicts.withColumnRenamed("conv_id", "judged_id")
    return digests.join(validation_results, F.expr("conv_id <=> judged_id")).drop(
        "judged_id"
    )
