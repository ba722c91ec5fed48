"""Tests for chat formatting: round trips, assistant-only loss masks and turn order validation.

All conversations here are synthetic.
"""

from __future__ import annotations

import random
import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from folioforge.llm.chat_audit import conversation_digests
from folioforge.llm.chat_format import INSTRUCT, Role, format_chats
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_no_python_udfs, sha256

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_segments_and_loss_flags(frame):
    rows = [(1, 1, "assistant", "a\\b</s>"), (1, 0, "user", "[INST]")]
    turns = frame(TURNS_SCHEMA, rows).withColumns(
        {"part": F.lit("own"), "segments": F.lit("own")}
    )
    chats = format_chats(turns)
    (part,) = chats.valid_parts().collect()
    assert part.text == r"[INST][\INST][/INST][REPLY]a\\b<\/s></s>"
    assert [segment.text for segment in part.segments if segment.loss] == [r"a\\b<\/s>"]
    assert_no_python_udfs(chats.valid_parts())


def test_arbitrary_texts_and_roles_round_trip(frame):
    rng = random.Random(1)
    fragments = [
        *INSTRUCT.control_strings,
        "\\",
        "\n",
        "[",
        "<",
        "/s>",
        "INST]",
        "$0",
        "\U0001f600",
    ]
    texts = [*EDGE_CASE_TEXTS, "</s>\\" * 100_000]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(500)]
    roles = ["user", "assistant", "system", "tool", None, "[SAYS]\\", "User"]
    rows = [(7, turn, rng.choice(roles), text) for turn, text in enumerate(texts, -100)]
    parts = format_chats(frame(TURNS_SCHEMA, rows), turns_per_part=64).parts.orderBy(
        "part"
    )
    parsed = parts.select(INSTRUCT.parse(F.col("text"))).collect()
    assert max(len(part[0]) for part in parsed) < 128
    expected = [(role or "", text or "") for *_, role, text in rows]
    assert [turn for part in parsed for turn in part[0]] == expected


def test_validates_all_role_sequences_across_parts(frame):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": None}
    sequences = ["".join(seq) for n in range(1, 6) for seq in product(roles, repeat=n)]
    rows = [
        (i, n, roles[r], "")
        for i, seq in enumerate(sequences)
        for n, r in enumerate(seq)
    ]
    validation_results = format_chats(
        frame(TURNS_SCHEMA, rows), turns_per_part=2
    ).verdicts
    assert dict(validation_results.drop("end_state").collect()) == {
        i: bool(re.fullmatch("s?ua([ut]a)*", seq)) for i, seq in enumerate(sequences)
    }


def test_handles_tied_turns_duplicates_and_null_keys(frame):
    messages = [(None, "last"), (0, "b"), (0, "a"), (0, "b")]
    chats = format_chats(
        frame(TURNS_SCHEMA, [(None, turn, "user", text) for turn, text in messages])
    )
    text = "".join(part.text for part in sorted(chats.parts.drop("conv_id").collect()))
    assert re.findall(r"\[INST\](\w+)", text) == ["a", "b", "b", "last"]
    assert chats.verdicts.collect() == [(None, "invalid", False)]


def test_empty_input_returns_no_rows(frame):
    chats = format_chats(frame(TURNS_SCHEMA, []))
    assert chats.parts.collect() == chats.verdicts.collect() == []


@pytest.mark.parametrize("opener", ["<<SYS>>", "#", "[INST]", "[a\\b]"])
def test_rejects_markers_that_cannot_round_trip(opener):
    with pytest.raises(ValueError):
        replace(INSTRUCT, roles={**INSTRUCT.roles, "system": Role(opener, "</s>")})


def test_round_trip_digests_match_input_turns(frame):
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]"]
    rows = [
        (1, 500 * n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)
    ]
    transcript = "".join(f"{role}\n{text or ''}\n" for *_, role, text in rows)
    loss_text = "".join(texts[1::2])
    digests = conversation_digests(frame(TURNS_SCHEMA, rows[::-1]))
    assert digests.first()[:5] == (
        1,
        len(rows),
        sha256(transcript),
        len(loss_text),
        sha256(loss_text),
    )
    assert_no_python_udfs(digests)
