"""Format conversations as training text with a loss mask, using a declarative template.

Conversations are split into parts of consecutive turn numbers, so no row or task has to hold a
very long conversation. For each part, the template's state machine is run from every possible
state, and the results are composed in order to validate the whole conversation. Everything runs
as native Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioforge.operators.skew import lookup

TURNS_PER_PART = 1024
# Sink state entered on a turn that the template does not allow. It has no outgoing transitions.
INVALID = "invalid"


@dataclass(frozen=True)
class Role:
    """A role's delimiters, and whether its text and closing delimiter count toward the loss."""

    opener: str
    closer: str
    loss: bool = False
    closer_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and a state machine that defines the allowed role order.

    ``transitions`` maps each state and allowed role to the next state. Its first key is the
    initial state. A role missing from ``roles`` is rendered with its name between the first two
    ``other`` markers. ``reserved`` lists additional control strings that must be escaped in text.
    """

    roles: Mapping[str, Role]
    transitions: Mapping[str, Mapping[str, str]]
    accepting: Collection[str]
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    reserved: Collection[str] = ("<s>",)

    def __post_init__(self) -> None:
        controls = self.control_strings
        forbidden = {control[:1] for control in controls} | {"\\"}
        if any(len(c) < 2 or c[0] == "\\" or forbidden & set(c[1:]) for c in controls):
            raise ValueError(
                "A control string needs two characters, no backslash, "
                "and no character after its first that begins a control string."
            )
        openers = [self.other[0], *(role.opener for role in self.roles.values())]
        if len(set(openers)) < len(openers):
            raise ValueError("Each role needs an opener of its own.")

    @property
    def control_strings(self) -> list[str]:
        """All markers and reserved strings that are escaped in turn text."""
        markers = [
            marker
            for role in self.roles.values()
            for marker in (role.opener, role.closer)
        ]
        return sorted({*markers, *self.other, *self.reserved})

    def escape(self, text: Column) -> Column:
        """Add a backslash after each backslash and after each control string's first character."""
        pattern = "|".join(map(re.escape, ["\\", *self.control_strings]))
        return F.regexp_replace(text, f"(?s)(?={pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes added by ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with a ``role`` and ``text``."""
        openers = [self.other[0], *(role.opener for role in self.roles.values())]

        def strip_markers(raw_turn: Column, opener: str, closer: str) -> Column:
            return raw_turn.substr(
                F.lit(len(opener) + 1), F.length(raw_turn) - len(opener + closer)
            )

        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        def parse_turn(raw_turn: Column) -> Column:
            role_and_text = F.split(
                strip_markers(raw_turn, *self.other[::2]), re.escape(self.other[1])
            )
            result = build_turn(
                self.unescape(F.get(role_and_text, 0)), F.get(role_and_text, 1)
            )
            for name, role in self.roles.items():
                role_turn = build_turn(
                    F.lit(name), strip_markers(raw_turn, role.opener, role.closer)
                )
                result = F.when(raw_turn.startswith(role.opener), role_turn).otherwise(
                    result
                )
            return result

        raw_turns = F.split(formatted, f"(?={'|'.join(map(re.escape, openers))})")
        return F.transform(F.array_remove(raw_turns, ""), parse_turn)


INSTRUCT = ChatTemplate(
    roles={
        "system": Role("[SYSTEM]", "[/SYSTEM]"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[REPLY]", "</s>", loss=True),
        "tool": Role("[TOOL]", "[/TOOL]"),
    },
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    accepting=("answered",),
)


@dataclass(frozen=True)
class FormattedChats:
    """Formatted conversations and their turn-order validation results."""

    parts: DataFrame
    """Columns: ``conv_id``, ``part``, ``segments`` (``text``, ``loss``) and the full ``text``."""

    verdicts: DataFrame
    """Columns: ``conv_id``, the state machine's ``end_state``, and whether it is ``valid``."""

    def valid_parts(self) -> DataFrame:
        """Return the parts of conversations that passed validation."""
        return lookup(
            self.parts, self.verdicts.filter("valid"), ["conv_id"], "left_semi"
        )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    turns_per_part: int = TURNS_PER_PART,
) -> FormattedChats:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, ignoring other columns.

    A null text or role is treated as an empty string. Rows with the same turn number, including
    duplicates, are all kept and sorted by role, then text. Null turn numbers sort last. Rows with
    a null ``conv_id`` form a single conversation. Invalid conversations are also formatted, and
    empty input produces no rows.
    """
    null_turn_part = 2**63 - 1
    sorted_turns = (
        turns.selectExpr(
            "conv_id",
            f"coalesce(turn div {turns_per_part}, {null_turn_part}) AS part",
            "struct(turn, coalesce(role, '') AS role, coalesce(text, '') AS text) AS said",
        )
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("said")).alias("turns"))
    )
    segments = F.flatten(
        F.transform("turns", lambda turn: _build_segments(turn, template))
    )
    parts = sorted_turns.select("conv_id", "part", segments.alias("segments"))
    return FormattedChats(
        parts.withColumn("text", F.concat_ws("", "segments.text")),
        _validate_turn_order(sorted_turns, template),
    )


def _build_segments(turn: Column, template: ChatTemplate) -> Column:
    def make_segment(text: Column | str, loss: bool = False) -> Column:
        return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))

    opener, separator, closer = template.other
    text = template.escape(turn["text"])
    role_header = F.concat(
        F.lit(opener), template.escape(turn["role"]), F.lit(separator)
    )
    result = F.array(
        make_segment(role_header), make_segment(text), make_segment(closer)
    )
    for name, role in template.roles.items():
        role_segments = F.array(
            make_segment(role.opener),
            make_segment(text, role.loss),
            make_segment(role.closer, role.closer_loss),
        )
        result = F.when(turn["role"] == name, role_segments).otherwise(result)
    return result


def _validate_turn_order(sorted_turns: DataFrame, template: ChatTemplate) -> DataFrame:
    targets = [
        state for edges in template.transitions.values() for state in edges.values()
    ]
    states = list(dict.fromkeys([*template.transitions, *targets, INVALID]))

    def apply_transition(state: Column, role: Column) -> Column:
        next_state = F.lit(states.index(INVALID))
        for source, edges in template.transitions.items():
            for role_name, target in edges.items():
                is_match = (state == states.index(source)) & (role == role_name)
                next_state = F.when(is_match, states.index(target)).otherwise(
                    next_state
                )
        return next_state

    state_ids = F.sequence(F.lit(0), F.lit(len(states) - 1))
    outcomes = F.transform(
        state_ids, lambda state: F.aggregate("turns.role", state, apply_transition)
    )
    part_outcomes = F.sort_array(
        F.collect_list(F.struct("part", outcomes.alias("outcomes")))
    )
    end_state_id = F.aggregate(
        part_outcomes, F.lit(0), lambda state, part: part["outcomes"][state]
    )
    return (
        sorted_turns.groupBy("conv_id")
        .agg(F.lit(states)[end_state_id].alias("end_state"))
        .withColumn("valid", F.col("end_state").isin(*template.accepting))
    )
