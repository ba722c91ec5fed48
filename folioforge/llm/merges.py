"""Vectorized byte-pair encoding (BPE) merges, shared by both tokenizers."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable

import numpy as np
import pandas as pd

from folioforge.llm.batches import lengths_to_offsets, concat_ranges

# Vectorized merging takes one pass per merge, which is quadratic in word length. Words with more
# symbols than this use a priority queue, which applies the same merges in the same order.
LONG_WORD_THRESHOLD = 256

_NO_RULE, _STALE = -1, -2
_MERGED_SYMBOL = -1
_NO_MERGE_RANK = 1 << 62


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class MergeTable:
    """BPE merge rules ``(left, right, merged, rank)`` over symbol ids, applied lowest rank first."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]) -> None:
        left, right, self.products, ranks = (
            np.array(list(rules), np.int64).reshape(-1, 4).T.copy()
        )
        self.pairs = pd.Index(left << 32 | right)
        self.priorities = np.append(ranks << 32, _NO_MERGE_RANK)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to a ragged array of words until no adjacent pair has a rule."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        is_short = (lengths > 1) & (lengths <= LONG_WORD_THRESHOLD)
        self._merge_together(symbols, offsets[:-1][is_short], lengths[is_short])
        if len(long_words := np.flatnonzero(lengths > LONG_WORD_THRESHOLD)):
            rule_values = zip(self.priorities.tolist(), self.products.tolist())
            rules = dict(zip(self.pairs.tolist(), rule_values))
            for start, end in zip(offsets[long_words], offsets[long_words + 1]):
                symbols[start:end] = _merge_by_queue(symbols[start:end].tolist(), rules)
        remaining = np.flatnonzero(symbols != _MERGED_SYMBOL)
        return symbols[remaining], np.searchsorted(remaining, offsets)

    def _merge_together(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge words in place, applying each word's leftmost lowest-rank merge on every pass.

        ``positions`` indexes the symbols of unfinished words, and ``rule_ids`` holds the rule that
        merges each symbol with the next. Adding the position to the rank lets a single segmented
        minimum find the pair.
        """
        positions = concat_ranges(starts, lengths)
        rule_ids = np.full(len(positions), _STALE)
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            rule_ids[offsets[1:] - 1] = _NO_RULE
            stale = np.flatnonzero(rule_ids == _STALE)
            pairs = symbols[positions[stale]] << 32 | symbols[positions[stale + 1]]
            rule_ids[stale] = self.pairs.get_indexer(pairs)

            best = np.minimum.reduceat(
                self.priorities[rule_ids] + np.arange(len(rule_ids)), offsets[:-1]
            )
            has_merge = best < _NO_MERGE_RANK
            left = best[has_merge] & 0xFFFFFFFF
            symbols[positions[left]] = self.products[rule_ids[left]]
            symbols[positions[left + 1]] = _MERGED_SYMBOL
            rule_ids[left] = rule_ids[left - 1] = _STALE

            is_active = np.repeat(has_merge, lengths)
            is_active[left + 1] = False
            positions = positions[is_active]
            rule_ids = rule_ids[is_active]
            lengths = lengths[has_merge] - 1


def _merge_by_queue(word: list[int], rules: dict[int, tuple[int, int]]) -> list[int]:
    next_pos = list(range(1, len(word) + 1))
    prev_pos = list(range(-1, len(word)))

    def get_rule(left: int) -> tuple[int, int] | None:
        if left < 0 or next_pos[left] == len(word):
            return None
        return rules.get(word[left] << 32 | word[next_pos[left]])

    queue = [
        (rule[0], left, rule) for left in range(len(word)) if (rule := get_rule(left))
    ]
    heapq.heapify(queue)
    while queue:
        _, left, rule = heapq.heappop(queue)
        if get_rule(left) is not rule:
            continue
        right = next_pos[left]
        word[left], word[right] = rule[1], _MERGED_SYMBOL
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for pos in (prev_pos[left], left):
            if rule := get_rule(pos):
                heapq.heappush(queue, (rule[0], pos, rule))
    return word
