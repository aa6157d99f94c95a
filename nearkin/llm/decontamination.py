"""Benchmark decontamination using a generalised suffix automaton (Blumer et al., 1987).

The automaton accepts every contiguous word sequence that occurs in a benchmark item. Streaming a document through it
gives the longest match ending at each word. A match counts as contamination if it reaches the minimum length or covers
a large enough fraction of one item. The coverage rule is what detects short items.

Documents are scanned once per block of items and are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import ArrayType, StructType

from nearkin.llm.frames import unique_column_name
from nearkin.llm.items import (
    BLOCK_BYTES,
    WORD_PATTERN,
    Item,
    iter_item_blocks,
    normalize_text,
)
from nearkin.llm.passes import with_scan_results
from nearkin.llm.workers import WorkerLocal

MIN_WORDS = 10
CONTAMINATION_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match bigint, "
    "spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>, clean_text string"
)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    min_coverage: float = 1.0,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find and remove passages that documents share with benchmark items.

    A match qualifies if it has at least `min_words` words or covers at least `min_coverage` of the item. Matching
    ignores ASCII case and word separators. These columns are added, replacing existing columns of the same name:

    * `n_words` and `n_hit`: the total word count and the number of words in qualifying matches;
    * `longest_match`: the length in words of the longest qualifying match with a single item, or 0;
    * `spans`: the matched ranges as word indices and code point offsets, zero-based and end-exclusive;
    * `item_ids`: the sorted ids of the matched items;
    * `clean_text`: the text with the spans removed. It is not rescanned for matches created by the removal.

    Texts are never truncated. A null or empty text has no words and is left unchanged. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. An item without words matches
    nothing. Rows of `items` that share an id, including null, form one item with several texts. If `items` is empty,
    all texts are left unchanged.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a run needs at least one word, and a coverage above 0 and up to 1"
        )
    schema = StructType.fromDDL(CONTAMINATION_SCHEMA).add(
        "item_ids", ArrayType(items.select(item_id_column).schema[0].dataType)
    )
    blocks = iter_item_blocks(items, item_id_column, item_text_column, block_bytes)
    finders = (
        WorkerLocal(docs.sparkSession, PassageFinder, block, min_words, min_coverage)
        for block in blocks
    )
    # Workers do not return uncontaminated texts, so keep a copy in case an output column replaces the text column.
    original_column = unique_column_name("_text", docs)
    state_columns = ["n_hit", "longest_match", "spans", "item_ids"]
    scanned = with_scan_results(
        docs.withColumn(original_column, col(text_column)),
        original_column,
        finders,
        schema,
        state_columns,
    )
    return scanned.withColumn(
        "clean_text", coalesce("clean_text", original_column)
    ).drop(original_column)


class SuffixAutomaton:
    """Word-level suffix automaton. Each state represents substrings with the same end positions; 0 is the root."""

    def __init__(self, sequences: Iterable[list[bytes]]):
        self.moves: list[dict[bytes, int]] = [{}]
        # Per state: the length in words of its longest substring, and its suffix link.
        self.lengths, self.links = [0], [-1]
        for words in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)

    def longest_matches(
        self, words: list[bytes], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, state, length) for the longest match ending at each word, if it reaches `min_length` words."""
        transitions = self.moves
        lengths = self.lengths
        suffix_links = self.links
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            if state := transitions[state].get(word, 0):
                length += 1
                if length >= min_length:
                    yield end, state, length

    def window_states(self, words: list[bytes], size: int) -> Iterator[int]:
        """Yield the state for each sliding window of `size` words in an accepted sequence."""
        state = 0
        for end, word in enumerate(words, 1):
            state = self.moves[state][word]
            if self.lengths[self.links[state]] >= size:
                state = self.links[state]
            if end >= size:
                yield state

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:
            return self._successor(last, word)
        state = last
        new_state = self._add_state({}, self.lengths[last] + 1, 0)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._successor(state, word)
        return new_state

    def _successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.lengths[state] + 1, self.links[target]
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state][word] == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], length: int, suffix_link: int
    ) -> int:
        self.moves.append(transitions)
        self.lengths.append(length)
        self.links.append(suffix_link)
        return len(self.moves) - 1


class PassageFinder:
    """Per-worker matcher for a block of items. A window is a word sequence of an item's minimum qualifying length."""

    def __init__(self, items: list[Item], min_words: int, min_coverage: float):
        sequences = [
            (item_index, text.split())
            for item_index, (_, texts) in enumerate(items)
            for text in texts
        ]
        self._ids = [item_id for item_id, _ in items]
        self._automaton = automaton = SuffixAutomaton(words for _, words in sequences)
        self._owners: dict[tuple[int, int], list[int]] = defaultdict(list)
        for item_index, words in sequences:
            size = min(
                min_words, max(1, math.ceil(round(min_coverage * len(words), 9)))
            )
            for state in set(automaton.window_states(words, size)):
                self._owners[size, state].append(item_index)
        self._shortest = min((size for size, _ in self._owners), default=min_words)

        # Per state: the windows that are suffixes of its longest substring.
        self._endings: list[tuple[tuple[int, int], ...]] = [()] * len(automaton.moves)
        for window in self._owners:
            self._endings[window[1]] += (window,)
        for state in sorted(
            range(1, len(automaton.moves)), key=automaton.lengths.__getitem__
        ):
            self._endings[state] += self._endings[automaton.links[state]]

    def examine(
        self, texts: list[str], previous_results: list[dict | None]
    ) -> Iterator[dict]:
        return map(self.find, texts, previous_results)

    def find(self, text: str, previous_result: dict | None = None) -> dict:
        previous_result = previous_result or {
            "longest_match": 0,
            "spans": [],
            "item_ids": [],
        }
        words = normalize_text(text).split()
        matched_windows = set()
        longest_match = previous_result["longest_match"]
        runs = [
            (span["first_word"], span["end_word"]) for span in previous_result["spans"]
        ]
        for end, state, length in self._automaton.longest_matches(
            words, self._shortest
        ):
            if windows := [
                window for window in self._endings[state] if window[0] <= length
            ]:
                matched_windows.update(windows)
                runs.append((end - max(windows)[0], end))
                longest_match = max(longest_match, length)
        spans = _merge_runs_into_spans(text, runs)
        item_indices = sorted(
            {
                item_index
                for window in matched_windows
                for item_index in self._owners[window]
            }
        )
        return {
            "n_words": len(words),
            "n_hit": sum(span["end_word"] - span["first_word"] for span in spans),
            "longest_match": longest_match,
            "spans": spans,
            "clean_text": _remove_spans(text, spans) if spans else None,
            "item_ids": previous_result["item_ids"]
            + [self._ids[item_index] for item_index in item_indices],
        }


def _merge_runs_into_spans(text: str, runs: list[tuple[int, int]]) -> list[dict]:
    """Merge overlapping or adjacent word ranges and add their character offsets in the text."""
    merged: list[list[int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    offsets = [word.span() for word in WORD_PATTERN.finditer(text)] if merged else []
    return [
        {
            "first_word": start,
            "end_word": end,
            "start": offsets[start][0],
            "end": offsets[end - 1][1],
        }
        for start, end in merged
    ]


def _remove_spans(text: str, spans: list[dict]) -> str:
    boundaries = [
        0,
        *(span[key] for span in spans for key in ("start", "end")),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
