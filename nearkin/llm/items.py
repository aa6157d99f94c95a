"""Normalize benchmark item texts and batch the items into blocks small enough to broadcast."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from nearkin.llm.columns import null_to_empty

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NORMALIZATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
# Target size of the item text in one block. For prose, a worker's automaton uses up to 70 times as much memory.
BLOCK_BYTES = 4 << 20
# Items are never split across blocks, so this caps how much a single item can add to a block.
MAX_ITEM_BYTES = 16 << 20

# An item id and its distinct texts, each passed through `normalize_text`.
# A plain tuple, so that executors can deserialize it without this package.
Item = tuple[Any, list[bytes]]


def normalize_text(text: str) -> bytes:
    """Encode the text as UTF-8, lowercase ASCII letters and replace each word separator with a space."""
    return text.encode().translate(NORMALIZATION_TABLE)


def iter_item_blocks(
    items: DataFrame, id_column: str, text_column: str, block_bytes: int
) -> Iterator[list[Item]]:
    """Yield at least one block of items, ordered by id with nulls last. Fetches one partition at a time."""
    distinct_texts = (
        items.select(id_column, null_to_empty(text_column))
        .toDF("id", "text")
        .distinct()
    )
    block: list[Item] = []
    buffered_bytes = 0
    for item_id, item_rows in groupby(
        distinct_texts.orderBy(asc_nulls_last("id")).toLocalIterator(),
        lambda row: row["id"],
    ):
        texts, item_bytes = [], 0
        for row in item_rows:
            texts.append(normalize_text(row["text"]))
            item_bytes += len(texts[-1]) + 1
            if item_bytes > MAX_ITEM_BYTES:
                raise ValueError(
                    f"item {item_id!r} has more than {MAX_ITEM_BYTES} bytes of text"
                )
        if block and buffered_bytes + item_bytes > block_bytes:
            yield block
            block, buffered_bytes = [], 0
        block.append((item_id, texts))
        buffered_bytes += item_bytes
    yield block
