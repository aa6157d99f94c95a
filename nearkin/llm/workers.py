"""Apply Python functions to texts in Arrow batches with bounded memory."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from nearkin.llm.columns import null_to_empty
from nearkin.sources.files import read_file

# Bytes of text that a worker converts to Python strings at a time. A longer text is still converted whole.
SLICE_BYTES = 2 << 20
# Maximum size of a vocabulary file sent to the workers.
MAX_VOCABULARY_BYTES = 64 << 20
# Memory limit for a worker's word cache, and the overhead per entry on top of its word and result.
MEMO_BYTES, ENTRY_BYTES = 80 << 20, 48
# Longer strings, such as whole texts in a script without spaces, rarely repeat.
MAX_CACHED_WORD_LENGTH = 64

Tool = TypeVar("Tool")


def map_texts(
    function: Callable[[list[str]], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply `function` to batches of texts, producing one value per text. Nulls are passed as empty strings."""

    @arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, batch_texts(batch))

    return map_batches(null_to_empty(text))


def batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    """Split non-null texts into batches of about `SLICE_BYTES`, preserving order."""
    _, starts = np.unique(
        np.cumsum(pc.binary_length(texts)) // SLICE_BYTES, return_index=True
    )
    for start, end in pairwise([*starts, len(texts)]):
        yield texts[start:end].to_pylist()


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file. A path without a scheme is local to the driver; executors do not need access to it."""
    content = read_file(
        spark, path if ":/" in path else f"file://{os.path.abspath(path)}"
    )
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary: {len(content)} bytes")
    return content


class WorkerLocal(Generic[Tool]):
    """An object built lazily once per Python worker from plain broadcast values and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Tool], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Tool:
        state = self._shared.value
        if "tool" not in state:
            state["tool"] = self._build(*state["arguments"])
        return state["tool"]


class WordCache(dict):
    """Cache a function's results by word, using at most `capacity` bytes. Results must be numbers or bytes.

    A full cache evicts its newer half, since common words tend to appear early. Long words are never cached.
    """

    def __init__(self, compute: Callable[[str], Any], capacity: int = MEMO_BYTES):
        super().__init__()
        self.n_bytes = 0
        self._compute = compute
        self._capacity = capacity
        self._older_half = (0, 0)

    def __missing__(self, word: str) -> Any:
        result = self._compute(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = result
            self.n_bytes += ENTRY_BYTES + sys.getsizeof(word) + sys.getsizeof(result)
            if self.n_bytes <= self._capacity // 2:
                self._older_half = len(self), self.n_bytes
            elif self.n_bytes > self._capacity:
                n_retained, self.n_bytes = self._older_half
                while len(self) > n_retained:
                    self.popitem()
        return result

    def clear(self) -> None:
        super().clear()
        self.n_bytes, self._older_half = 0, (0, 0)
