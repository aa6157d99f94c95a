"""Encode and decode text with a SentencePiece BPE model (Kudo and Richardson, 2018).

Adjacent symbol pairs are held in a priority queue, ordered by the score of the merged piece. Texts are first split
into words at boundaries that no vocabulary piece spans, so each worker can cache the encoding of repeated words.
In every Arrow batch, all newly encoded words are validated against the sentencepiece library. Any mismatch fails
the job, so the returned ids always match the library's.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import SentencePieceProcessor

from nearkin.llm.frames import with_struct_fields
from nearkin.llm.workers import WordCache, WorkerLocal, map_texts, read_vocabulary

ID_TYPE = np.dtype("<i4")
# Latin letters, including accented ones. Normalized text represents a space as U+2581.
LATIN = "A-Za-zÀ-ÖØ-öø-ʯḀ-ỿ"
# Split patterns for normalized text, finest first: before spaces and around Latin runs, before spaces, or no split.
SPLIT_PATTERNS = (f"▁*(?:[{LATIN}]+|[^▁{LATIN}]+)|▁+", "▁*[^▁]+|▁+", "(?s).+")
# Appending this normalizer_spec to a serialized model disables the character map, dummy prefix and trimming.
NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
LISTS_PER_SLICE = 256


def encode_texts(
    docs: DataFrame,
    model_path: str,
    *,
    text_column: str = "text",
    add_markers: bool = True,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add `token_ids` and their count `n_tokens`, including the BOS and EOS ids if `add_markers` is set.

    The ids are an `array<int>` or, if `packed`, a binary of little-endian 32-bit integers as read by training data
    loaders. `round_trip` also adds `decoded`, as `decode_ids` would, without a second pass.

    Null or empty text yields only the markers, and text is never truncated. Rows are encoded independently, so
    duplicates and nulls in other columns are preserved, and empty input gives empty output. Existing columns with
    the output names are replaced. Each worker's cache is bounded in bytes, regardless of word length.
    """
    encoders = WorkerLocal(
        docs.sparkSession, PieceEncoder, read_vocabulary(docs.sparkSession, model_path)
    )

    def encode(texts: list[str]) -> pa.Array:
        encoder = encoders.get()
        ids = encoder.encode_checked(texts, add_markers)
        fields = {
            "token_ids": (
                pa.array([row.tobytes() for row in ids])
                if packed
                else pa.array(ids, pa.list_(pa.int32()))
            ),
            "n_tokens": pa.array(map(len, ids), pa.int64()),
        }
        if round_trip:
            fields["decoded"] = pa.array(
                [_decode(encoder.library, row) for row in ids], pa.string()
            )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    result_type = (
        f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
        + ", decoded string" * round_trip
    )
    return with_struct_fields(docs, map_texts(encode, result_type, text_column))


def decode_ids(
    docs: DataFrame, model_path: str, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode an `array<int>` of token ids into a `decoded` text column.

    BOS, EOS and null ids are skipped, a null array decodes to null, and an out-of-vocabulary id fails the job.
    Arrays are decoded independently and never truncated, so duplicates are preserved and empty input gives empty
    output. An existing `decoded` column is replaced.
    """
    processors = WorkerLocal(
        docs.sparkSession, _load_model, read_vocabulary(docs.sparkSession, model_path)
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = processors.get()
        for batch in batches:
            for start in range(0, len(batch), LISTS_PER_SLICE):
                id_lists = batch[start : start + LISTS_PER_SLICE]
                texts = [
                    _decode(processor, np.asarray(ids.values)) if ids.is_valid else None
                    for ids in id_lists
                ]
                yield pa.array(texts, pa.string())

    return docs.withColumn(
        "decoded", decode(array_compact(ids_column).cast("array<int>"))
    )


def merge_symbols(word: str, costs: Mapping[str, float]) -> list[str]:
    """Apply BPE merges to a word, always taking the lowest-cost adjacent pair and the leftmost on ties.

    Each symbol is stored at the index of its first character. Pairs invalidated by an earlier merge stay in the
    heap and are skipped when popped (lazy deletion).
    """
    symbols = [*word, ""]
    previous = list(range(-1, len(word)))
    heap = [
        (costs[pair], left, pair)
        for left, pair in enumerate(map(add, word, word[1:]))
        if pair in costs
    ]
    heapify(heap)
    while heap:
        _, left, piece = heappop(heap)
        right = left + len(symbols[left])
        if not symbols[right] or symbols[left] + symbols[right] != piece:
            continue
        symbols[left], symbols[right] = piece, ""
        prev_index = previous[left]
        next_index = left + len(piece)
        previous[next_index] = left
        if left and (pair := symbols[prev_index] + piece) in costs:
            heappush(heap, (costs[pair], prev_index, pair))
        if symbols[next_index] and (pair := piece + symbols[next_index]) in costs:
            heappush(heap, (costs[pair], left, pair))
    return list(filter(None, symbols))


class PieceEncoder:
    """Per-worker encoder for a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        self.library = processor = _load_model(model)
        vocab = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in range(processor.vocab_size())
        }
        regular = {
            piece: piece_id
            for piece, piece_id in vocab.items()
            if not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_byte(piece_id)
            )
        }
        self._costs = {
            piece: -processor.get_score(piece_id) for piece, piece_id in regular.items()
        }
        self._pieces = {
            piece: _pack_int32(piece_id) for piece, piece_id in regular.items()
        }
        self._bytes = {
            int(piece[1:-1], 16): piece_id
            for piece, piece_id in vocab.items()
            if processor.is_byte(piece_id)
        }
        self._cut = next(
            regex
            for regex in map(re.compile, SPLIT_PATTERNS)
            if all(map(regex.fullmatch, regular))
        ).findall
        self._words = WordCache(self._encode_word)
        self._unchecked: dict[str, bytes] = {}
        self._referee = _load_model(model + NO_NORMALIZATION)

    def encode_checked(self, texts: list[str], add_markers: bool) -> list[np.ndarray]:
        """Return each text's token ids, validating newly encoded words against the sentencepiece library."""
        markers = (self.library.bos_id(), self.library.eos_id())
        begin, end = (
            _pack_int32(marker) if add_markers and marker >= 0 else b""
            for marker in markers
        )
        encoded = [self._encode(text, begin, end) for text in texts]
        new_words, self._unchecked = self._unchecked, {}
        expected = self._referee.encode(list(new_words), num_threads=1)
        if (
            b"".join(new_words.values())
            != np.fromiter(chain.from_iterable(expected), ID_TYPE).tobytes()
        ):
            self._words.clear()
            raise ValueError(
                "the sentencepiece library gives other ids: this is not a plain merge-type model"
            )
        return encoded

    def _encode(self, text: str, begin: bytes, end: bytes) -> np.ndarray:
        words = self._cut(self.library.normalize(text))
        ids = np.frombuffer(
            b"".join([begin, *map(self._words.__getitem__, words), end]), ID_TYPE
        )
        if self._bytes:
            return ids
        # Without byte fallback, consecutive unknown characters collapse into a single UNK id.
        return ids[(ids != self.library.unk_id()) | (np.diff(ids, prepend=-1) != 0)]

    def _encode_word(self, word: str) -> bytes:
        pieces = [
            self._pieces.get(symbol) or self._spell_out(symbol)
            for symbol in merge_symbols(word, self._costs)
        ]
        ids = self._unchecked[word] = b"".join(pieces)
        return ids

    def _spell_out(self, character: str) -> bytes:
        return b"".join(
            _pack_int32(self._bytes.get(byte, self.library.unk_id()))
            for byte in character.encode()
        )


def _load_model(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _pack_int32(number: int) -> bytes:
    return struct.pack("<i", number)


def _decode(processor: SentencePieceProcessor, ids: np.ndarray) -> str:
    return processor.decode(ids.tolist()) if len(ids) else ""
