"""Align two tokenizations of the same texts, one batch at a time within a task.

Texts are split into words at boundaries that no token of either vocabulary can span. Words missing from the worker's
cache are encoded with the native tokenizer libraries, and a text's alignment is the concatenation of its words'.
"""

from __future__ import annotations

import re
import string
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from nearkin.llm.sentence_pieces import NO_NORMALIZATION
from nearkin.llm.token_counts import WHITE_SPACE, require_byte_level

# Memory limit for each worker's cache of aligned words.
KNOWN_BYTES = 32 << 20
# Each tokenizer call has an overhead of a word or two, but SentencePiece slows down on long inputs.
WORDS_PER_CALL = 32


class Vocabularies(NamedTuple):
    """The contents of the `tokenizers` JSON file for tokenizer A and the SentencePiece model for tokenizer B."""

    a: str
    b: bytes

    def checked(self) -> Vocabularies:
        """Validate that A is byte-level BPE and both vocabularies have a token for every byte, then return self."""
        tokenizer = Tokenizer.from_str(self.a)
        model = SentencePieceProcessor(model_proto=self.b)
        require_byte_level(tokenizer)
        if not all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        ):
            raise ValueError("added tokens that are not special are not supported")
        alphabet = pre_tokenizers.ByteLevel.alphabet()
        if None in map(tokenizer.token_to_id, alphabet) or not model.is_byte(
            model.piece_to_id("<0xFF>")
        ):
            raise ValueError("both vocabularies need a token for every byte")
        return self


class Alignment(NamedTuple):
    """A text's ordered links (packed as `a_id << 32 | b_id`), token groups (`a1,a2|b1;a3|b2`) and A token count."""

    links: np.ndarray
    groups: str
    n_a: int


class Aligner:
    """Per-worker token aligner that holds the tokenizers for both `Vocabularies` and a cache of aligned words."""

    def __init__(self, a: str, b: bytes):
        self._a = tokenizer = Tokenizer.from_str(a)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._b = model = SentencePieceProcessor(model_proto=b + NO_NORMALIZATION)
        self._normalize = SentencePieceProcessor(model_proto=b).normalize
        pieces = [
            _piece_bytes(model, piece_id) for piece_id in range(model.vocab_size())
        ]
        # Tokens in a byte-level vocabulary have one character per byte.
        self._a_sizes = np.array(
            [
                len(tokenizer.id_to_token(token_id))
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )
        self._b_sizes = np.array(list(map(len, pieces)))
        self._is_seam = _build_boundary_table(pieces)
        self.known = self._align_words(pa.array([], pa.binary()))

    def align(self, texts: list[str]) -> list[Alignment]:
        """Align each text with a space prepended. Empty texts and texts altered by B's normalization get no tokens."""
        prefixed = pa.array(
            [f" {text}" if self._is_spelled(text) else "" for text in texts],
            pa.binary(),
        )
        content, text_offsets = _to_bytes_and_offsets(prefixed)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1], is_boundary[text_offsets] = (
            self._is_seam[content[:-1], content[1:]],
            True,
        )
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = self._look_up(_to_binary_array(content, word_offsets))

        text_starts = np.searchsorted(word_offsets, text_offsets).astype(np.int32)
        links = np.split(
            np.asarray(words["links"].values),
            np.asarray(words["links"].offsets)[text_starts[1:-1]],
        )
        n_a = np.diff(np.r_[0, np.cumsum(words["n_a"])][text_starts])
        return list(
            map(
                Alignment,
                links,
                _join_segments(words["groups"], text_starts, ";").to_pylist(),
                n_a.tolist(),
            )
        )

    def _is_spelled(self, text: str) -> bool:
        return (
            text != ""
            and "▁" not in text
            and self._normalize(text) == f" {text}".replace(" ", "▁")
        )

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return each word's alignment. A full cache evicts its newer half, since common words tend to appear early."""
        n_cached = len(self.known)
        encoded = pa.concat_arrays([self.known["word"], words]).dictionary_encode()
        self.known = pa.concat_batches(
            [self.known, self._align_words(encoded.dictionary[n_cached:])]
        )
        rows = self.known.drop_columns("word").take(encoded.indices[n_cached:])
        while self.known.nbytes > KNOWN_BYTES:
            self.known = self.known[: len(self.known) // 2]
        return rows

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        """Return (word, links, groups, n_a). Adjacent words are encoded in one call where no token can span them."""
        content, offsets = _to_bytes_and_offsets(words)
        is_chunk_boundary = np.ones(len(offsets), bool)
        is_chunk_boundary[1:-1] = ~self._is_seam[
            content[offsets[1:-1] - 1], content[offsets[1:-1]]
        ]
        is_chunk_boundary[::WORDS_PER_CALL] = True
        chunks = (
            _to_binary_array(content, offsets[is_chunk_boundary])
            .cast(pa.string())
            .to_pylist()
        )
        a_lists = (
            self._a.encode(chunk, add_special_tokens=False).ids for chunk in chunks
        )
        b_lists = (self._b.encode(chunk.replace(" ", "▁")) for chunk in chunks)
        a_ids, b_ids = (
            np.fromiter(chain.from_iterable(lists), np.int64)
            for lists in (a_lists, b_lists)
        )

        a_ends = np.cumsum(self._a_sizes[a_ids])
        b_ends = np.cumsum(self._b_sizes[b_ids])
        link_ends, end_counts = np.unique(np.r_[a_ends, b_ends], return_counts=True)
        links = (
            a_ids[np.searchsorted(a_ends, link_ends)] << 32
            | b_ids[np.searchsorted(b_ends, link_ends)]
        )
        group_ends = link_ends[end_counts == 2]
        sides = [
            _join_segments(
                pa.array(ids).cast(pa.string()),
                _count_ends_up_to(ends, np.r_[0, group_ends]),
                ",",
            )
            for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))
        ]
        columns = {
            "word": words,
            "links": pa.ListArray.from_arrays(
                _count_ends_up_to(link_ends, offsets), links
            ),
            "groups": _join_segments(
                pc.binary_join_element_wise(*sides, "|"),
                _count_ends_up_to(group_ends, offsets),
                ";",
            ),
            "n_a": np.diff(_count_ends_up_to(a_ends, offsets)),
        }
        return pa.record_batch(columns)


def _piece_bytes(model: SentencePieceProcessor, number: int) -> bytes:
    piece = model.id_to_piece(number)
    return (
        bytes.fromhex(piece[3:-1])
        if model.is_byte(number)
        else piece.replace("▁", " ").encode()
    )


def _build_boundary_table(pieces: list[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs between which text can be split without changing either tokenization.

    A splits at the start of whitespace and between an ASCII letter and punctuation. B splits unless a piece contains
    the pair.
    """
    spaces = re.findall(f"[{WHITE_SPACE}]", "".join(map(chr, range(0x3001))))
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(string.whitespace.encode())] = True
    is_boundary[[space.encode()[-1] for space in spaces]] = False
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece)}:
        is_boundary[pair] = False
    return is_boundary


def _to_bytes_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the values and the zero-based offsets that delimit them."""
    concatenated = _join_segments(values, np.int32([0, len(values)]), b"")[0].as_py()
    return np.frombuffer(concatenated, np.uint8), np.r_[
        0, np.cumsum(pc.binary_length(values))
    ].astype(np.int32)


def _to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )


def _count_ends_up_to(ends: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(ends, offsets, "right").astype(np.int32)


def _join_segments(
    values: pa.Array, offsets: np.ndarray, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), separator)
