"""Tests that priority-queue BPE merging produces the same token IDs as the sentencepiece library."""

from __future__ import annotations

import struct
import sys
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from nearkin.llm import sentence_pieces
from nearkin.llm.reports import PIECE_MODEL, resolve_tokenizer_path
from nearkin.llm.sentence_pieces import (
    PieceEncoder,
    decode_ids,
    encode_texts,
    merge_symbols,
)
from nearkin.llm.workers import ENTRY_BYTES, WordCache
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    create_edge_case_df,
    make_edge_case_rows,
    generate_unspaced_texts,
)


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def encoder(model_path):
    return PieceEncoder(Path(model_path).read_bytes())


def test_merges_lowest_cost_pair_first_with_leftmost_tiebreak():
    assert merge_symbols("abc", {"ab": 2.0, "bc": 1.0}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 1.0}) == ["aa", "a"]
    assert merge_symbols("aaaaa", {"aa": 2.0, "aaa": 1.0}) == ["aaa", "aa"]


@settings(max_examples=500, deadline=None, database=None)
@given(st.text() | st.text(" ▁\n\tthein.,'é1"))
def test_encoding_matches_sentencepiece(encoder, library, text):
    assert encoder.encode_checked([text], add_markers=False)[
        0
    ].tolist() == library.encode(text)


def test_raises_when_merges_differ_from_sentencepiece(model_path, monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda word, costs: list(word)
    )
    with pytest.raises(ValueError, match="gives other ids"):
        PieceEncoder(Path(model_path).read_bytes()).encode_checked(
            ["the word"], add_markers=False
        )


def test_full_cache_evicts_newer_half():
    cache = WordCache(str.upper, capacity=4 * (ENTRY_BYTES + 2 * sys.getsizeof("a")))
    assert [cache[word] for word in "abcdefa"] == list("ABCDEFA")
    assert list(cache) == ["a", "b", "f"]


def test_cache_stays_within_byte_capacity():
    cache = WordCache(str.encode, capacity=100_000)
    for i in range(5_000):
        word = f"{i}" + "寿" * (i % 300)
        assert cache[word] == word.encode()
    assert (
        0
        < sum(map(sys.getsizeof, [*cache, *cache.values()]))
        < cache.n_bytes
        <= 100_000
    )


def test_encodes_long_unspaced_texts_without_caching(model_path, library):
    encoder = PieceEncoder(Path(model_path).read_bytes())
    texts = generate_unspaced_texts()
    assert [
        ids.tolist() for ids in encoder.encode_checked(texts, add_markers=False)
    ] == library.encode(texts)
    assert not encoder._words and not encoder._unchecked


def test_encodes_and_decodes_edge_case_rows_without_truncation(
    spark, model_path, library
):
    docs_df = create_edge_case_df(spark)
    decoded_df = decode_ids(encode_texts(docs_df, model_path), model_path)
    encoded = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [(doc_id, ids, len(ids), library.decode(ids)) for doc_id, ids in encoded]
    assert_rows_equal(
        decoded_df.select("doc_id", "token_ids", "n_tokens", "decoded"), expected
    )
    assert_columns_preserved(decoded_df, docs_df, ["token_ids", "n_tokens", "decoded"])


def test_packs_ids_and_round_trips_in_one_pass(spark, model_path, library):
    texts = ["  two  spaces\n寿司 \U0001f63a", ""]
    encoded_df = encode_texts(
        documents(spark, texts),
        model_path,
        add_markers=False,
        packed=True,
        round_trip=True,
    )
    expected = [
        (struct.pack(f"<{len(ids)}I", *ids), text)
        for ids, text in zip(library.encode(texts), texts)
    ]
    assert [
        (bytes(row["token_ids"]), row["decoded"])
        for row in sorted(encoded_df.collect())
    ] == expected


def test_decode_skips_null_ids_and_propagates_null_arrays(spark, model_path, library):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, *library.encode("hi"), 2],)], "token_ids array<int>"
    )
    assert_rows_equal(
        decode_ids(ids_df, model_path).select("decoded"), [(None,), ("",), ("hi",)]
    )


def test_handles_empty_input(spark, model_path):
    assert decode_ids(
        encode_texts(documents(spark, []), model_path), model_path
    ).isEmpty()
