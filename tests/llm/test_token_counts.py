"""Tests that token counts using the single-token fast path match the tokenizers library exactly."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from nearkin.llm.reports import BYTE_TOKENIZER, resolve_tokenizer_path
from nearkin.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    create_edge_case_df,
    make_edge_case_rows,
    generate_unspaced_texts,
)

SPACE_LIKE_CHARS = (
    "".join(filter(str.isspace, map(chr, range(0x3100)))) + "\u180e\u200b\ufeff"
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def counter(library):
    return TokenCounter(library.to_str(), find_single_token_strings(library))


@settings(max_examples=500, deadline=None, database=None)
@given(st.text() | st.text(f"{SPACE_LIKE_CHARS}  as'!1") | st.text(" \nas'l!"))
def test_count_matches_tokenizers_library(counter, library, text):
    assert counter.count(text) == len(library.encode(text, add_special_tokens=False))


def test_single_token_strings_exclude_entries_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    single_tokens = find_single_token_strings(tokenizer)
    assert single_tokens == vocabulary.keys() - {"abc"}
    assert [
        TokenCounter(tokenizer.to_str(), single_tokens).count(text)
        for text in ("ab", "abc")
    ] == [1, 2]


def test_counts_long_unspaced_texts_without_caching(library):
    counter = TokenCounter(library.to_str(), find_single_token_strings(library))
    texts = generate_unspaced_texts()
    assert list(map(counter.count, texts)) == [
        len(library.encode(text)) for text in texts
    ]
    assert not counter._words


def test_counts_tokens_in_edge_case_rows_without_truncation(spark, library):
    docs_df = create_edge_case_df(spark)
    counts_df = count_tokens(docs_df, resolve_tokenizer_path(BYTE_TOKENIZER))
    expected = [
        (doc_id, len(library.encode(text or "", add_special_tokens=False)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)
    assert_columns_preserved(counts_df, docs_df, ["n_tokens"])


def test_handles_empty_input(spark):
    assert count_tokens(
        documents(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER)
    ).isEmpty()


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, ["a"]), resolve_tokenizer_path("word_bpe_49k.json")
        )
