"""Test token alignments and pair counts against a byte-level reference that tokenizes each text in full."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nearkin.llm import alignment, token_links
from nearkin.llm.alignment import align_texts, count_pairs
from nearkin.llm.perfect_hash import PerfectHash, build_shards
from nearkin.llm.reports import BYTE_TOKENIZER, PIECE_MODEL, resolve_tokenizer_path
from nearkin.llm.token_links import Aligner
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    create_edge_case_df,
    make_edge_case_rows,
    generate_unspaced_texts,
)
from tests.llm.test_token_counts import SPACE_LIKE_CHARS

ADDED_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


@pytest.fixture(scope="module")
def paths():
    return resolve_tokenizer_path(BYTE_TOKENIZER), resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def libraries(paths):
    return Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])


@pytest.fixture(scope="module")
def aligner(libraries):
    return Aligner(libraries[0].to_str(), libraries[1].serialized_model_proto())


def assert_aligned(aligner, libraries, texts):
    for text, actual in zip(texts, aligner.align(texts), strict=True):
        a_ids, _, groups, links = brute_force.align_tokens(text, *libraries)
        assert [divmod(key, 1 << 32) for key in actual.links.tolist()] == links
        assert (actual.groups, actual.n_a) == (";".join(groups), len(a_ids))


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text(f"{SPACE_LIKE_CHARS}  as'!;1é▁") | st.text(" \r\nas'l;.,à"),
        min_size=1,
        max_size=4,
    )
)
def test_alignment_matches_full_text_encoding(aligner, libraries, texts):
    assert_aligned(aligner, libraries, texts)


def test_word_cache_respects_byte_limit(aligner, libraries, monkeypatch):
    monkeypatch.setattr(token_links, "KNOWN_BYTES", 100_000)
    texts = generate_unspaced_texts()
    for start in range(0, 60, 20):
        assert_aligned(aligner, libraries, texts[start : start + 30])
        assert aligner.known.nbytes <= 100_000


def test_hash_is_minimal_perfect_and_detects_unknown_keys(spark):
    rng = np.random.default_rng(0)
    a_ids = np.r_[np.full(30_000, 7), rng.integers(200, size=30_000), 255]
    keys = np.unique(a_ids << 32 | 2 * rng.integers(1 << 20, size=len(a_ids)))
    shards = build_shards(
        spark.createDataFrame(pa.table({"key": np.r_[keys, keys[:99]]}))
    )
    perfect_hash = PerfectHash(shards.toArrow().sort_by("shard"))
    assert sorted(perfect_hash.slots(keys)) == list(range(len(keys)))
    assert set(perfect_hash.slots(np.r_[keys + 1, 254 << 32])) == {len(keys)}


@pytest.mark.parametrize("n_blocks", [1, 3])
def test_edge_cases_match_brute_force_with_deep_aggregation_tree(
    spark, paths, libraries, monkeypatch, n_blocks
):
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    expected, pairs = brute_force.compute_alignment_stats(
        make_edge_case_rows(), *libraries
    )
    docs = create_edge_case_df(spark)
    counts = count_pairs(
        docs, *paths, block_pairs=len(pairs) if n_blocks == 1 else len(pairs) * 2 // 5
    )
    assert len(list(alignment._blocks(counts.shards, counts.block_pairs))) == n_blocks
    assert_rows_equal(counts.rows(), [(*pair, count) for pair, count in pairs.items()])
    result_df = align_texts(docs, counts)
    assert_rows_equal(result_df.select("doc_id", *ADDED_COLUMNS), expected)
    assert_columns_preserved(result_df, docs, ADDED_COLUMNS)


def test_empty_input_has_no_pairs_and_unseen_pairs_count_as_zero(spark, paths):
    counts = count_pairs(documents(spark, []), *paths)
    assert (
        counts.rows().isEmpty() and align_texts(documents(spark, []), counts).isEmpty()
    )
    assert_rows_equal(
        align_texts(documents(spark, ["the"]), counts).select(ADDED_COLUMNS[:-1]),
        [(1, 1, 1, 1, 0, 0)],
    )


def test_rejects_tokenizer_that_modifies_text(spark, paths):
    with pytest.raises(ValueError, match="byte-level"):
        count_pairs(
            documents(spark, ["a"]),
            resolve_tokenizer_path("word_bpe_49k.json"),
            paths[1],
        )
