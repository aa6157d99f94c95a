"""Test automaton-based search against brute-force BM25 scoring of every item-document pair."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearkin.llm.items import BLOCK_BYTES, normalize_text
from nearkin.llm.lexical_search import TermScanner, search_items
from tests.compare import assert_rows_equal
from tests.llm.brute_force import rank_by_bm25, terms
from tests.llm.samples import (
    documents,
    create_edge_case_df,
    make_edge_case_rows,
    generate_text,
    add_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("aAb1é\x85\xa0寿 _-\x00"), st.text("aAb1é\x85\xa0寿 _-\x00") | st.text())
def test_counts_only_whole_terms(item, text):
    query_terms = list(dict.fromkeys(terms(item)))
    counts = Counter(terms(text))
    term_ids, frequencies, length = TermScanner([(1, [normalize_text(item)])]).scan(
        text
    )
    assert {query_terms[term_id]: tf for term_id, tf in zip(term_ids, frequencies)} == {
        t: counts[t] for t in query_terms if counts[t]
    }
    assert length == counts.total()


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 1_000], ids=["one block", "several blocks"]
)
def test_edge_cases_and_ties_match_brute_force(spark, block_bytes):
    texts = [generate_text(seed, 5 + seed) for seed in range(10, 70)] + [
        generate_text(4)
    ] * 40
    items = [
        (1, generate_text(1)),
        (2, generate_text(4, 9)),
        (None, generate_text(3, 12)),
        (4, None),
        (5, "unknown"),
        (6, "ONE one 寿司"),
    ]
    items += [(7, generate_text(0, 3_000)), (8, "same line")]
    rows = [*items[:-1], items[0], (8, "same"), (8, "line")]
    items_df = add_clashing_columns(
        spark.createDataFrame(rows, "item bigint, text string")
    )
    docs = create_edge_case_df(spark, texts).repartition(3)
    result_df = search_items(
        docs, items_df, 5, item_id_column="item", block_bytes=block_bytes
    )
    assert_rows_equal(result_df, rank_by_bm25(make_edge_case_rows(texts), items, 5))


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a")]), ([None, "!"], [(1, "a")]), (["a"], [])]
)
def test_returns_no_rows_without_searchable_documents_or_items(spark, texts, items):
    result_df = search_items(
        documents(spark, texts), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and result_df.isEmpty()
    )
