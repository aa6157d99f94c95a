"""Test suffix automaton decontamination against brute-force n-gram matching."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearkin.llm import items as item_module
from nearkin.llm.decontamination import PassageFinder, SuffixAutomaton, decontaminate
from nearkin.llm.items import BLOCK_BYTES, iter_item_blocks, normalize_text
from tests.compare import assert_rows_equal
from tests.llm.brute_force import find_contamination, build_ngram_index, terms
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    create_edge_case_df,
    make_edge_case_rows,
    generate_text,
    add_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
ADDED_COLUMNS = ["n_words", "n_hit", "longest_match", "spans", "item_ids", "clean_text"]
short_text_strategy = st.lists(st.sampled_from(["a", "B", "é"]), max_size=25).map(
    " ".join
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(short_text_strategy, max_size=5), short_text_strategy)
def test_finds_longest_match_ending_at_each_word(items, text):
    words = text.split()
    expected = {
        end: end - start
        for end in range(1, len(words) + 1)
        for start in reversed(range(end))
        if any(f" {' '.join(words[start:end])} " in f" {item} " for item in items)
    }
    matches = SuffixAutomaton(item.split() for item in items).longest_matches(words, 1)
    assert {end: length for end, _, length in matches} == expected


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(short_text_strategy, max_size=6),
    short_text_strategy,
    st.integers(1, 7),
    st.sampled_from([0.25, 0.5, 1.0]),
)
def test_hits_and_item_ids_match_brute_force_across_thresholds(
    items, text, min_words, min_coverage
):
    finder = PassageFinder(
        [(item_id, [normalize_text(item)]) for item_id, item in enumerate(items)],
        min_words,
        min_coverage,
    )
    actual = finder.find(text)
    hit_positions, item_ids = find_contamination(
        text, build_ngram_index(list(enumerate(items)), min_words, min_coverage)
    )
    assert [
        position
        for span in actual["spans"]
        for position in range(span["first_word"], span["end_word"])
    ] == sorted(hit_positions)
    assert (actual["n_hit"], actual["item_ids"]) == (
        len(hit_positions),
        sorted(item_ids),
    )


def test_returns_expected_spans_and_clean_text(spark):
    items = spark.createDataFrame(
        [("q", "one two three four"), ("r", "Café!")], "name string, question string"
    )
    docs = documents(
        spark, ["\U0001f63a ONE, two\nthree_four; CAFÉ café.", "two three", None]
    )
    result_df = decontaminate(
        docs, items, min_words=3, item_id_column="name", item_text_column="question"
    )
    assert [
        tuple(row)
        for row in result_df.orderBy("doc_id").select(ADDED_COLUMNS).collect()
    ] == [
        (7, 5, 4, [(1, 5, 2, 21), (6, 7, 28, 32)], ["q", "r"], "\U0001f63a ; CAFÉ ."),
        (2, 0, 0, [], [], "two three"),
        (0, 0, 0, [], [], None),
    ]


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 800], ids=["one block", "several blocks"]
)
def test_edge_case_documents_and_items_match_brute_force(spark, block_bytes):
    items = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (1, "same line"),
        (2, generate_text(1, 30)),
        (None, generate_text(3)),
        (4, None),
        (5, ""),
    ]
    items += [(6, "a " * 20_000), (7, generate_text(0, 30_000)[-90:]), (10, "寿司")]
    texts = [
        "a " * 5_000 + generate_text(1)[:200],
        generate_text(3)[100:] + " " + generate_text(1, 9),
    ]
    docs = create_edge_case_df(spark, texts)
    items_df = add_clashing_columns(
        spark.createDataFrame(items, "item bigint, text string")
    )
    result_df = decontaminate(
        docs, items_df, item_id_column="item", block_bytes=block_bytes
    )

    ngram_index = build_ngram_index(items)
    expected = []
    for doc_id, text in make_edge_case_rows(texts):
        hit_positions, item_ids = find_contamination(text, ngram_index)
        clean_words = [
            word
            for position, word in enumerate(terms(text))
            if position not in hit_positions
        ]
        expected.append(
            (
                doc_id,
                len(terms(text)),
                len(hit_positions),
                sorted(item_ids, key=lambda item_id: (item_id is None, item_id)),
                clean_words,
            )
        )
    rows = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "clean_text"
    ).collect()
    assert_rows_equal([(*row[:4], terms(row["clean_text"])) for row in rows], expected)
    assert_columns_preserved(result_df, docs, ADDED_COLUMNS)


def test_handles_empty_documents_or_items(spark):
    assert decontaminate(
        documents(spark, []), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    result_df = decontaminate(
        documents(spark, ["a b"]), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert_rows_equal(result_df.select(ADDED_COLUMNS), [(2, 0, 0, [], [], "a b")])


def test_does_not_shuffle_documents(spark, capsys):
    decontaminate(
        documents(spark, ["a b"]), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_blocks_respect_byte_limit_and_reject_oversized_items(spark, monkeypatch):
    items = spark.createDataFrame(
        [(item_id, "x" * size) for item_id, size in enumerate([4, 4, 4, 30, 4])],
        ITEMS_SCHEMA,
    )
    blocks = iter_item_blocks(items, "item_id", "text", 10)
    assert [[item_id for item_id, _ in block] for block in blocks] == [
        [0, 1],
        [2],
        [3],
        [4],
    ]
    monkeypatch.setattr(item_module, "MAX_ITEM_BYTES", 20)
    with pytest.raises(ValueError, match="item 3 has more"):
        list(iter_item_blocks(items, "item_id", "text", 10))
