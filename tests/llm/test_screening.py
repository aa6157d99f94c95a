"""Tests that Bloom filter prefiltering keeps rows out of a shuffle without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nearkin.llm.columns import digest
from nearkin.llm.mixing import assign_copies, mix_rows, repeat_rows
from nearkin.llm.screening import join_sparse_results, split_by_bloom_filter
from nearkin.settings import BROADCAST_BYTES
from tests.compare import assert_rows_equal


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 20).select(digest("id").alias("key"))
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), digest("id"), keys_df
    )
    candidate_ids = {row["id"] for row in candidates_df.collect()}
    assert candidate_ids >= set(range(0, 100_000, 20))
    assert len(candidate_ids) - 5_000 < 0.01 * 95_000
    assert unmatched_df.count() == 100_000 - len(candidate_ids)


@pytest.mark.parametrize(
    ("limit", "step"),
    [(BROADCAST_BYTES.default, 3), (0, 3), (BROADCAST_BYTES.default, None)],
)
def test_sparse_join_with_selective_saturated_and_empty_filters(
    spark, set_limit, limit, step
):
    set_limit(BROADCAST_BYTES, limit)
    numbers = [None, None, 3, 3, 4, *range(1_000)]
    notes = (
        {number: f"of {number}" for number in [None, *range(0, 1_000, step)]}
        if step
        else {}
    )
    schema = "n int, Note string, _word string, key string"
    input_df = spark.createDataFrame(
        [(number, "old", "w", "k") for number in numbers], schema
    )
    notes_df = spark.createDataFrame(list(notes.items()), "n int, note string").select(
        digest("n").alias("key"), "note"
    )
    joined_df = join_sparse_results(input_df, digest("n"), notes_df)
    assert joined_df.columns == ["n", "_word", "key", "note"]
    assert_rows_equal(
        joined_df, [(number, "w", "k", notes.get(number)) for number in numbers]
    )


def test_mix_rows_matches_assign_copies_then_repeat_rows(spark):
    rows = [
        (n, ["a", "b", "c", None][n % 4], "word " * (n % 17), n, "mine")
        for n in range(600)
    ]
    rows += [rows[5]] * 3 + [(None, "a", None, 0, None), (None, None, "", 0, None)]
    docs_df = spark.createDataFrame(
        rows, "doc_id int, source string, text string, copies int, _usual string"
    )
    weights_df = spark.createDataFrame(
        [("a", 0.3), ("b", 1.8), (None, 2.5)], "source string, weight double"
    )
    assigned_df = assign_copies(
        docs_df.withColumnRenamed("copies", "own"), weights_df, volume=1.15
    )
    expected = (
        repeat_rows(assigned_df)
        .select("doc_id", "source", "text", "own", "_usual")
        .collect()
    )
    mixed_df = mix_rows(docs_df, weights_df, volume=1.15)
    assert mixed_df.columns == docs_df.columns
    assert_rows_equal(mixed_df, list(map(tuple, expected)))
