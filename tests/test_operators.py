"""Operator tests on small synthetic datasets, focused on the code paths for large and skewed data."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from nearkin.operators.cleaning import Lexicon
from nearkin.operators.documents import group_reviews
from nearkin.operators.graphs import connected_components, page_rank
from nearkin.operators.joins import Lookup, lookup_join
from nearkin.operators.neighbours import as_seeds
from nearkin.operators.ranking import running_offsets, top_per_group
from nearkin.operators.scoring import (
    drop_undefined_scores,
    l2_normalize,
    scale_by_diagonal,
    score_against,
)
from nearkin.operators.search import rank_by_keywords
from nearkin.operators.sketches import frequent_terms
from nearkin.operators.weighting import explode_weights
from nearkin.settings import BROADCAST_BYTES
from nearkin.sources.workspace import materialize
from tests.brute_force import ranked, sparse_matrix
from tests.compare import assert_rows_equal
from tests.vector_tables import create_sparse_vectors_df


def create_no_broadcast_session(spark, is_adaptive):
    session = spark.newSession()
    settings = {
        BROADCAST_BYTES.key: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": is_adaptive,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100b",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100b",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    spark = create_no_broadcast_session(spark, is_adaptive=False)
    join_keys = (
        ["hot"] * 200 + [None] * 50 + ["hot and unknown"] * 50 + ["cold", "unknown"]
    )
    skewed_df = materialize(
        spark.createDataFrame(
            [(key, i // 100) for i, key in enumerate(join_keys)], "key string, x int"
        )
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4), ("unused", 5)],
        "key string, y int",
    )
    assert_rows_equal(
        lookup_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize("is_adaptive", [True, False], ids=["split by Spark", "salted"])
def test_shuffle_join_distributes_identical_rows_across_partitions(spark, is_adaptive):
    session = create_no_broadcast_session(spark, is_adaptive)
    duplicates_df = materialize(
        session.range(0, 6_400, 1, 64).select(lit(0).cast("bigint").alias("id"))
    )
    partition_counts = (
        lookup_join(duplicates_df, session.range(5), ["id"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts) == 6_400
        and max(row["count"] for row in partition_counts) < 2_400
    )


@pytest.mark.parametrize(("n_rows", "is_small"), [(0, True), (100, True), (101, False)])
def test_materialized_lookup_checks_size_against_broadcast_threshold(
    spark, set_limit, n_rows, is_small
):
    set_limit(BROADCAST_BYTES, 800)
    lookup = Lookup.stored(
        spark.range(1_000).where(col("id") < n_rows).distinct(), ["id"]
    )
    assert (
        lookup.is_small == is_small
        and lookup.join(spark.range(1_000)).count() == n_rows
    )


def test_top_per_group_with_large_n(spark):
    df = spark.range(6_000).select((col("id") < 5_990).alias("is_big"), "id")
    expected = [(True, 5_989 - i, i + 1) for i in range(1_500)] + [
        (False, 5_999 - i, i + 1) for i in range(10)
    ]
    assert_rows_equal(top_per_group(df, ["is_big"], [desc("id")], 1_500), expected)


def test_running_offsets_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(0)
    totals = Counter()
    expected = []
    for position in range(500):
        group = rng.choice("aHHHHHHz")
        size = rng.randint(1, 4)
        expected.append((group, position, size, totals[group]))
        totals[group] += size
    df = session.createDataFrame(
        [row[:3] for row in expected[::-1]], "name string, position int, size int"
    )
    assert_rows_equal(
        running_offsets(df, "name", "position", col("size"), "start"), expected
    )


def test_duplicate_reviews_can_span_chunks(spark):
    rows = [
        ("r3", "b", "last"),
        *[("r2", "b", "copy")] * 5,
        ("R9", "b", None),
        ("r4", "c", "alone"),
    ]
    reviews_df = spark.createDataFrame(
        rows, "review_id string, business_id string, text string"
    )
    chunks_df = group_reviews(reviews_df, piece_size=3)
    expected = [
        ("b", 0, ["", "copy", "copy"], 7),
        ("b", 1, ["copy", "copy", "copy"], 7),
        ("b", 2, ["last"], 7),
        ("c", 0, ["alone"], 1),
    ]
    assert_rows_equal(chunks_df, expected)


def test_vector_operators_match_hand_computed_values(spark):
    vectors = {
        "seed": [1.5, 4.0],
        "opposite": [-2.0, -3.0],
        "across": [-2.0, 3.0],
        "zero": [0.0, 0.0],
    }
    vectors |= {"nan": [1.0, float("nan")], "missing": None}
    schema = "corpus string, doc_id string, vec array<double>"
    vectors_df = spark.createDataFrame(
        [("c", *entry) for entry in vectors.items()], schema
    )
    spectrum_df = spark.createDataFrame(
        [("c", 2, 1.0), ("c", 1, 2.0)], ["corpus", "component", "singular_value"]
    )

    scaled_df = scale_by_diagonal(vectors_df, spectrum_df)
    non_nan_df = scaled_df.where("doc_id != 'nan'").drop("corpus")
    expected = [
        ("seed", [3.0, 4.0]),
        ("opposite", [-4.0, -3.0]),
        ("across", [-4.0, 3.0]),
    ]
    assert_rows_equal(non_nan_df, [*expected, ("zero", [0.0, 0.0]), ("missing", None)])
    expected = [
        ("seed", [0.6, 0.8]),
        ("opposite", [-0.8, -0.6]),
        ("across", [-0.8, 0.6]),
    ]
    assert_rows_equal(
        l2_normalize(non_nan_df), [*expected, ("zero", None), ("missing", None)]
    )

    scores_df = score_against(
        scaled_df, as_seeds(scaled_df.where("doc_id = 'seed'"))
    ).select("doc_id", "score")
    actual = dict(scores_df.collect())
    assert (
        actual.keys() == vectors.keys()
        and actual["zero"] is actual["missing"] is None
        and np.isnan(actual["nan"])
    )
    assert_rows_equal(
        drop_undefined_scores(scores_df),
        [("seed", 1.0), ("opposite", -0.96), ("across", 0.0)],
    )


def test_keyword_pruning_preserves_top_results(spark):
    rng = random.Random(0)
    matrix = sparse_matrix(400, 40).round(1)
    queries = {
        tuple(sorted(rng.sample(range(40), rng.randint(1, 5)))) for _ in range(100)
    }
    expected = [
        (list(query), *entry, np.count_nonzero(matrix[entry[1], query]))
        for query in queries
        for entry in ranked(enumerate(matrix[:, query].sum(axis=1).tolist()))
        if entry[2] > 0
    ]
    queries_df = spark.createDataFrame(
        [("c", list(query)) for query in queries], "corpus string, query array<int>"
    )
    actual_df = rank_by_keywords(
        queries_df, explode_weights(create_sparse_vectors_df(spark, c=matrix))
    )
    assert_rows_equal(
        actual_df.select("query", "rank", "doc_id", "score", "n_matched"), expected
    )


@pytest.mark.parametrize("at_least", [1, 200])
def test_frequency_sketch_evicts_rare_terms_and_retains_frequent_terms(
    spark, all_plans, at_least
):
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    nonzero_indices = np.argwhere(sparse_matrix(1_000, 5_000)).tolist()
    doc_terms = [
        (doc_id, str(column).translate(digits_to_letters))
        for doc_id, column in nonzero_indices
    ]
    # Add a skewed document holding a third of all rows, and a document with no terms.
    doc_terms += [(-1, term) for _, term in doc_terms[:20]] * (len(doc_terms) // 40) + [
        (-2, None)
    ]
    rows = [("c", *doc_term) for doc_term in doc_terms] + [("tiny", 0, "one")]
    texts_df = spark.createDataFrame(rows, "corpus string, doc_id int, text string")
    estimates_df = frequent_terms(texts_df, Lexicon(), 0.05, at_least)
    actual = {
        (corpus, term): doc_freq for corpus, term, doc_freq in estimates_df.collect()
    }

    exact_doc_freqs = Counter((corpus, term) for corpus, _, term in set(rows) if term)
    assert actual["tiny", "one"] == 1 and actual.keys() <= exact_doc_freqs.keys()
    assert at_least < len(actual) < len(exact_doc_freqs) / (8 if at_least == 1 else 2)
    assert all(
        0 <= doc_freq - actual.get(key, 0) <= 0.05 * 1_002
        for key, doc_freq in exact_doc_freqs.items()
    )
    assert (
        actual.keys()
        > {key for key, doc_freq in exact_doc_freqs.items() if doc_freq > 0.05 * 1_002}
        != set()
    )
    assert not any(
        operator in all_plans(estimates_df)
        for operator in ("Pandas", "Arrow", "EvalPython")
    )


def test_connected_components_handles_long_chains(spark):
    node_ids = random.Random(0).sample(range(300), 300)
    chains = [
        ("big", node_ids[:250]),
        ("big", node_ids[250:299]),
        ("big", node_ids[299:]),
        ("small", [node_ids[0], node_ids[299]]),
    ]
    nodes = [(group, node) for group, chain in chains for node in chain]
    nodes = spark.createDataFrame(nodes, "place string, doc_id int")
    edges = [
        (group, *edge) for group, chain in chains for edge in zip(chain, chain[1:])
    ]
    edges = spark.createDataFrame(edges, "place string, first_id int, second_id int")
    actual_df = connected_components(nodes, edges, ["place"])
    assert_rows_equal(
        actual_df,
        [
            (group, node, min(chain), len(chain))
            for group, chain in chains
            for node in chain
        ],
    )


def test_page_rank_converges(spark):
    weights = sparse_matrix(50, 50)
    weights[-5:] = 0.0
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(50, 1 / 50) for row in weights]
    )
    page_ranks = np.linalg.solve(
        np.eye(50) - 0.85 * transition_matrix.T, np.full(50, 0.15 / 50)
    )
    edges = [
        (int(i), int(j), float(weights[i, j])) for i, j in zip(*np.nonzero(weights))
    ]
    edges = spark.createDataFrame(edges, "seed_id bigint, doc_id bigint, score double")
    assert_rows_equal(
        page_rank(spark.range(50).toDF("doc_id"), edges), enumerate(page_ranks), 1e-9
    )
