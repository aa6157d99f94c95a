"""Tests that nearest-neighbour and similar-pair searches match brute force with far fewer comparisons."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from nearkin import close_pairs, nearest
from nearkin.operators.cells import OUTER_BLOCK, CellIndex, FlatIndex
from nearkin.operators.neighbours import as_seeds, nearest_others, update_neighbours
from nearkin.operators.pairs import close_pairs_in_tiles, approximate_close_pairs
from nearkin.settings import INDEX_BYTES, TILE_CELLS
from nearkin.sources.workspace import materialize
from tests.brute_force import VectorSpace, ranked, sparse_matrix, load_tables
from tests.compare import assert_rows_equal
from tests.vector_tables import create_dense_vectors_df, create_sparse_vectors_df

RESULT_COLUMNS = ["seed_id", "rank", "doc_id", "score"]


def expected_similar_pairs(matrix, threshold, corpus="c"):
    similarities = np.triu(matrix @ matrix.T, 1)
    return [
        (corpus, i, j, similarities[i, j])
        for i, j in zip(*np.nonzero(similarities.round(9) >= threshold))
    ]


def expected_positive_neighbors(matrix, n):
    """Return each row's top `n` neighbours with positive cosine similarity, excluding the row itself."""
    similarities, neighbours = matrix @ matrix.T, []
    np.fill_diagonal(similarities, 0.0)
    for seed_id, scores in enumerate(similarities):
        candidate_ids = np.flatnonzero(
            (scores > 0) & (scores > np.sort(scores)[-n:][0] - 1e-6)
        ).tolist()
        neighbours += [
            (seed_id, *entry)
            for entry in ranked(zip(candidate_ids, scores[candidate_ids].tolist()), n)
        ]
    return neighbours


@pytest.fixture(scope="module")
def large_state():
    """Return the brute-force reference model for a state with a few thousand businesses."""
    return load_tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).model(
        "QV", 200
    )


def test_exact_search_on_large_state_compares_under_half_of_all_pairs(
    spark, large_state
):
    space = VectorSpace(enumerate(large_state.matrix))
    comparisons = spark.sparkContext.accumulator(0)
    vectors_df = create_dense_vectors_df(spark, space)
    result_df = nearest(
        as_seeds(vectors_df), vectors_df, exclude_self=True, compared=comparisons
    )
    assert_rows_equal(result_df.select(RESULT_COLUMNS), space.neighbours())
    assert comparisons.value < 0.4 * len(space.keys) ** 2


def test_close_pairs_on_large_state_prunes_most_pairs(spark, large_state):
    matrix = large_state.plain().matrix
    comparisons = spark.sparkContext.accumulator(0)
    assert_rows_equal(
        close_pairs(
            create_sparse_vectors_df(spark, c=matrix), 0.8, compared=comparisons
        ),
        expected_similar_pairs(matrix, 0.8),
    )
    assert comparisons.value < 0.06 * len(matrix) ** 2 / 2


def test_nearest_others_on_large_state_scores_each_unordered_pair_once(
    spark, large_state
):
    matrix = large_state.plain().matrix
    comparisons = spark.sparkContext.accumulator(0)
    result_df = nearest_others(
        create_sparse_vectors_df(spark, c=matrix), 5, compared=comparisons
    )
    assert_rows_equal(
        result_df.select(RESULT_COLUMNS), expected_positive_neighbors(matrix, 5)
    )
    assert comparisons.value < 0.53 * len(matrix) ** 2


def test_nearest_others_handles_duplicates_and_small_groups_across_tiles(
    spark, set_limit
):
    set_limit(TILE_CELLS, 12_000)
    matrix = sparse_matrix(900, 300)
    matrix[::3] = matrix[0]
    groups = {
        "large": matrix,
        "two": matrix[[0, 3]],
        "one": matrix[:1],
        "apart": np.eye(3),
    }
    expected = [
        (name, *entry)
        for name, rows in groups.items()
        for entry in expected_positive_neighbors(rows, 4)
    ]
    assert_rows_equal(
        nearest_others(create_sparse_vectors_df(spark, **groups), 4).select(
            "corpus", *RESULT_COLUMNS
        ),
        expected,
    )
    assert nearest_others(create_sparse_vectors_df(spark)).isEmpty()


@pytest.mark.parametrize(("probes", "n_barred"), [(None, 0), (None, 20), (2, 20)])
def test_nearest_avoids_all_pairs_comparison_of_duplicate_vectors(
    spark, probes, n_barred
):
    matrix = np.random.default_rng(0).standard_normal((15_000, 6))
    comparisons = spark.sparkContext.accumulator(0)
    matrix[::3] = matrix[0]
    vectors_df = create_dense_vectors_df(
        spark, VectorSpace(reversed(list(enumerate(matrix))))
    )
    duplicate_ids = range(0, 15_000, 3)
    excluded_rows = [("c", 300, 3 * i) for i in range(n_barred)]
    excluded_df = (
        spark.createDataFrame(excluded_rows, "corpus string, seed_id int, doc_id int")
        if excluded_rows
        else None
    )
    seeds_df = as_seeds(vectors_df.filter("doc_id % 3 = 0"))
    result_df = nearest(
        seeds_df,
        vectors_df,
        5,
        exclude_self=True,
        excluded=excluded_df,
        probes=probes,
        compared=comparisons,
    )
    expected = []
    for seed_id in duplicate_ids:
        top_ids = [
            doc_id
            for doc_id in duplicate_ids[n_barred if seed_id == 300 else 0 :][:6]
            if doc_id != seed_id
        ][:5]
        expected += [
            (seed_id, rank, doc_id, 1.0) for rank, doc_id in enumerate(top_ids, 1)
        ]
    assert_rows_equal(result_df.select(RESULT_COLUMNS), expected)
    assert comparisons.value < len(duplicate_ids) ** 2 / 8


def test_nearest_handles_duplicates_and_exclusions_across_tiles(spark, set_limit):
    set_limit(TILE_CELLS, 2_000)
    matrix = np.random.default_rng(0).standard_normal((150, 4))
    matrix[::3] = matrix[0]
    space = VectorSpace(enumerate(matrix))
    excluded_by_seed = {0: set(range(148)), 1: {2, 999}}
    excluded = [
        ("c", seed, doc) for seed, docs in excluded_by_seed.items() for doc in docs
    ] + [("c", 999, 1), ("c", 2, None)]
    excluded = spark.createDataFrame(excluded, "corpus string, seed_id int, doc_id int")
    vectors_df = create_dense_vectors_df(spark, space)
    result_df = nearest(
        as_seeds(vectors_df), vectors_df, 5, exclude_self=True, excluded=excluded
    )
    expected = [
        (key, *entry)
        for key in space.keys
        for entry in space.like(key, 5, {key} | excluded_by_seed.get(key, set()))
    ]
    assert_rows_equal(result_df.select(RESULT_COLUMNS), expected)


@pytest.mark.parametrize("find", [close_pairs, close_pairs_in_tiles])
def test_close_pairs_returns_each_pair_once_across_tiles(spark, set_limit, find):
    set_limit(TILE_CELLS, 3_000)
    matrix = sparse_matrix(200, 30)
    expected = expected_similar_pairs(matrix, 0.8)
    assert expected
    assert_rows_equal(find(create_sparse_vectors_df(spark, c=matrix), 0.8), expected)


def make_clustered_vectors(size):
    """Generate unit vectors in sqrt(size) / 2 clusters that share only the first dimension."""
    rng = np.random.default_rng(size)
    n_clusters = int(size**0.5) // 2
    cluster_mask = (
        np.arange(3 * n_clusters) // 3 == (np.arange(size) % n_clusters)[:, None]
    )
    matrix = np.hstack(
        [
            np.full((size, 1), 0.5),
            cluster_mask * rng.uniform(0.5, 1.5, cluster_mask.shape),
        ]
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_exact_search_scales_subquadratically_on_clustered_data(spark):
    comparisons = {size: spark.sparkContext.accumulator(0) for size in (256, 4_096)}
    for size, counter in comparisons.items():
        space = VectorSpace(enumerate(make_clustered_vectors(size)))
        vectors_df = create_dense_vectors_df(spark, space)
        result_df = nearest(
            as_seeds(vectors_df), vectors_df, 3, exclude_self=True, compared=counter
        )
        assert_rows_equal(result_df.select(RESULT_COLUMNS), space.neighbours(3))
    assert (
        comparisons[4_096].value < 16**1.65 * comparisons[256].value
        and comparisons[4_096].value < 4_096**2 / 10
    )


def test_close_pairs_scales_subquadratically_on_clustered_data(spark, set_limit):
    set_limit(TILE_CELLS, 2_500)
    comparisons = {size: spark.sparkContext.accumulator(0) for size in (100, 1_600)}
    for size, counter in comparisons.items():
        matrix = make_clustered_vectors(size)
        expected = expected_similar_pairs(matrix, 0.93)
        assert_rows_equal(
            close_pairs(
                create_sparse_vectors_df(spark, c=matrix), 0.93, compared=counter
            ),
            expected,
        )
    assert (
        comparisons[1_600].value < 16**1.65 * comparisons[100].value
        and comparisons[1_600].value < 1_600**2 / 10
    )


def test_approximate_search_needs_fewer_comparisons_than_exact_when_bounds_cannot_prune(
    spark,
):
    rng = np.random.default_rng(0)
    matrix = np.repeat(
        rng.standard_normal((30, 40)), 120, axis=0
    ) + rng.standard_normal((3_600, 40))
    vectors_df = create_dense_vectors_df(spark, VectorSpace(enumerate(matrix)))
    comparisons = {probes: spark.sparkContext.accumulator(0) for probes in (None, 3)}
    exact, approximate = (
        set(
            nearest(as_seeds(vectors_df), vectors_df, probes=probes, compared=counter)
            .select("seed_id", "doc_id")
            .collect()
        )
        for probes, counter in comparisons.items()
    )
    assert (
        len(exact & approximate) > 0.95 * len(exact)
        and comparisons[3].value < comparisons[None].value / 4
    )


def test_approximate_search_returns_full_top_n_for_seeds_in_small_cells(spark):
    rng = np.random.default_rng(0)
    centroids = np.repeat(np.eye(8)[:3], [200, 200, 3], axis=0) - 0.3
    space = VectorSpace(enumerate(centroids + rng.normal(0, 0.01, centroids.shape)))
    vectors_df = create_dense_vectors_df(spark, space)
    result_df = nearest(
        as_seeds(vectors_df), vectors_df, 150, exclude_self=True, probes=1
    ).select("seed_id", "rank")
    assert_rows_equal(
        result_df, [(key, rank) for key in space.keys for rank in range(1, 151)]
    )


def test_outliers_do_not_degrade_pruning_or_block_routing(spark, set_limit):
    set_limit(TILE_CELLS, 20_000)
    rng = np.random.default_rng(0)
    comparisons = spark.sparkContext.accumulator(0)
    clusters = np.repeat(rng.standard_normal((20, 60)), 70, axis=0) + rng.normal(
        0, 0.2, (1_400, 60)
    )
    space = VectorSpace(
        enumerate(np.vstack([clusters, rng.standard_normal((100, 60))]))
    )
    vectors_df = create_dense_vectors_df(spark, space)
    index = CellIndex(vectors_df)
    result_df = nearest(
        as_seeds(vectors_df), index, exclude_self=True, compared=comparisons
    )
    assert_rows_equal(result_df.select(RESULT_COLUMNS), space.neighbours())
    assert comparisons.value < 1_500**2 / 4

    blocks = {row["block"] for row in index.docs.select("block").collect()}
    seeds_df = as_seeds(vectors_df).withColumns(
        {"floor": lit(0.9), "cells": array().cast("array<int>")}
    )
    assert (
        OUTER_BLOCK in blocks
        and index.routed(seeds_df).count() < 1_500 * len(blocks) / 3
    )


@pytest.mark.parametrize("budget", [0, 150_000])
def test_grouped_search_stays_exact_when_index_memory_budget_is_too_small(
    spark, set_limit, budget
):
    set_limit(INDEX_BYTES, budget)
    rng = np.random.default_rng(1)
    spaces = [
        VectorSpace(enumerate(rng.standard_normal((size, 2 + size % 3))))
        for size in (900, 300, *range(1, 30))
    ]
    rows = [
        (city, key, vector.tolist())
        for city, space in enumerate(spaces)
        for key, vector in space.units.items()
    ]
    vectors_df = materialize(
        spark.createDataFrame(rows, "city int, doc_id int, vec array<double>")
    )
    index = CellIndex(vectors_df, ["city"])
    assert index.docs.filter("shell > 0").select("city").distinct().count() == (
        2 if budget else 0
    )
    result_df = nearest(
        as_seeds(vectors_df), index, 4, keys=["city"], exclude_self=True
    )
    expected = [
        (city, *entry)
        for city, space in enumerate(spaces)
        for entry in space.neighbours(4)
    ]
    assert_rows_equal(result_df.select("city", *RESULT_COLUMNS), expected)


def test_flat_index_compares_every_pair_exactly_once(spark, set_limit):
    set_limit(TILE_CELLS, 3_000)
    space = VectorSpace(enumerate(make_clustered_vectors(100)))
    comparisons = spark.sparkContext.accumulator(0)
    vectors_df = create_dense_vectors_df(spark, space)
    result_df = nearest(
        as_seeds(vectors_df),
        FlatIndex(vectors_df),
        exclude_self=True,
        compared=comparisons,
    )
    assert_rows_equal(result_df.select(RESULT_COLUMNS), space.neighbours())
    assert comparisons.value == 100**2


@pytest.mark.parametrize(
    ("size", "n_leaving", "n_entering"), [(1_000, 5, 10), (12, 0, 8), (12, 6, 0)]
)
def test_update_neighbours_matches_full_recompute(spark, size, n_leaving, n_entering):
    matrix = np.random.default_rng(size).standard_normal((size, 20))
    comparisons = spark.sparkContext.accumulator(0)
    matrix[::50] = matrix[-1]
    keyed_vectors = list(enumerate(matrix))
    old_space = VectorSpace(keyed_vectors[n_entering:])
    new_space = VectorSpace(keyed_vectors[: size - n_leaving])
    schema = "corpus string, seed_id int, rank int, doc_id int, score double"
    neighbours_df = spark.createDataFrame(
        [("c", *entry) for entry in old_space.neighbours()], schema
    )
    vectors_df = create_dense_vectors_df(spark, new_space)
    retained_df = vectors_df.filter(col("doc_id") >= n_entering)
    added_df = vectors_df.filter(col("doc_id") < n_entering)
    assert_rows_equal(
        update_neighbours(
            neighbours_df, retained_df, added_df, compared=comparisons
        ).select(RESULT_COLUMNS),
        new_space.neighbours(),
    )
    assert comparisons.value < 100 * size


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 0.999])
def test_prefix_filtering_has_no_false_negatives(spark, threshold):
    matrix = sparse_matrix(1_500, 60)
    assert_rows_equal(
        close_pairs(create_sparse_vectors_df(spark, c=matrix), threshold),
        expected_similar_pairs(matrix, threshold),
    )


@pytest.mark.parametrize("find", [close_pairs, approximate_close_pairs])
def test_pair_search_deduplicates_vectors_but_returns_all_pairs(spark, find):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    session.conf.set(TILE_CELLS.key, 8_000)
    matrix = sparse_matrix(450, 700) * rng.choice([-1, 1], (450, 700))
    matrix[:150], matrix[150:153] = matrix[0], matrix[150]
    matrix[200:240] = matrix[0] * rng.uniform(0.9, 1.1, (40, 700))
    matrix[240:243] = matrix[200]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    comparisons = spark.sparkContext.accumulator(0)
    result_df = find(
        create_sparse_vectors_df(session, c=matrix, d=matrix[145:155]),
        0.95,
        compared=comparisons,
    )
    assert_rows_equal(
        result_df,
        expected_similar_pairs(matrix, 0.95)
        + expected_similar_pairs(matrix[145:155], 0.95, "d"),
    )
    assert comparisons.value < 450**2 / 2
