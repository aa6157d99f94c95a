"""Similarity joins do not shuffle a vector for every false-positive candidate pair."""

from __future__ import annotations

import numpy as np
import pytest

from nearkin.kernels import sparse
from nearkin.operators import pairs
from nearkin.session import SHUFFLE_PARTITIONS
from nearkin.settings import BROADCAST_BYTES, TILE_CELLS
from tests.brute_force import sparse_matrix
from tests.compare import assert_rows_equal
from tests.test_similarity_search import expected_similar_pairs
from tests.vector_tables import create_sparse_vectors_df


def assert_finds_all_pairs_with_bounded_shuffle(spark, shuffled_bytes, find_pairs):
    """Assert that `find_pairs` returns the five similar pairs within a shuffle size limit.

    Sketches ignore signs, so every pair of these high-dimensional vectors passes the candidate filter.
    """
    rng = np.random.default_rng(0)
    matrix = rng.uniform(0.9, 1.1, (300, 400)) * rng.choice([-1, 1], (300, 400))
    matrix[:5] = matrix[5:10] * rng.uniform(0.9, 1.1, (5, 400))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = create_sparse_vectors_df(spark, c=matrix)
    expected = expected_similar_pairs(matrix, 0.8)
    assert len(expected) == 5
    assert (
        shuffled_bytes(lambda: assert_rows_equal(find_pairs(vectors_df, 0.8), expected))
        < 20 * matrix.nbytes
    )


def test_close_pairs_shuffles_each_vector_once_per_block(unbroadcast, shuffled_bytes):
    assert_finds_all_pairs_with_bounded_shuffle(
        unbroadcast, shuffled_bytes, pairs.close_pairs
    )


def test_sparse_pair_products_match_dense_dot_products(monkeypatch):
    monkeypatch.setattr(sparse, "PAIR_CELLS", 200)
    left = sparse_matrix(40, 60)
    right = sparse_matrix(30, 60, 1)
    left[3] = right[4] = 0.0
    left_indices, right_indices = (
        np.random.default_rng(0).integers([40, 30], size=(900, 2)).T
    )
    sparse_rows = sparse.SparseRows.from_dense(left), sparse.SparseRows.from_dense(
        right
    )
    assert np.allclose(
        sparse.pair_products(*sparse_rows, left_indices, right_indices),
        (left @ right.T)[left_indices, right_indices],
        rtol=0,
        atol=1e-14,
    )
    assert (
        len(sparse.pair_products(*sparse_rows, left_indices[:0], right_indices[:0]))
        == 0
    )


def test_approximate_close_pairs_shuffles_each_vector_once_per_block(
    unbroadcast, shuffled_bytes
):
    assert_finds_all_pairs_with_bounded_shuffle(
        unbroadcast, shuffled_bytes, pairs.approximate_close_pairs
    )


def assert_empty(df):
    assert df.collect() == []


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_vectors_without_duplicates_or_candidates_are_not_shuffled(
    unbroadcast, shuffled_bytes
):
    rng = np.random.default_rng(0)
    matrix = normalize_rows(
        rng.uniform(0.5, 1.5, (200, 3_000)) + 60 * np.eye(200, 3_000)
    )
    matrix[0], matrix[2:3] = matrix[1], normalize_rows(
        matrix[3:4] * rng.uniform(0.9, 1.1, 3_000)
    )
    vectors_df = create_sparse_vectors_df(unbroadcast, c=matrix)
    expected = expected_similar_pairs(matrix, 0.8)
    assert len(expected) == 2
    assert (
        shuffled_bytes(
            lambda: assert_rows_equal(
                pairs.approximate_close_pairs(vectors_df, 0.8), expected
            )
        )
        < matrix.nbytes / 2
    )


def test_sketches_are_not_shuffled_in_full_for_every_band(unbroadcast, shuffled_bytes):
    unbroadcast.conf.set(SHUFFLE_PARTITIONS, 32)
    rng = np.random.default_rng(0)
    matrix = np.zeros((1_500, 3_000))
    matrix[:, :256] = rng.uniform(0.0, 0.02, (1_500, 256))
    matrix[np.arange(1_500), 256 + rng.permutation(2_744)[:1_500]] = 1.0
    vectors_df = create_sparse_vectors_df(
        unbroadcast,
        **{
            f"c{n}": rows for n, rows in enumerate(np.split(normalize_rows(matrix), 50))
        },
    )
    replicated_sketch_bytes = len(matrix) * pairs.N_BANDS * pairs.SKETCH_SIZE
    assert (
        shuffled_bytes(
            lambda: assert_empty(pairs.approximate_close_pairs(vectors_df, 0.8))
        )
        < replicated_sketch_bytes / 3
    )


@pytest.mark.parametrize("find", [pairs.close_pairs, pairs.approximate_close_pairs])
def test_pairs_match_brute_force_when_broadcast_is_disabled(unbroadcast, find):
    unbroadcast.conf.set(BROADCAST_BYTES.key, 0)
    unbroadcast.conf.set(TILE_CELLS.key, 8_000)
    matrix = np.tile(sparse_matrix(40, 700), (5, 1))
    matrix[80:] = normalize_rows(
        matrix[80:] * np.random.default_rng(0).uniform(0.9, 1.1, (120, 700))
    )
    assert_rows_equal(
        find(create_sparse_vectors_df(unbroadcast, c=matrix), 0.95),
        expected_similar_pairs(matrix, 0.95),
    )
