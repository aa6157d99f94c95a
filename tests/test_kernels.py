"""Tests that the NumPy kernels match dense linear algebra results."""

from __future__ import annotations

import numpy as np
import pytest

from nearkin.kernels.matching import ExcludedPairs, top_n_matches
from nearkin.kernels.sparse import SparseRows, row_products, multiply_dense
from tests.brute_force import ranked, sparse_matrix


def concatenate_patches(patches):
    return map(np.concatenate, zip(*patches))


def test_sparse_products_match_dense():
    matrix = sparse_matrix(300, 3_000)
    matrix[7], matrix[8] = 0.0, 1.0
    rows = SparseRows.from_dense(matrix)
    dense = np.random.default_rng(0).random((3_000, 5))
    assert np.allclose(multiply_dense(rows.padded(), dense), matrix @ dense)
    assert np.allclose(
        multiply_dense(rows.transposed(3_000).padded(), dense[:300]),
        matrix.T @ dense[:300],
    )
    assert np.allclose(
        row_products(rows[0:100], rows.take(np.arange(300)[::-1])),
        matrix[:100] @ matrix[::-1].T,
    )


@pytest.mark.parametrize("read", [np.asarray, SparseRows.from_dense])
def test_top_n_matches_handles_ties_and_excluded_pairs(read):
    rng = np.random.default_rng(1)
    docs = sparse_matrix(400, 300)[rng.integers(400, size=2_500)]
    docs[rng.random(len(docs)) < 0.3] = docs[0]
    seeds = docs[:600] * np.where(np.arange(600) < 20, -1, 1)[:, None]
    exclusions = ExcludedPairs(
        np.arange(600) // 3,
        rng.integers(200, size=40_000),
        rng.integers(-1, 2_500, size=40_000),
    )

    excluded_pairs = set(
        zip(exclusions.banned_owners.tolist(), exclusions.banned_docs.tolist())
    )
    expected = set()
    for seed, scores in enumerate((seeds @ docs.T).tolist()):
        candidates = (
            entry
            for entry in enumerate(scores)
            if (seed // 3, entry[0]) not in excluded_pairs
        )
        expected |= {
            (seed, doc)
            for _, doc, score in ranked(candidates, 7)
            if read is np.asarray or score > 0
        }
    blocks = [
        (np.arange(600), cell) for cell in np.split(rng.permutation(2_500), [3, 2_000])
    ]
    seed_idx, doc_idx, scores = concatenate_patches(
        top_n_matches(read(seeds), read(docs), blocks, 7, exclusions)
    )
    assert set(zip(seed_idx, doc_idx)) == expected
    assert np.allclose(scores, (seeds[seed_idx] * docs[doc_idx]).sum(axis=1))
