"""Tests that truncated SVD matches dense SVD across matrix shapes and spectra, and respects its resource limits."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest

from nearkin.operators import gram, svd
from nearkin.operators.lanczos import block_bytes, top_singular_vectors
from nearkin.operators.svd import truncated_svd
from nearkin.settings import BLOCK_BYTES, MAX_PASSES
from tests.brute_force import sparse_matrix
from tests.compare import assert_rows_equal
from tests.vector_tables import create_sparse_vectors_df

SPECTRA = {
    "flat": np.linspace(1, 2, 600),
    "almost level": np.linspace(0.999, 1, 600),
    "steep": 0.5 ** np.arange(600),
    "low rank": np.r_[np.linspace(1, 2, 10), np.zeros(590)],
    "more copies than a block holds": np.r_[np.full(100, 5.0), np.linspace(0, 1, 500)],
    "all equal": np.ones(600),
    "zero": np.zeros(600),
}


def make_matrix_with_spectrum(eigenvalues):
    basis = np.linalg.qr(
        np.random.default_rng(2).standard_normal((len(eigenvalues), len(eigenvalues)))
    )[0]
    return basis * eigenvalues @ basis.T


def run_eigensolver(matrix, k, recorded_blocks=None, **options):
    def multiply(blocks):
        if recorded_blocks is not None:
            recorded_blocks.append(blocks["only"])
        return {"only": matrix @ blocks["only"]}

    return top_singular_vectors(multiply, {"only": len(matrix)}, k, **options)["only"]


def expected_singular_values(matrices, k):
    return [
        (corpus, component, value)
        for corpus, matrix in matrices.items()
        for component, value in enumerate(
            np.linalg.svd(matrix, compute_uv=False)[:k], 1
        )
    ]


@pytest.mark.parametrize("name", SPECTRA)
def test_lanczos_converges_on_each_spectrum(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    eigenvalues, eigenvectors = run_eigensolver(matrix, 30)
    assert np.allclose(
        eigenvalues, np.sort(SPECTRA[name])[::-1][:30], rtol=0, atol=1e-12
    )
    assert np.allclose(eigenvectors.T @ eigenvectors, np.eye(30), rtol=0, atol=1e-12)
    assert np.allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=1e-8
    )


def test_all_three_factors_match_dense_svd(spark):
    matrices = {
        "wide": sparse_matrix(500, 1_500),
        "narrow": np.tile(sparse_matrix(3, 9, 1), (200, 1)),
    }
    matrices["wide"][7] = 0.0
    matrices["tall"] = sparse_matrix(1_500, 300)
    factors = truncated_svd(
        create_sparse_vectors_df(spark, blank=np.zeros((20, 4)), **matrices), k=10
    )
    spectrum, *factor_rows = (sorted(df.collect()) for df in factors)
    assert {row["corpus"] for row in spectrum} == set(matrices)
    assert [row["vec"] for row in factor_rows[1] if row["corpus"] == "blank"] == [
        []
    ] * 20
    for corpus, matrix in matrices.items():
        dense_u, dense_s, dense_vt = np.linalg.svd(matrix, full_matrices=False)
        rank = min(10, np.linalg.matrix_rank(matrix))
        signs = np.sign(
            dense_vt[np.arange(rank), np.abs(dense_vt[:rank]).argmax(axis=1)]
        )
        v, us, u = (
            np.array([row["vec"] for row in rows if row["corpus"] == corpus])
            for rows in factor_rows
        )
        assert np.allclose(
            [row["singular_value"] for row in spectrum if row["corpus"] == corpus],
            dense_s[:rank],
        )
        assert np.allclose(v, dense_vt[:rank, : len(v)].T * signs) and np.allclose(
            u, dense_u[:, :rank] * signs
        )
        assert np.allclose(us, u * dense_s[:rank]) and np.allclose(
            u.T @ u, np.eye(rank)
        )


def test_approximate_fit_runs_requested_number_of_passes():
    matrix, blocks = sparse_matrix(500, 1_500), []
    eigenvalues, _ = run_eigensolver(matrix.T @ matrix, 40, blocks, passes=4)
    assert len(blocks) == 4
    assert np.allclose(
        np.sqrt(eigenvalues), np.linalg.svd(matrix, compute_uv=False)[:40], rtol=0.05
    )


def test_corpora_are_factorized_independently(spark):
    matrices = {
        corpus: sparse_matrix(60, 12, seed)
        for seed, corpus in enumerate(["QV", "qv", ""])
    }
    expected = expected_singular_values(matrices, 3)
    assert_rows_equal(
        truncated_svd(create_sparse_vectors_df(spark, **matrices), k=3).spectrum.drop(
            "energy_share"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "rest", [np.linspace(0, 1, 520), np.zeros(520), np.full(520, 5.0)]
)
def test_lanczos_handles_eigenvalue_multiplicity_above_block_size(rest):
    spectrum = np.r_[np.full(80, 5.0), rest]
    eigenvalues, eigenvectors = run_eigensolver(
        make_matrix_with_spectrum(spectrum), 100
    )
    assert np.allclose(eigenvalues, np.sort(spectrum)[::-1][:100], rtol=0, atol=1e-12)
    assert np.allclose(eigenvectors.T @ eigenvectors, np.eye(100), rtol=0, atol=1e-12)


def test_lanczos_respects_pass_and_byte_limits_on_flat_spectrum():
    matrix = make_matrix_with_spectrum(SPECTRA["almost level"])
    blocks = []
    with pytest.raises(
        RuntimeError, match=f"not converged in 7 passes.*{MAX_PASSES.key}"
    ):
        run_eigensolver(matrix, 30, blocks, max_passes=7)
    assert len(blocks) == 7
    run_eigensolver(matrix, 30, blocks, max_bytes=blocks[0].nbytes)
    assert len(blocks) > 20 and max(block.nbytes for block in blocks) <= block_bytes(
        600, 30
    )


def test_widened_block_is_checked_against_byte_limit_before_broadcast():
    blocks = []
    with pytest.raises(ValueError, match=BLOCK_BYTES.key):
        run_eigensolver(np.eye(600), 100, blocks, max_bytes=block_bytes(600, 100) - 1)
    assert [block.shape[1] for block in blocks] == [60]


def test_limits_are_read_from_session_config(spark, set_limit):
    vectors_df = create_sparse_vectors_df(spark, flat=np.diag(SPECTRA["almost level"]))
    set_limit(MAX_PASSES, 2)
    with pytest.raises(RuntimeError, match="'flat'.* not converged in 2 passes"):
        truncated_svd(vectors_df, k=30)
    set_limit(BLOCK_BYTES, 100_000)
    with pytest.raises(ValueError, match="would broadcast 240000 bytes"):
        truncated_svd(vectors_df, k=30)


def test_spark_job_count_is_independent_of_corpus_count(spark, count_jobs):
    single_corpus_df, multi_corpus_df = (
        create_sparse_vectors_df(spark, **dict.fromkeys(names, sparse_matrix(50, 80)))
        for names in ("a", "abcdefgh")
    )
    assert count_jobs(lambda: truncated_svd(multi_corpus_df, k=5)) == count_jobs(
        lambda: truncated_svd(single_corpus_df, k=5)
    )


def test_corpora_exceeding_broadcast_limit_are_batched_and_aggregated_on_executors(
    spark, set_limit, monkeypatch
):
    set_limit(BLOCK_BYTES, 2 * block_bytes(40, 3))
    monkeypatch.setattr(gram, "GATHERED_BYTES", 0)
    monkeypatch.setattr(gram, "MAX_TASK_CELLS", 150)
    matrices = {
        corpus: sparse_matrix(90, 40, seed) for seed, corpus in enumerate("abc")
    }
    with patch.object(
        svd, "gram_products", wraps=svd.gram_products
    ) as gram_products_spy:
        factors = truncated_svd(create_sparse_vectors_df(spark, **matrices), k=3)
    assert [len(call.args[1]) for call in gram_products_spy.call_args_list] == [
        2,
        1,
    ] and factors.vectors.count() == 270
    assert_rows_equal(
        factors.spectrum.drop("energy_share"), expected_singular_values(matrices, 3)
    )
