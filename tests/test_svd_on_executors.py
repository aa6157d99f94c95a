"""Tests that multiple large corpora are factorized on executors without sending Lanczos blocks through the driver."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest

from nearkin.operators import gram, resident, svd
from nearkin.operators.lanczos import LanczosIteration
from nearkin.settings import MAX_PASSES
from tests.brute_force import sparse_matrix
from tests.compare import assert_rows_equal
from tests.test_svd import (
    SPECTRA,
    expected_singular_values,
    run_eigensolver,
    make_matrix_with_spectrum,
)
from tests.vector_tables import create_sparse_vectors_df


def test_driver_broadcasts_only_final_factors_for_wide_corpora(spark):
    matrices = {
        corpus: sparse_matrix(6, 10_000, seed)
        for seed, corpus in enumerate(["QV", "qv", ""])
    }
    vectors_df = create_sparse_vectors_df(spark, **matrices)
    sc = spark.sparkContext
    with patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
        factors = svd.truncated_svd(vectors_df)
    assert [call.args[0].shape[1] for call in broadcast_spy.call_args_list] == [6, 6, 6]
    assert_rows_equal(
        factors.spectrum.drop("energy_share"), expected_singular_values(matrices, 6)
    )


def test_factors_match_dense_svd_when_corpora_restart_and_converge_at_different_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(svd, "DRIVER_BYTES", 0)
    monkeypatch.setattr(resident, "MOST_SHARES", 2)
    matrices = {"long": sparse_matrix(400, 500), "short": sparse_matrix(60, 40, 1)}
    monkeypatch.setattr(
        gram, "MAX_TASK_CELLS", int(np.count_nonzero(matrices["long"])) // 2
    )
    factors = svd.truncated_svd(
        create_sparse_vectors_df(spark, blank=np.zeros((3, 4)), **matrices), k=5
    )
    assert_rows_equal(
        factors.spectrum.drop("energy_share"), expected_singular_values(matrices, 5)
    )
    rows = sorted(factors.term_factors.collect())
    for corpus, matrix in matrices.items():
        term_factors = np.array([row["vec"] for row in rows if row["corpus"] == corpus])
        assert np.allclose(
            np.abs(np.linalg.svd(matrix)[2][:5, : len(term_factors)] @ term_factors),
            np.eye(5),
            rtol=0,
            atol=1e-6,
        )


def test_executors_apply_same_pass_limits_as_driver(spark, monkeypatch, set_limit):
    vectors_df = create_sparse_vectors_df(
        spark, flat=np.diag(SPECTRA["flat"]), easy=np.eye(3)
    )
    expected = [
        tuple(row)
        for row in svd.truncated_svd(vectors_df, k=30, passes=2).spectrum.collect()
    ]
    monkeypatch.setattr(svd, "DRIVER_BYTES", 0)
    assert_rows_equal(svd.truncated_svd(vectors_df, k=30, passes=2).spectrum, expected)
    set_limit(MAX_PASSES, 2)
    with pytest.raises(
        RuntimeError, match=r"\['flat'\] have not converged in 2 passes"
    ):
        svd.truncated_svd(vectors_df, k=30)


@pytest.mark.parametrize("name", SPECTRA)
def test_lanczos_state_can_be_restored_by_replaying_steps_before_each_pass(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    solver = LanczosIteration(600, 70, is_short=False)
    steps = []
    for _ in range(MAX_PASSES.default):
        step = solver.last_step()
        steps = [step] if step["is_whole"] else [*steps, step]
        solver = LanczosIteration(600, 70, is_short=False)
        for step in steps:
            solver.repeat(step)
        solver.absorb(matrix @ solver.block, is_last=False)
        if solver.has_converged:
            break
    eigenvalues, eigenvectors = solver.leading(70)
    assert np.allclose(eigenvalues, run_eigensolver(matrix, 70)[0], rtol=0, atol=1e-12)
    assert np.allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=1e-8
    )
