"""Exact search over a group with many blocks does not replicate the seeds to every block."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pyarrow as pa

from nearkin.kernels.dense import to_lists
from nearkin.operators import cells
from nearkin.operators.neighbours import as_seeds, nearest
from nearkin.settings import TILE_CELLS
from tests.compare import assert_rows_equal


def random_unit_vectors(n_vectors, n_dims, seed=0):
    matrix = np.random.default_rng(seed).standard_normal((n_vectors, n_dims))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def create_vectors_df(spark, matrices):
    corpus_tables = [
        pa.table(
            {
                "corpus": [corpus] * len(matrix),
                "doc_id": np.arange(len(matrix)),
                "vec": to_lists(matrix),
            }
        )
        for corpus, matrix in matrices.items()
    ]
    return spark.createDataFrame(pa.concat_tables(corpus_tables)).checkpoint()


def expected_top_neighbors(matrices, n, is_allowed):
    for corpus, matrix in matrices.items():
        for seed_id, scores in enumerate(matrix @ matrix.T):
            doc_ids = [
                int(doc_id)
                for doc_id in np.argsort(-scores.round(9), kind="stable")
                if is_allowed(seed_id, doc_id)
            ]
            yield from (
                (corpus, seed_id, doc_id, scores[doc_id], rank)
                for rank, doc_id in enumerate(doc_ids[:n], 1)
            )


def test_seeds_probing_every_block_are_not_shuffled_once_per_block(
    spark, set_limit, shuffled_bytes
):
    set_limit(TILE_CELLS, 30_000)
    matrices = {"c": random_unit_vectors(500, 1_000)}
    docs_df = create_vectors_df(spark, matrices)
    expected = list(
        expected_top_neighbors(matrices, 2, lambda seed_id, doc_id: seed_id != doc_id)
    )
    total_shuffle_bytes = shuffled_bytes(
        lambda: assert_rows_equal(
            nearest(as_seeds(docs_df), docs_df, 2, exclude_self=True), expected
        )
    )
    assert total_shuffle_bytes < 12 * matrices["c"].nbytes


def test_seed_probing_one_cell_is_routed_to_one_block(spark, set_limit):
    set_limit(TILE_CELLS, 3_000)
    docs_df = create_vectors_df(spark, {"c": random_unit_vectors(300, 8)})
    index = cells.CellIndex(docs_df)
    assert (
        index.routed(
            index.with_nearest_cells(
                as_seeds(docs_df).selectExpr("*", "1 AS needed"), 1
            )
        ).count()
        == 300
    )


def test_mixed_size_groups_preserve_exclusions_and_ties_and_are_packed_once(
    spark, set_limit
):
    set_limit(TILE_CELLS, 3_000)
    matrices = {
        "large": random_unit_vectors(300, 8),
        "larger": random_unit_vectors(330, 8, 1),
        "small": random_unit_vectors(30, 8, 2),
    }
    matrices["large"][100:140] = matrices["large"][7]
    docs_df = create_vectors_df(spark, matrices)
    excluded_df = docs_df.selectExpr(
        "corpus", "doc_id AS seed_id", "explode(sequence(doc_id, doc_id + 2)) AS doc_id"
    )
    index = cells.CellIndex(docs_df)
    with patch.object(
        cells, "pack_documents", wraps=cells.pack_documents
    ) as spy_pack_documents:
        even_df, odd_df = (
            nearest(
                as_seeds(docs_df.filter(f"doc_id % 2 = {r}")),
                index,
                3,
                excluded=excluded_df,
            )
            for r in (0, 1)
        )
    assert len(index.large_groups) == 2 and spy_pack_documents.call_count == 1
    assert_rows_equal(
        even_df.union(odd_df),
        list(
            expected_top_neighbors(
                matrices,
                3,
                lambda seed_id, doc_id: not seed_id <= doc_id <= seed_id + 2,
            )
        ),
    )
