"""Tests that a task holds a tile's documents in memory but processes its seeds one batch at a time."""

from __future__ import annotations

import numpy as np

from nearkin import nearest
from nearkin.operators.cells import FlatIndex
from nearkin.operators.neighbours import as_seeds
from nearkin.operators.tiling import match_in_tiles
from tests.brute_force import VectorSpace
from tests.compare import assert_rows_equal
from tests.vector_tables import create_dense_vectors_df

ARROW_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_seeds_are_processed_one_arrow_batch_at_a_time(unbroadcast):
    unbroadcast.conf.set(ARROW_BATCH_ROWS_KEY, 10)
    vectors_df = create_dense_vectors_df(
        unbroadcast,
        VectorSpace(enumerate(np.random.default_rng(0).standard_normal((95, 3)))),
    )

    def emit_batch_size_as_score(seeds, docs, _):
        yield np.arange(len(seeds)), np.zeros(len(seeds), int), np.full(
            len(seeds), float(len(seeds))
        )

    rows = match_in_tiles(
        as_seeds(vectors_df), vectors_df, ["corpus"], emit_batch_size_as_score
    ).collect()
    assert {row["seed_id"] for row in rows} == set(range(95)) and max(
        row["score"] for row in rows
    ) <= 10


def test_seed_exclusions_and_variants_are_preserved_across_batch_boundaries(
    unbroadcast,
):
    unbroadcast.conf.set(ARROW_BATCH_ROWS_KEY, 4)
    space = VectorSpace(enumerate(np.random.default_rng(0).standard_normal((25, 3))))
    vectors_df = create_dense_vectors_df(unbroadcast, space)
    seeds_df = as_seeds(vectors_df).selectExpr(
        "*", "explode(array(1, 2, 3)) AS variant"
    )
    excluded_df = as_seeds(vectors_df).selectExpr(
        "corpus", "seed_id", "explode(sequence(0, seed_id)) AS doc_id"
    )
    result_df = nearest(
        seeds_df, FlatIndex(vectors_df), 3, excluded=excluded_df, variants=["variant"]
    )
    neighbours = [
        (key, *entry)
        for key in space.keys
        for entry in space.like(key, 3, set(range(key + 1)))
    ]
    expected = [(variant, *entry) for variant in (1, 2, 3) for entry in neighbours]
    assert_rows_equal(
        result_df.select("variant", "seed_id", "rank", "doc_id", "score"), expected
    )
