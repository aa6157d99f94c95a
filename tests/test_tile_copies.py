"""Tests that vectors are replicated across tiles only as needed to fit in memory or use idle cores."""

from __future__ import annotations

import numpy as np

from nearkin.operators.neighbours import as_seeds
from nearkin.operators.tiling import match_in_tiles
from nearkin.settings import TILE_CELLS


def test_groups_are_not_split_when_they_already_saturate_all_cores(spark, set_limit):
    set_limit(TILE_CELLS, 2_000)
    n_groups = 2 * spark.sparkContext.defaultParallelism + 1
    vectors_df = spark.range(20 * n_groups).selectExpr(
        "id div 20 AS corpus", "id AS doc_id", "array(1D) AS vec"
    )

    def emit_one_match_per_seed(seeds, docs, _):
        yield np.arange(len(seeds)), np.zeros(len(seeds), int), np.ones(len(seeds))

    assert (
        match_in_tiles(
            as_seeds(vectors_df), vectors_df, ["corpus"], emit_one_match_per_seed
        ).count()
        == 20 * n_groups
    )
