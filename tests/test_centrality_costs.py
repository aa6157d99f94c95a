"""Tests that PageRank iterations reuse packed edges regardless of the number of partitions."""

from __future__ import annotations

import re

import numpy as np

from nearkin.operators.graphs import page_rank
from nearkin.settings import TILE_CELLS
from tests.compare import assert_rows_equal

LINKS_SCHEMA = "seed_id bigint, doc_id bigint, score double"


def test_edges_are_joined_once_not_per_iteration(spark, set_limit, all_plans):
    set_limit(TILE_CELLS, 200)
    weights = np.zeros((30, 30))
    weights[:12, 0] = 2.0
    weights[np.arange(12), np.arange(12) * 2 + 1] = 1.0
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(30, 1 / 30) for row in weights]
    )
    expected_ranks = np.linalg.solve(
        np.eye(30) - 0.4 * transition_matrix.T, np.full(30, 0.6 / 30)
    )
    edges = [
        (int(i), int(j), float(weights[i, j])) for i, j in zip(*np.nonzero(weights))
    ]
    ranks_df = page_rank(
        spark.range(30).toDF("doc_id"),
        spark.createDataFrame(edges, LINKS_SCHEMA),
        damping=0.4,
    )
    assert len(re.findall(r"^\(\d+\) \w+Join", all_plans(ranks_df), re.MULTILINE)) <= 3
    assert_rows_equal(ranks_df, enumerate(expected_ranks), 1e-9)


def test_handles_graphs_without_edges_or_nodes(spark):
    empty_edges_df = spark.createDataFrame([], LINKS_SCHEMA)
    assert_rows_equal(
        page_rank(spark.range(4).toDF("doc_id"), empty_edges_df), enumerate([0.25] * 4)
    )
    assert page_rank(spark.range(0).toDF("doc_id"), empty_edges_df).isEmpty()
