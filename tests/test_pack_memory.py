"""Packed search limits worker memory by processing one pair of seed and document packs at a time."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from nearkin import nearest
from nearkin.operators import cells, packs
from nearkin.operators.neighbours import as_seeds
from nearkin.session import BATCH_BYTES
from nearkin.settings import TILE_CELLS
from tests.brute_force import VectorSpace
from tests.compare import assert_rows_equal
from tests.vector_tables import create_dense_vectors_df


def test_large_pack_pairs_use_one_arrow_batch_each(unbroadcast, monkeypatch):
    unbroadcast.conf.set(TILE_CELLS.key, 4_000)
    monkeypatch.setattr("nearkin.session.SMALL_BATCH", 1_000)
    monkeypatch.setattr(cells, "MOST_COPIES", 0)
    monkeypatch.setattr(
        packs, "TASKS_PER_CORE", 1 / unbroadcast.sparkContext.defaultParallelism
    )
    space = VectorSpace(enumerate(np.random.default_rng(0).standard_normal((100, 20))))
    vectors_df = create_dense_vectors_df(unbroadcast, space)
    n_batches, n_pairs = (unbroadcast.sparkContext.accumulator(0) for _ in range(2))
    map_in_arrow = type(vectors_df).mapInArrow

    def count_batches(batches):
        for batch in batches:
            if "_docs" in batch.column_names:
                n_batches.add(1)
                n_pairs.add(len(batch))
            yield batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(df, lambda batches: func(count_batches(batches)), schema)

    monkeypatch.setattr(type(vectors_df), "mapInArrow", spy_map_in_arrow)
    actual_df = nearest(as_seeds(vectors_df), vectors_df, exclude_self=True)
    assert_rows_equal(
        actual_df.select("seed_id", "rank", "doc_id", "score"), space.neighbours()
    )
    assert (
        n_batches.value == n_pairs.value > 1
        and unbroadcast.conf.get(BATCH_BYTES, None) is None
    )


def test_search_does_not_copy_packs(unbroadcast, monkeypatch):
    vectors_df = unbroadcast.range(500).selectExpr(
        "'c' AS corpus", "id AS doc_id", "array_repeat(0.05D, 400) AS vec"
    )
    excluded_df = vectors_df.selectExpr(
        "corpus", "doc_id AS seed_id", "499 - doc_id AS doc_id"
    ).filter("seed_id % 2 = 0")
    map_in_arrow = type(vectors_df).mapInArrow
    map_calls = []
    match_calls = []

    def spy_map_in_arrow(df, func, schema):
        map_calls.append((df, func))
        return map_in_arrow(df, func, schema)

    def record_match_call(seeds, docs, excluded_pairs):
        allocated_bytes = (
            tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
        )
        match_calls.append(
            (
                allocated_bytes,
                seeds["seed_id"].to_pylist(),
                docs["doc_id"].to_pylist(),
                excluded_pairs.to_pylist(),
            )
        )
        return iter([])

    monkeypatch.setattr(type(vectors_df), "mapInArrow", spy_map_in_arrow)
    doc_packs = packs.pack_documents(vectors_df, ["corpus"], "doc_id")
    packs.match_in_packs(
        as_seeds(vectors_df), doc_packs, ["corpus"], record_match_call, excluded_df
    )
    pack_pairs_df, func = map_calls[-1]
    pack_pairs = pack_pairs_df.toArrow()
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        list(func(iter(pack_pairs.to_batches())))
    finally:
        tracemalloc.stop()
    [(allocated_bytes, seed_ids, doc_ids, excluded_pairs)] = match_calls
    assert seed_ids == doc_ids == list(range(500))
    assert sorted(tuple(pair.values()) for pair in excluded_pairs) == [
        (seed_id, 499 - seed_id) for seed_id in range(0, 500, 2)
    ]
    assert allocated_bytes - baseline_bytes < pack_pairs.nbytes / 10
