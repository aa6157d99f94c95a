"""Tests that vector compression uses bounded memory regardless of the input dimensionality."""

from __future__ import annotations

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from nearkin.kernels.sparse import SparseRows
from nearkin.operators.sketches import compress_vectors


def test_high_dimensional_vectors_are_compressed_in_chunks(spark):
    vectors_df = spark.createDataFrame(
        [], "doc_id bigint, term_ids array<int>, weights array<double>"
    )
    with patch.object(type(vectors_df), "mapInArrow") as mock_map_in_arrow:
        compress_vectors(vectors_df, 20_000, 64)
    compress_batches = mock_map_in_arrow.call_args.args[0]
    scales = np.arange(1, 201)
    rows = SparseRows.from_dense(
        np.outer(scales, np.random.default_rng(0).random(20_000))
    )
    batch = pa.record_batch({"doc_id": scales} | rows.to_arrow())

    tracemalloc.start()
    try:
        result = pa.Table.from_batches(compress_batches([batch]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    weights = np.array(result["weights"].to_pylist())
    assert result["doc_id"].to_pylist() == scales.tolist() and np.allclose(
        weights, np.outer(scales, weights[0])
    )
    assert peak_bytes < batch.nbytes
