"""Tests that SVD sends its input matrix to Python workers in Arrow batches of bounded byte size."""

from __future__ import annotations

import pytest

from nearkin.operators import gram, svd
from nearkin.session import small_arrow_batches

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_size_is_bounded_for_wide_rows(spark, monkeypatch):
    original_by_corpus = gram.by_corpus
    n_oversized_batches = spark.sparkContext.accumulator(0)

    def track_oversized_batches(batches):
        for corpus, batch in original_by_corpus(batches):
            n_oversized_batches.add(int(batch.nbytes > 5 << 20))
            yield corpus, batch

    for module in (gram, svd):
        monkeypatch.setattr(module, "by_corpus", track_oversized_batches)
    vector_exprs = ["sequence(0, 999) AS term_ids", "array_repeat(1D, 1000) AS weights"]
    vectors_df = spark.range(1_440, numPartitions=1).selectExpr(
        "'c' AS corpus", "id AS doc_id", *vector_exprs
    )
    monkeypatch.setattr(gram, "MIN_TASK_CELLS", 1_000_000)
    assert svd.truncated_svd(vectors_df, k=1).spectrum.first()[
        "singular_value"
    ] == pytest.approx(1_200)
    assert (
        n_oversized_batches.value == 0
        and spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None
    )


def test_small_arrow_batches_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "9m")
    with small_arrow_batches(session):
        assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "9m"
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "9m"
