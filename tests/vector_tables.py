"""Helpers for building materialized vector DataFrames from NumPy matrices."""

from __future__ import annotations

import numpy as np

from nearkin.sources.workspace import materialize


def create_sparse_vectors_df(spark, **matrices):
    rows = [
        (corpus, doc_id, np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for corpus, matrix in matrices.items()
        for doc_id, row in enumerate(matrix)
    ]
    schema = "corpus string, doc_id int, term_ids array<int>, weights array<double>"
    return materialize(spark.createDataFrame(rows, schema))


def create_dense_vectors_df(spark, space):
    rows = [("c", doc_id, vector.tolist()) for doc_id, vector in space.units.items()]
    return materialize(
        spark.createDataFrame(rows, "corpus string, doc_id int, vec array<double>")
    )
