"""Conversions between Arrow list columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length, non-null lists to a matrix with one row per list."""
    values = np.asarray(pc.list_flatten(vectors))
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.reshape(-1)
    )
