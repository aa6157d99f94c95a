"""Top-N similarity search within one tile, computed in cache-sized batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nearkin.kernels.dense import to_matrix
from nearkin.kernels.sparse import SparseRows, row_products
from nearkin.settings import NOISE_TOLERANCE, RANK_DECIMALS

SEEDS_PER_BATCH = 512
DOCS_PER_BATCH = 1024
INITIAL_DOCS_PER_BATCH = 128
# Sentinel score for an empty top-N slot, lower than any cosine similarity.
PADDING_SCORE = -2.0

Vectors = np.ndarray | SparseRows
# Parallel arrays of seed row indices, document row indices and scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
# Seed row indices, and the row indices of the candidate documents to compare each seed with.
CandidateBlock = tuple[np.ndarray, np.ndarray]


class ExcludedPairs(NamedTuple):
    """Pairs that must not match. `owners` maps seed rows to owners; each exclusion is an (owner, document row) pair."""

    owners: np.ndarray
    banned_owners: np.ndarray
    banned_docs: np.ndarray


def read_vectors(table: pa.Table) -> Vectors:
    """Read dense or sparse vectors from an Arrow table."""
    return (
        to_matrix(table["vec"])
        if "vec" in table.column_names
        else SparseRows.from_arrow(table)
    )


def take(vectors: Vectors, rows: np.ndarray) -> Vectors:
    """Select rows by index, in the given order."""
    return vectors[rows] if isinstance(vectors, np.ndarray) else vectors.take(rows)


def batch_slices(size: int, batch_size: int = SEEDS_PER_BATCH) -> list[slice]:
    """Split `size` rows into slices of at most `batch_size` rows."""
    return [
        slice(start, min(start + batch_size, size))
        for start in range(0, size, batch_size)
    ]


def dot_products(seeds: Vectors, docs: Vectors) -> np.ndarray:
    """Compute pairwise dot products between two small blocks of vectors."""
    return (
        seeds @ docs.T if isinstance(seeds, np.ndarray) else row_products(seeds, docs)
    )


def denoise_scores(
    scores: np.ndarray, tolerance: float = NOISE_TOLERANCE
) -> np.ndarray:
    """Remove numerical noise from dense cosine similarities by setting magnitudes below `tolerance` to 0."""
    return np.where(np.abs(scores) < tolerance, 0.0, scores)


def top_n_columns(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the sorted column indices of each row's top `n` scores, using keys that encode both score and index."""
    width = scores.shape[1]
    keys = scores * 10.0**RANK_DECIMALS
    np.rint(keys, out=keys)
    keys *= width
    keys -= np.arange(width)
    kth = max(width - n, 0)
    keys.partition(kth, axis=1)
    return np.sort(-keys[:, kth:].astype(np.int64) % width, axis=1)


def top_n_matches(
    seeds: Vectors,
    docs: Vectors,
    candidate_blocks: Iterable[CandidateBlock],
    n: int,
    exclude: ExcludedPairs,
    tolerance: float = NOISE_TOLERANCE,
    min_scores: np.ndarray | float = PADDING_SCORE,
    mutual: bool = False,
) -> Iterator[Matches]:
    """Yield each seed's top `n` non-excluded candidates by cosine similarity. Ties go to the lower document index.

    Sparse vectors match only if their similarity is positive, which requires a shared term. Scores clearly below a
    seed's `min_scores` entry are pruned, so it may get fewer than `n` matches. If `mutual` is set, seeds and documents
    are the same rows, and each off-diagonal block updates the matches in both directions.
    """
    is_dense = isinstance(seeds, np.ndarray)
    excluded = np.sort(
        (exclude.banned_owners.astype(np.int64) * len(docs) + exclude.banned_docs)[
            exclude.banned_docs >= 0
        ]
    )
    top_docs = np.zeros((len(seeds), n), np.int64)
    top_scores = np.full((len(seeds), n), PADDING_SCORE)
    thresholds = np.zeros(len(seeds)) + min_scores

    def update_top_n(rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> None:
        # A candidate must reach the current nth-best score, which prunes almost all of them after the first few.
        cutoffs = thresholds[rows] - tolerance - 10.0**-RANK_DECIMALS
        row_idx, col_idx = _nonzero_indices(
            scores > (cutoffs if is_dense else np.maximum(cutoffs, 0.0))[:, None]
        )
        if len(row_idx) == 0:
            return
        new_scores = (
            denoise_scores(scores[row_idx, col_idx], tolerance)
            if is_dense
            else scores[row_idx, col_idx]
        )
        is_row_start = np.diff(row_idx, prepend=-1) > 0
        rows = rows[row_idx[is_row_start]]
        row_idx = np.cumsum(is_row_start) - 1
        pair_keys = (
            exclude.owners[rows[row_idx]].astype(np.int64) * len(docs)
            + columns[col_idx]
        )
        new_scores[
            np.searchsorted(excluded, pair_keys, "right")
            > np.searchsorted(excluded, pair_keys)
        ] = PADDING_SCORE
        all_docs = _append_to_rows(top_docs[rows], row_idx, columns[col_idx], 0)
        all_scores = _append_to_rows(
            top_scores[rows], row_idx, new_scores, PADDING_SCORE
        )
        sort_keys = all_docs - np.rint(all_scores * 10.0**RANK_DECIMALS).astype(
            np.int64
        ) * len(docs)
        top_idx = np.argpartition(sort_keys, n - 1, axis=1)[:, :n]
        top_docs[rows], top_scores[rows] = np.take_along_axis(
            all_docs, top_idx, axis=1
        ), np.take_along_axis(all_scores, top_idx, axis=1)
        thresholds[rows] = np.maximum(thresholds[rows], top_scores[rows].min(axis=1))

    for seed_rows, doc_rows in candidate_blocks:
        for columns in _growing_batch_slices(len(doc_rows)):
            candidates = take(docs, doc_rows[columns])
            for rows in batch_slices(len(seed_rows)):
                scores = dot_products(take(seeds, seed_rows[rows]), candidates)
                update_top_n(seed_rows[rows], doc_rows[columns], scores)
                if mutual and seed_rows[0] != doc_rows[0]:
                    update_top_n(doc_rows[columns], seed_rows[rows], scores.T)
    for rows in batch_slices(len(seeds)):
        is_filled = top_scores[rows] > PADDING_SCORE
        yield np.nonzero(is_filled)[0] + rows.start, top_docs[rows][
            is_filled
        ], top_scores[rows][is_filled]


def neighbour_totals(
    matrix: SparseRows, seed_rows: np.ndarray, doc_rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return each seed's neighbour count, cosine similarity sum and `values`-weighted sum, excluding self-matches."""
    totals = np.zeros((len(seed_rows), 3))
    for rows in batch_slices(len(seed_rows)):
        for columns in batch_slices(len(doc_rows), DOCS_PER_BATCH):
            scores = dot_products(
                matrix.take(seed_rows[rows]), matrix.take(doc_rows[columns])
            )
            scores[seed_rows[rows, None] == doc_rows[columns]] = 0.0
            totals[rows] += np.column_stack(
                [(scores > 0).sum(axis=1), scores.sum(axis=1), scores @ values[columns]]
            )
    return totals


def _growing_batch_slices(size: int) -> Iterator[slice]:
    start = 0
    while start < size:
        stop = min(
            start + min(max(3 * start, INITIAL_DOCS_PER_BATCH), DOCS_PER_BATCH), size
        )
        yield slice(start, stop)
        start = stop


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _append_to_rows(
    matrix: np.ndarray, rows: np.ndarray, values: np.ndarray, fill_value: float
) -> np.ndarray:
    """Return a padded copy of the matrix with each value appended to its row. `rows` must be sorted ascending."""
    counts = np.bincount(rows, minlength=len(matrix))
    extension = np.full((len(matrix), counts.max()), fill_value, matrix.dtype)
    extension[np.arange(counts.max()) < counts[:, None]] = values
    return np.hstack([matrix, extension])
