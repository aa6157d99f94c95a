"""Sparse matrix products for a single slice or tile of a matrix."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Dense multiplication is cheaper for a column shared by more than this fraction of row pairs.
DENSE_COLUMN_THRESHOLD = 0.002
# Entries per padded batch, kept small so that the gathered dense rows fit in the CPU cache.
BATCH_CELLS = 2048
# Entries that `pair_products` materializes per batch, on each side.
PAIR_CELLS = 1 << 18

PaddedBatches = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SparseRows:
    """Compressed sparse row (CSR) matrix. The entries of row i are stored at `starts[i]:starts[i + 1]`."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_lengths(
        cls, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> SparseRows:
        return cls(
            np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), columns, values
        )

    @classmethod
    def from_arrow(cls, rows: pa.Table | pa.RecordBatch) -> SparseRows:
        """Read the parallel list columns `term_ids` and `weights`."""
        lengths = np.asarray(pc.list_value_length(rows["term_ids"]))
        return cls.of_lengths(
            lengths,
            *(
                np.asarray(pc.list_flatten(rows[name]))
                for name in ("term_ids", "weights")
            ),
        )

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> SparseRows:
        is_nonzero = matrix != 0
        return cls.of_lengths(
            is_nonzero.sum(axis=1),
            np.flatnonzero(is_nonzero) % matrix.shape[1],
            matrix[is_nonzero],
        )

    def to_arrow(self) -> dict[str, pa.ListArray]:
        """Convert to the Arrow list columns that `from_arrow` reads."""
        arrays = {"term_ids": self.columns.astype(np.int32), "weights": self.values}
        return {
            name: pa.ListArray.from_arrays(self.starts.astype(np.int32), flat)
            for name, flat in arrays.items()
        }

    def __len__(self) -> int:
        return len(self.starts) - 1

    def __getitem__(self, rows: slice) -> SparseRows:
        starts = self.starts[rows.start : rows.stop + 1]
        entries = slice(starts[0], starts[-1])
        return SparseRows(
            starts - starts[0], self.columns[entries], self.values[entries]
        )

    @property
    def width(self) -> int:
        return int(self.columns.max(initial=-1)) + 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def cell_rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        lengths = self.starts[rows + 1] - self.starts[rows]
        offsets = self.starts[rows + 1] - np.cumsum(lengths)
        indices = np.repeat(offsets, lengths) + np.arange(lengths.sum())
        return SparseRows.of_lengths(
            lengths, self.columns[indices], self.values[indices]
        )

    def keep(self, mask: np.ndarray) -> SparseRows:
        """Filter the stored entries by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return SparseRows(
            np.searchsorted(indices, self.starts),
            self.columns[indices],
            self.values[indices],
        )

    def transposed(self, width: int) -> SparseRows:
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(width)), kind="stable"
        )
        lengths = np.bincount(self.columns, minlength=width)
        return SparseRows.of_lengths(
            lengths, self.cell_rows[order].astype(np.int32), self.values[order]
        )

    def dense(self, column_mask: np.ndarray) -> np.ndarray:
        """Return the columns selected by `column_mask` as a dense matrix."""
        selected = self.keep(column_mask[self.columns])
        matrix = np.zeros((len(self), np.count_nonzero(column_mask)))
        matrix[selected.cell_rows, np.cumsum(column_mask)[selected.columns] - 1] = (
            selected.values
        )
        return matrix

    def padded(self) -> PaddedBatches:
        """Group rows of similar length into zero-padded (rows, columns, values) batches for `multiply_dense`."""
        lengths = self.lengths
        pending = np.argsort(-lengths, kind="stable")
        batches = []
        while len(pending):
            offsets = np.arange(lengths[pending[0]])
            rows, pending = np.split(pending, [BATCH_CELLS // (len(offsets) + 1) + 1])
            is_filled = offsets < lengths[rows, None]
            indices = (self.starts[rows, None] + offsets) * is_filled
            batches.append(
                (rows, self.columns[indices], self.values[indices] * is_filled)
            )
        return batches


def multiply_dense(batches: PaddedBatches, dense: np.ndarray) -> np.ndarray:
    """Multiply a padded sparse matrix by a dense matrix."""
    dense = np.ascontiguousarray(dense)
    product = np.empty((sum(len(rows) for rows, _, _ in batches), dense.shape[1]))
    for rows, columns, values in batches:
        product[rows] = (values[:, None, :] @ dense.take(columns, axis=0))[:, 0]
    return product


def add_product(total: np.ndarray, batches: PaddedBatches, dense: np.ndarray) -> None:
    """Add the result of `multiply_dense` to `total` in place, without materializing the full product."""
    for rows, columns, values in batches:
        total[rows] += (values[:, None, :] @ dense.take(columns, axis=0))[:, 0]


def row_products(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Compute pairwise row dot products of two small blocks: frequent columns densely, the rest via posting lists."""
    width = max(left.width, right.width)
    pair_counts = np.bincount(left.columns, minlength=width) * np.bincount(
        right.columns, minlength=width
    )
    is_frequent = pair_counts > DENSE_COLUMN_THRESHOLD * len(left) * len(right)
    products = left.dense(is_frequent) @ right.dense(is_frequent).T
    is_rare = (pair_counts > 0) & ~is_frequent
    if is_rare.any():
        probes = left.keep(is_rare[left.columns])
        postings = (
            right.keep(is_rare[right.columns]).transposed(width).take(probes.columns)
        )
        flat_indices = (
            np.repeat(probes.cell_rows * len(right), postings.lengths)
            + postings.columns
        )
        partial_products = np.repeat(probes.values, postings.lengths) * postings.values
        products += np.bincount(
            flat_indices, partial_products, minlength=products.size
        ).reshape(products.shape)
    return products


def pair_products(
    left: SparseRows, right: SparseRows, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot products of the given row pairs. The cost per pair is linear in the length of its left row."""
    width = max(left.width, right.width, 1)
    batch_size = max(PAIR_CELLS // width, 1)
    order = np.argsort(right_rows, kind="stable")
    batch_ids = (
        right_rows[order] // batch_size
        + np.cumsum(left.lengths[left_rows[order]]) // PAIR_CELLS
    )
    products = np.zeros(len(order))
    buffer = np.zeros(batch_size * width)
    for pairs in filter(len, np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1)):
        probes = left.take(left_rows[pairs])
        rows = right_rows[pairs]
        right_block = right[rows[0] : rows[-1] + 1]
        flat_indices = right_block.cell_rows * width + right_block.columns
        buffer[flat_indices] = right_block.values
        right_values = buffer[
            np.repeat((rows - rows[0]) * width, probes.lengths) + probes.columns
        ]
        products[pairs] = np.bincount(
            probes.cell_rows, right_values * probes.values, len(pairs)
        )
        buffer[flat_indices] = 0.0
    return products
