"""Indexes that select the candidate documents each seed is compared with.

`CellIndex` assigns dense unit vectors to cells by nearest centroid, and buckets each cell into shells by the angle to
its centroid. The angle between a seed and a vector is at least the difference of their angles to any centroid. Exact
search uses this bound to prune shells that cannot improve the seed's current results, so an outlier only forces a scan
of its shell, not its whole cell. Approximate search probes only the nearest cells (Jégou, Douze and Schmid, 2011).

Both modes prune before the shuffle. The inner shells of neighbouring cells are packed into blocks of about one tile,
the outer shells of all cells share a separate block, and a seed is replicated once per block it probes. The outer block
grows with the group, so whole-cell probes instead keep every shell in its `home`, the block of its cell.

Bounds cannot distinguish duplicate vectors. Since ties are broken by the smaller id, each partition numbers its
duplicates during indexing, and searches skip those numbered too high to appear in any result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    floor,
    isnan,
    least,
    lit,
    size,
    sqrt,
    xxhash64,
)

from nearkin.kernels.dense import to_matrix
from nearkin.kernels.matching import CandidateBlock, batch_slices
from nearkin.operators.packs import pack_documents
from nearkin.operators.tiling import ROW_OVERHEAD_CELLS, vector_columns
from nearkin.settings import INDEX_BYTES, NOISE_TOLERANCE, TILE_CELLS
from nearkin.sources.workspace import materialize

# Training vectors sampled per centroid: the target, and the minimum when the index memory budget is tight.
SAMPLE_PER_CELL, MIN_SAMPLE_PER_CELL = 32, 8
KMEANS_ITERATIONS = 8
# Each shell spans 5 degrees. Shell s of cell c has the id c * N_SHELLS + s.
N_SHELLS = 36
# Approximate fraction of a group's vectors in inner shells, and the block id for the remaining vectors.
INNER_SHARE, OUTER_BLOCK = 0.8, -1
# Groups with more blocks than this are large: replicating seeds to every block would make the shuffle quadratic.
MOST_COPIES = 4

# Yields the candidate blocks to compare, given a tile's seeds and documents.
CandidateGenerator = Callable[[pa.Table, pa.Table], Iterator[CandidateBlock]]
Known = TypeVar("Known")


class FlatIndex:
    """Single-pass brute-force index that compares each seed with all documents sharing its keys. Reads vectors twice.

    Suited to small seed sets, and to sparse vectors, which are too close to orthogonal for pruning to help.
    """

    def __init__(self, docs: DataFrame, keys: Sequence[str] = ("corpus",)):
        self.docs = docs.select(
            *keys,
            "doc_id",
            *vector_columns(docs),
            *map(lit(0).alias, ("block", "home")),
        )

    def contenders(self, top_k: int, excluded: DataFrame | None = None) -> DataFrame:
        return self.docs

    def routed(self, seeds: DataFrame) -> DataFrame:
        return seeds.withColumn("block", lit(0))

    def visits(self) -> CandidateGenerator:
        return lambda seeds, docs: iter([(np.arange(len(seeds)), np.arange(len(docs)))])


class CellIndex:
    """Index of dense unit vectors (*keys, doc_id, vec), with `n_cells` cells per key group (default: sqrt of its size).

    If that exceeds `INDEX_BYTES`, cell counts are scaled down proportionally and the smallest groups get a single cell.
    Centroids are fitted on a sample, but every vector is indexed and covered by the bounds. The vectors are read three
    times, so they should be cheap to compute or materialized.
    """

    def __init__(
        self,
        docs: DataFrame,
        keys: Sequence[str] = ("corpus",),
        n_cells: int | None = None,
    ):
        self.keys = list(keys)
        docs, sc = (
            self._with_group(docs.select(*keys, "doc_id", "vec")),
            docs.sparkSession.sparkContext,
        )
        grids = _fit_grids(docs, n_cells)
        broadcast_grids = sc.broadcast(
            {group: tuple(grid) for group, grid in grids.items()}
        )

        def index_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _with_duplicate_index(
                _with_columns(rows, **_Grid(*grid).places(to_matrix(rows["vec"])))
                for grid, rows in _iter_group_batches(
                    batches, broadcast_grids.value, ONE_CELL
                )
            )

        docs = docs.withColumn("code", xxhash64("group", "vec")).sortWithinPartitions(
            "code", "doc_id"
        )
        index_columns = dict.fromkeys(("shell", "block", "home"), lit(0))
        index_columns |= {"angle": lit(0.0), "copy": lit(0).cast("bigint")}
        self._filed = indexed = materialize(
            docs.mapInArrow(index_batches, docs.withColumns(index_columns).schema)
        )
        self.docs = indexed.drop("code", "angle", "copy")

        aggs = [
            F.count("*").alias("sizes"),
            F.min("angle").alias("lowest"),
            F.max("angle").alias("highest"),
        ]
        shells = (
            indexed.filter(~isnan("angle"))
            .groupBy("group", "shell", "block")
            .agg(*aggs, F.max("copy"))
            .toArrow()
        )
        shells = shells.sort_by([("group", "ascending"), ("shell", "ascending")])
        groups, *columns, max_duplicate_indices = map(np.asarray, shells.columns)
        self._last_copy = max_duplicate_indices.max(initial=0)
        layouts = {}
        for group, grid in grids.items():
            group_slice = slice(
                np.searchsorted(groups, group), np.searchsorted(groups, group, "right")
            )
            layouts[group] = (tuple(grid), *(column[group_slice] for column in columns))
        self._layouts = sc.broadcast(layouts)
        self.large_groups = [
            group for group, grid in grids.items() if grid.blocks.max() >= MOST_COPIES
        ]
        self._packs: tuple[DataFrame, DataFrame] | None = None

    def in_large_group(self) -> Column:
        """Return a predicate matching rows whose keys belong to one of the `large_groups`."""
        return xxhash64(*self.keys).isin(self.large_groups)

    def packed(self, candidates: DataFrame) -> DataFrame:
        """Pack the large groups' `candidates` by neighbouring shells, caching the result for repeated searches."""
        cached = self._packs
        if cached is None or not cached[0].sameSemantics(candidates):
            packs = pack_documents(
                candidates.filter(self.in_large_group()), self.keys, "shell"
            )
            self._packs = cached = candidates, packs
        return cached[1]

    def contenders(self, top_k: int, excluded: DataFrame | None = None) -> DataFrame:
        """Return the `docs` that can rank in a seed's `top_k` once `excluded` (*keys, seed_id, doc_id) is removed."""
        if self._last_copy < top_k:
            return self.docs
        if excluded is not None:
            hashes = self._filed.select(*self.keys, "doc_id", "code")
            excluded_counts = (
                excluded.join(hashes, [*self.keys, "doc_id"])
                .groupBy("seed_id", "code")
                .count()
            )
            top_k += excluded_counts.agg(F.max("count")).first()[0] or 0
        return self._filed.filter(col("copy") < top_k).select(self.docs.columns)

    def with_nearest_cells(self, seeds: DataFrame, probes: int) -> DataFrame:
        """Add `cells`: each seed's `probes` nearest cells, extended until they hold at least `needed` vectors."""
        layouts = self._layouts

        def select_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for layout, rows in _iter_group_batches(batches, layouts.value, ONE_SHELL):
                yield _with_columns(
                    rows, cells=_Layout.of(layout).nearest_cells(rows, probes)
                )

        seeds = self._with_group(seeds)
        return seeds.mapInArrow(
            select_cells, seeds.withColumn("cells", lit(None).cast("array<int>")).schema
        )

    def routed(self, seeds: DataFrame) -> DataFrame:
        """Replicate each seed per probed `block`: those of its `cells` or, with a `floor`, of other unpruned shells."""
        layouts = self._layouts

        def route_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for fields, rows in _iter_group_batches(batches, layouts.value, ONE_SHELL):
                layout = _Layout.of(fields)
                blocks = (
                    layout.blocks
                    if "floor" in rows.column_names
                    else layout.grid.blocks[layout.shells // N_SHELLS]
                )
                for block, shell_indices in zip(*_group_indices_by_label(blocks)):
                    block_seeds = rows.filter(
                        layout.visited(rows, shell_indices).any(axis=1)
                    )
                    yield _with_columns(
                        block_seeds, block=np.full(len(block_seeds), block, np.int32)
                    )

        seeds = self._with_group(seeds)
        return seeds.mapInArrow(route_seeds, seeds.withColumn("block", lit(0)).schema)

    def visits(self) -> CandidateGenerator:
        """Return a candidate generator that applies the same pruning as `routed` to each shell within a tile."""
        layouts = self._layouts

        def generate_candidates(
            seeds: pa.Table, docs: pa.Table
        ) -> Iterator[CandidateBlock]:
            layout = _Layout.of(layouts.value.get(docs["group"][0].as_py(), ONE_SHELL))
            seeds = seeds.combine_chunks()
            shell_ids, doc_indices = _group_indices_by_label(np.asarray(docs["shell"]))
            for shell_slice in batch_slices(len(shell_ids), N_SHELLS):
                probe_mask = layout.visited(
                    seeds, np.searchsorted(layout.shells, shell_ids[shell_slice])
                )
                yield from zip(
                    map(np.flatnonzero, probe_mask.T), doc_indices[shell_slice]
                )

        return generate_candidates

    def _with_group(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("group", xxhash64(*self.keys))


class _Grid(NamedTuple):
    """A group's centroids, the block id of each cell, and the number of inner shells per cell."""

    centres: np.ndarray | None
    blocks: np.ndarray
    n_inner: int

    def angles(
        self, vectors: np.ndarray, cells: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the vectors' angles to the cells' centroids. Without centroids, return NaN, which disables pruning."""
        return (
            np.full((len(vectors), 1), np.nan)
            if self.centres is None
            else _angles(vectors @ self.centres[cells].T)
        )

    def places(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        angles = self.angles(vectors)
        cells = angles.argmin(axis=1)
        angles = angles.min(axis=1)
        offsets = np.minimum(
            np.nan_to_num(angles) * N_SHELLS / math.pi, N_SHELLS - 1
        ).astype(np.int32)
        homes = self.blocks[cells].astype(np.int32)
        blocks = np.where(offsets < self.n_inner, homes, OUTER_BLOCK).astype(np.int32)
        return {
            "shell": cells.astype(np.int32) * N_SHELLS + offsets,
            "block": blocks,
            "home": homes,
            "angle": angles,
        }


class _Layout(NamedTuple):
    """A group's non-empty shells in sorted order, each with its block id, vector count and angle range."""

    grid: _Grid
    shells: np.ndarray
    blocks: np.ndarray
    sizes: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, fields: tuple) -> _Layout:
        """Build a layout from the plain broadcast tuples, which executors can deserialize without this package."""
        return cls(_Grid(*fields[0]), *fields[1:])

    def nearest_cells(self, seeds: pa.RecordBatch, probes: int) -> pa.ListArray:
        cells, shell_to_cell = np.unique(self.shells // N_SHELLS, return_inverse=True)
        order = np.argsort(self.grid.angles(to_matrix(seeds["vec"]), cells), axis=1)
        sizes = np.bincount(shell_to_cell, self.sizes)[order]
        is_needed = (
            np.cumsum(sizes, axis=1) - sizes < np.asarray(seeds["needed"])[:, None]
        )
        is_selected = is_needed | (np.arange(len(cells)) < probes)
        return pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(is_selected.sum(axis=1))], cells[order[is_selected]]
        )

    def visited(
        self, seeds: pa.RecordBatch | pa.Table, shell_indices: np.ndarray
    ) -> np.ndarray:
        """Return a boolean (seed, shell) mask of which shells at `shell_indices` each seed probes."""
        cells, shell_to_cell = np.unique(
            self.shells[shell_indices] // N_SHELLS, return_inverse=True
        )
        probed = np.asarray(pc.list_flatten(seeds["cells"]))
        seed_idx = np.repeat(
            np.arange(len(seeds)), pc.list_value_length(seeds["cells"])
        )
        mask = np.isin(probed, cells)
        is_probed = np.zeros((len(seeds), len(cells)), bool)
        is_probed[seed_idx[mask], np.searchsorted(cells, probed[mask])] = True
        if "floor" not in seeds.column_names:
            return is_probed[:, shell_to_cell]
        angles = self.grid.angles(to_matrix(seeds["vec"]), cells)[:, shell_to_cell]
        radius = _angles(np.asarray(seeds["floor"]) - NOISE_TOLERANCE)[:, None]
        is_pruned = (angles - radius > self.highest[shell_indices]) | (
            angles + radius < self.lowest[shell_indices]
        )
        return ~(is_probed[:, shell_to_cell] | is_pruned)


ONE_CELL = _Grid(None, np.zeros(1, np.int32), N_SHELLS)
ONE_SHELL = _Layout(ONE_CELL, *np.zeros((5, 1), np.int32))


def _fit_grids(docs: DataFrame, n_cells: int | None) -> dict[int, _Grid]:
    """Fit a grid for each group that is allocated more than one cell."""
    budget = INDEX_BYTES.of(docs)
    target = least(
        F.count("*"), floor(sqrt(F.count("*"))) if n_cells is None else lit(n_cells)
    )
    sizes = docs.groupBy("group").agg(
        F.count("*").alias("size"),
        (F.max(size("vec")) + ROW_OVERHEAD_CELLS).alias("row_cells"),
        target.alias("wanted"),
    )
    # Upper bound on the number of groups that can have two cells within the memory budget.
    max_groups = budget // (2 * MIN_SAMPLE_PER_CELL * 8 * ROW_OVERHEAD_CELLS)
    groups = sizes.filter("wanted > 1").orderBy(desc("size"), "group").take(max_groups)
    max_per_cell = budget / (
        sum(8 * group["wanted"] * group["row_cells"] for group in groups) or 1
    )
    per_cell = min(SAMPLE_PER_CELL, max(MIN_SAMPLE_PER_CELL, max_per_cell))
    counts = {
        group: int(group["wanted"] * min(1.0, max_per_cell / per_cell))
        for group in groups
    }
    counts = {group: count for group, count in counts.items() if count > 1}
    if not counts:
        return {}
    rates = [
        {"group": group["group"], "rate": per_cell * count / group["size"]}
        for group, count in counts.items()
    ]
    with_rates = docs.join(
        broadcast(docs.sparkSession.createDataFrame(pa.Table.from_pylist(rates))),
        "group",
    )
    sampled_docs = with_rates.withColumn(
        "draw", xxhash64("group", "doc_id") / 2.0**64 + 0.5
    ).filter("draw < rate")
    sample = sampled_docs.select("group", "draw", "vec").toArrow().sort_by("draw")

    grids = {}
    indices_by_group = dict(zip(*_group_indices_by_label(np.asarray(sample["group"]))))
    for group, count in counts.items():
        if len(idx := indices_by_group.get(group["group"], [])) > 1:
            n_blocks = math.ceil(
                group["size"] * group["row_cells"] / TILE_CELLS.of(docs)
            )
            grids[group["group"]] = _fit_grid(
                to_matrix(sample["vec"].take(idx)), min(count, len(idx)), n_blocks
            )
    return grids


def _fit_grid(sample: np.ndarray, n_cells: int, n_blocks: int) -> _Grid:
    """Fit a grid's centroids using k-means with k-means++ initialization (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(0)
    init_indices = []
    distances = np.full(len(sample), 2.0)
    for _ in range(n_cells):
        init_indices.append(
            np.searchsorted(np.cumsum(distances)[:-1], rng.random() * distances.sum())
        )
        distances = np.clip(1 - sample @ sample[init_indices[-1]], 0.0, distances)
    centroids = sample[init_indices]
    for _ in range(KMEANS_ITERATIONS):
        np.add.at(centroids, _nearest_centres(sample, centroids), sample)
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    angles = _angles(
        np.sum(sample * centroids[_nearest_centres(sample, centroids)], axis=1)
    )
    n_inner = (
        int(np.quantile(angles, INNER_SHARE) * N_SHELLS / math.pi) + 1
        if n_blocks > 1
        else N_SHELLS
    )
    return _Grid(centroids, _nearest_centres(centroids, centroids[:n_blocks]), n_inner)


def _nearest_centres(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (vectors[rows] @ centroids.T).argmax(axis=1)
            for rows in batch_slices(len(vectors))
        ]
    )


def _iter_group_batches(
    batches: Iterator[pa.RecordBatch], metadata: Mapping[int, Known], default: Known
) -> Iterator[tuple[Known, pa.RecordBatch]]:
    """Yield small batches with their group's metadata. Unknown groups get `default`, batched by vector length."""
    for batch in batches:
        is_indexed = np.isin(batch["group"], list(metadata))
        indexed, unindexed = batch.filter(is_indexed), batch.filter(~is_indexed)
        for group, indices in zip(
            *_group_indices_by_label(np.asarray(indexed["group"]))
        ):
            yield from (
                (metadata[group], indexed.take(indices[rows]))
                for rows in batch_slices(len(indices))
            )
        for indices in _group_indices_by_label(
            np.asarray(pc.list_value_length(unindexed["vec"]))
        )[1]:
            yield default, unindexed.take(indices)


def _with_duplicate_index(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add `copy`: the number of immediately preceding rows with the same group, shell and bitwise-equal vector."""
    prev_key, run_length = None, 0
    for rows in batches:
        bits = to_matrix(rows["vec"]).astype(np.float64).view(np.int64)
        row_keys = np.column_stack([rows["group"], rows["shell"], bits])
        positions = np.arange(len(rows))
        is_run_start = np.r_[
            not np.array_equal(row_keys[0], prev_key),
            (row_keys[1:] != row_keys[:-1]).any(axis=1),
        ]
        duplicate_indices = positions - np.maximum.accumulate(
            np.where(is_run_start, positions, -run_length)
        )
        prev_key = row_keys[-1]
        run_length = duplicate_indices[-1] + 1
        yield _with_columns(rows, copy=duplicate_indices)


def _group_indices_by_label(labels: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct labels and the indices at which each occurs."""
    order = np.argsort(labels, kind="stable")
    distinct, starts = np.unique(labels[order], return_index=True)
    return distinct, np.split(order, starts)[1:]


def _with_columns(
    rows: pa.RecordBatch, **new_columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(rows.column_names, rows.columns)) | new_columns)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1.0, 1.0))
