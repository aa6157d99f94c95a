"""Partitioning the pairwise comparison of two vector sets into tiles of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from nearkin.kernels.matching import Matches, CandidateBlock
from nearkin.operators.joins import Lookup
from nearkin.operators.passing import stream_cogroups
from nearkin.session import task_count
from nearkin.settings import TILE_CELLS

TILE_KEYS = ["seed_block", "doc_block"]
# Per-row overhead, in cells, on top of the vector's entries.
ROW_OVERHEAD_CELLS = 64
# To avoid idle cores, blocks can shrink to this fraction of the maximum block size.
MIN_TILE_FRACTION = 1 / 32
# Streamed seed blocks can grow to this multiple of the maximum size, provided each core still gets this many tiles.
TALLEST_SHARE, TILES_PER_CORE = 8, 2
# Up to this many rows, multiplying a block by itself in full is faster than bisecting it.
MAX_UNSPLIT_ROWS = 128

# Maps seeds, documents and the seeds' excluded pairs to matches.
MatchFunction = Callable[[pa.Table, pa.Table, pa.Table], Iterator[Matches]]


def vector_columns(vectors: DataFrame) -> list[str]:
    """Return the names of the columns that hold the dense or sparse vectors."""
    return ["vec"] if "vec" in vectors.columns else ["term_ids", "weights"]


def block_count(df: DataFrame, row_cells: Column) -> Column:
    """Return an aggregate for the number of blocks a group needs at `row_cells` cells per row; null if it is empty."""
    max_cells = TILE_CELLS.of(df)
    blocks_to_fill_cores = math.ceil(
        math.sqrt(2 * df.sparkSession.sparkContext.defaultParallelism)
    )
    total_cells = F.sum(row_cells + ROW_OVERHEAD_CELLS)
    parallel_blocks = least(
        ceil(total_cells / (max_cells * MIN_TILE_FRACTION)), lit(blocks_to_fill_cores)
    )
    return when(
        total_cells > 0, greatest(ceil(total_cells / max_cells), parallel_blocks)
    )


def assign_tiles(df: DataFrame, keys: Sequence[str], row_cells: Column) -> DataFrame:
    """Replicate each row to the tiles of its group that need it, adding `seed_block` and `doc_block`.

    Each side of a group is hashed into a number of blocks based on its total `row_cells`, so a small group is a single
    tile and a large one is spread across the cluster. A row with only a `seed_id` goes to every tile of its seed
    block, a row with only a `doc_id` to every tile of its document block, and a row with both to the tile where the
    two blocks intersect. Each tile also gets a `task` id.
    """
    n_seed_blocks, n_doc_blocks = (
        block_count(df, when(col(id_col).isNotNull(), row_cells))
        for id_col in ("seed_id", "doc_id")
    )
    grid = df.groupBy(*keys).agg(
        n_seed_blocks.alias("_high"), n_doc_blocks.alias("_wide")
    )
    return _replicate_to_tiles(Lookup.stored(grid.dropna(), keys).join(df), keys)


def _assign_tall_tiles(
    df: DataFrame, keys: Sequence[str], row_cells: Column
) -> DataFrame:
    """Like `assign_tiles`, but for streamed seeds, using the least replication that keeps all cores busy.

    All groups share one tile size, derived from their combined workload. When that workload is large enough, groups
    are split only as far as memory requires.
    """
    seed_cells, doc_cells = (
        F.sum(when(isnotnull(id_col), row_cells) + ROW_OVERHEAD_CELLS)
        for id_col in ("seed_id", "doc_id")
    )
    group_sizes = Lookup.stored(
        df.groupBy(*keys)
        .agg(seed_cells.alias("_high"), doc_cells.alias("_wide"))
        .dropna(),
        keys,
    )
    total_area = (
        group_sizes.table.agg(
            F.sum(col("_high").cast("double") * col("_wide"))
        ).first()[0]
        or 0.0
    )
    max_cells = TILE_CELLS.of(df)
    n_tiles = TILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    tile_area = max(total_area / n_tiles, (max_cells * MIN_TILE_FRACTION) ** 2)
    tile_width = min(math.sqrt(tile_area), max_cells)
    tile_dims = {
        "_high": min(tile_area / tile_width, max_cells * TALLEST_SHARE),
        "_wide": tile_width,
    }
    block_counts = {name: ceil(col(name) / size) for name, size in tile_dims.items()}
    return _replicate_to_tiles(group_sizes.join(df).withColumns(block_counts), keys)


def _replicate_to_tiles(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replicate each row to every tile that needs it in a grid of `_high` by `_wide` blocks."""

    def explode_block_ids(id_col: str, count_col: str) -> Column:
        own_block = array(pmod(xxhash64(id_col), col(count_col)))
        return explode(
            when(col(id_col).isNull(), sequence(lit(0), col(count_col) - 1)).otherwise(
                own_block
            )
        )

    tile_index = col("seed_block") * col("_wide") + col("doc_block")
    return (
        df.withColumn("seed_block", explode_block_ids("seed_id", "_high"))
        .withColumn("doc_block", explode_block_ids("doc_id", "_wide"))
        .withColumn("task", _task_id(keys, tile_index))
        .drop("_high", "_wide")
    )


def match_in_tiles(
    seeds: DataFrame,
    docs: DataFrame,
    keys: Sequence[str],
    match: MatchFunction,
    excluded: DataFrame | None = None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Run `match` on every tile with both sides, returning (*keys, *passthrough_cols, seed_id, doc_id, score).

    `match` receives a batch of the tile's seeds and all its documents, both sorted by id, plus those seeds' excluded
    pairs, so a task buffers only the documents. The inputs are read twice.
    """
    label_cols = [*keys, *passthrough_cols, "seed_id"]
    combined = seeds.unionByName(docs, allowMissingColumns=True)
    if excluded is not None:
        combined = combined.unionByName(excluded, allowMissingColumns=True)
    tiles = _assign_tall_tiles(combined, keys, array_size(vector_columns(docs)[0]))

    def match_tile(
        doc_rows: pa.Table, seed_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_seed(seed_batches):
            if len(
                seed_rows := batch.filter(pc.is_null(batch["doc_id"])).combine_chunks()
            ):
                matches = match(
                    seed_rows, doc_rows, batch.select(["seed_id", "doc_id"]).drop_null()
                )
                yield from matches_to_batches(
                    matches, seed_rows.select(label_cols), doc_rows
                )

    schema = match_schema(tiles, label_cols)
    return stream_cogroups(
        tiles,
        [*keys, *TILE_KEYS],
        isnotnull("seed_id"),
        match_tile,
        schema,
        ["seed_id", "doc_id"],
    )


def match_within_groups(
    docs: DataFrame,
    keys: Sequence[str],
    match: Callable[[pa.Table, Iterable[CandidateBlock]], Iterator[Matches]],
) -> DataFrame:
    """Self-join variant of `match_in_tiles` that needs half the tiles and half the shuffle.

    Each unordered pair of a group's blocks forms a tile, as does each block on its own. `match` receives a tile's rows
    sorted by id, and candidate blocks that pair disjoint or identical sets of those rows. Together, the candidate
    blocks cover every pair of documents in a group once.
    """
    label_cols = [*keys, "seed_id"]
    grid = docs.groupBy(*keys).agg(
        block_count(docs, array_size(vector_columns(docs)[0])).alias("_blocks")
    )
    own_block = pmod(xxhash64("doc_id"), col("_blocks"))
    other_block = col("_other")
    low = least(own_block, other_block)
    high = greatest(own_block, other_block)
    tiles = (
        Lookup.stored(grid.dropna(), keys)
        .join(docs)
        .withColumn("_other", explode(sequence(lit(0), col("_blocks") - 1)))
        .withColumns(
            {
                "seed_id": col("doc_id"),
                "seed_block": low,
                "doc_block": high,
                "side": own_block - other_block,
            }
        )
        .withColumn("task", _task_id(keys, shiftright(high * (high + 1), 1) + low))
        .drop("_blocks", "_other")
    )

    def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by("doc_id")
        sides = np.asarray(rows["side"])
        candidate_blocks = [
            (np.flatnonzero(sides < 0), np.flatnonzero(sides > 0)),
            *_bisect_block(np.flatnonzero(sides == 0)),
        ]
        yield from matches_to_batches(
            match(rows, candidate_blocks), rows.select(label_cols), rows
        )

    return _run_tiles(tiles, keys, label_cols, match_tile)


def _batch_by_seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `seed_id` so that no seed is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        split_index = (
            pc.sum(pc.equal(batch["seed_id"], pending[-1]["seed_id"][-1])).as_py()
            if pending
            else len(batch)
        )
        if split_index < len(batch):
            yield pa.Table.from_batches([*pending, batch[:split_index]])
            pending, batch = [], batch[split_index:]
        pending.append(batch)
    yield pa.Table.from_batches(pending)


def _bisect_block(row_indices: np.ndarray) -> Iterator[CandidateBlock]:
    """Recursively bisect a block, yielding the candidate blocks within each half and then the one between halves."""
    if len(row_indices) <= MAX_UNSPLIT_ROWS:
        yield row_indices, row_indices
        return
    left, right = np.array_split(row_indices, 2)
    yield from (*_bisect_block(left), *_bisect_block(right), (left, right))


def _task_id(keys: Sequence[str], tile_index: Column) -> Column:
    """Assign consecutive task ids to a group's tiles, which distributes them more evenly than hashing."""
    return (F.hash(*keys) % 1_000_000 + tile_index % 1_000_000_000).cast("int")


def matches_to_batches(
    matches: Iterator[Matches], seed_labels: pa.Table, doc_rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Convert matches to record batches, replacing row indices with seed labels and document ids."""
    for seed_indices, doc_indices, scores in matches:
        if len(scores):
            pairs = seed_labels.take(seed_indices).append_column(
                "doc_id", doc_rows["doc_id"].take(doc_indices)
            )
            yield from pairs.append_column("score", [scores]).to_batches()


def match_schema(tiles: DataFrame, label_cols: Sequence[str]) -> StructType:
    """Return the output schema of `matches_to_batches`."""
    return tiles.select(
        *label_cols, "doc_id", lit(None).cast("double").alias("score")
    ).schema


def _run_tiles(
    tiles: DataFrame,
    keys: Sequence[str],
    label_cols: Sequence[str],
    match_tile: Callable,
) -> DataFrame:
    partitioned = tiles.repartitionById(task_count(tiles.sparkSession), "task")
    return partitioned.groupBy("task", *keys, *TILE_KEYS).applyInArrow(
        match_tile, match_schema(tiles, label_cols)
    )
