"""Block nested loop join for seeds that must be compared with most of a large group.

Each side is shuffled once and materialized as packs: serialized Arrow tables of bounded size, one per row. Each task
holds one partition of seed packs and scans a partition of document packs. Data written therefore scales with the sum of
the two sides, and only reads and multiplications scale with their product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit, xxhash64

from nearkin.operators.tiling import MatchFunction, match_schema, matches_to_batches
from nearkin.settings import TILE_CELLS
from nearkin.sources.workspace import materialize

# Pack size as a fraction of one side of a tile. Kept small because transfer to Python copies a pack several times.
PACK_TILE_FRACTION = 1 / 4
# Per-row overhead of the id columns, in addition to the vector's entries.
ID_CELLS = 16
# Target tasks per core, used to choose the number of document partitions.
TASKS_PER_CORE = 4


def pack_documents(docs: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Materialize dense vectors (*keys, doc_id, vec) as packs range-partitioned by `order`. Reads `docs` three times."""
    return _pack_rows(
        docs.repartitionByRange(_pack_count(docs), *keys, order, "doc_id"),
        keys,
        ["doc_id"],
        "docs",
    )


def match_in_packs(
    seeds: DataFrame,
    doc_packs: DataFrame,
    keys: Sequence[str],
    match: MatchFunction,
    excluded: DataFrame | None = None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Like `match_in_tiles`, but each tile joins a seed pack to a pack from `pack_documents` with the same keys."""
    label_cols = [*keys, *passthrough_cols, "seed_id"]
    rows = seeds.withColumn(
        "doc_id", lit(None).cast(doc_packs.schema["doc_id"].dataType)
    )
    if excluded is not None:
        rows = rows.unionByName(excluded, allowMissingColumns=True)
    n_packs = _pack_count(rows)
    seed_packs = _pack_rows(
        rows.repartition(n_packs, *keys, "seed_id"),
        keys,
        ["seed_id", *passthrough_cols],
        "seeds",
    )

    def match_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for packs in zip(batch["_seeds"], batch["_docs"]):
            seed_side, doc_rows = (
                pa.ipc.open_stream(pack.as_buffer()).read_all() for pack in packs
            )
            n_excluded = len(seed_side) - seed_side["doc_id"].null_count
            if len(seed_rows := seed_side[n_excluded:]):
                matches = match(
                    seed_rows,
                    doc_rows,
                    seed_side.select(["seed_id", "doc_id"]).drop_null(),
                )
                yield from matches_to_batches(
                    matches, seed_rows.select(label_cols), doc_rows
                )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(map(match_batch, batches))

    n_tasks = TASKS_PER_CORE * seeds.sparkSession.sparkContext.defaultParallelism
    coalesced_packs = doc_packs.coalesce(math.ceil(n_tasks / n_packs))
    tiles = coalesced_packs.join(seed_packs.hint("shuffle_replicate_nl"), list(keys))
    return tiles.mapInArrow(match_partition, match_schema(tiles, label_cols))


def _pack_count(rows: DataFrame) -> int:
    total_cells = (
        rows.agg(F.sum(coalesce(array_size("vec"), lit(0)) + ID_CELLS)).first()[0] or 1
    )
    return math.ceil(total_cells / (TILE_CELLS.of(rows) * PACK_TILE_FRACTION))


def _pack_rows(
    rows: DataFrame, keys: Sequence[str], ids: Sequence[str], side: str
) -> DataFrame:
    """Serialize rows into one pack per partition and key group, sorted by id and labelled with the first row's `ids`.

    Rows with a null `doc_id` sort last, so a zero-copy slice separates seeds from their excluded pairs.
    """
    header_cols, pack_col = [*keys, *ids], f"_{side}"
    sort_keys = [(column, "ascending") for column in dict.fromkeys(["doc_id", ids[0]])]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            for group in table["_group"].unique():
                group_rows = (
                    table.filter(pc.equal(table["_group"], group))
                    .sort_by(sort_keys)
                    .combine_chunks()
                )
                yield from group_rows.select(header_cols).take([0]).append_column(
                    pack_col, _serialize_table(group_rows)
                ).to_batches()

    schema = rows.select(*header_cols, lit(None).cast("binary").alias(pack_col)).schema
    return materialize(
        rows.withColumn("_group", xxhash64(*keys)).mapInArrow(pack_partition, schema)
    )


def _serialize_table(rows: pa.Table) -> pa.BinaryArray:
    """Serialize a table to a single binary value in Arrow IPC format, which supports zero-copy reads."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    buffer = sink.getvalue()
    return pa.Array.from_buffers(
        pa.binary(),
        1,
        [None, pa.array([0, buffer.size], pa.int32()).buffers()[1], buffer],
    )
