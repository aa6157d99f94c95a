"""Streaming cogroups: a task buffers one side of each group and streams the other side batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from nearkin.session import task_count

# Maps a group's buffered rows and streamed batches to result batches.
CogroupFunction = Callable[
    [pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def stream_cogroups(
    df: DataFrame,
    keys: Sequence[str],
    passes: Column,
    func: CogroupFunction,
    schema: StructType,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to every group that has rows on both sides, with each side sorted by `order_by`.

    The rows of a group share the `keys` columns and a `task` id. Rows where `passes` is true are streamed; only the
    remaining rows are buffered and must fit in memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(
            _pieces(batches), lambda chunk: chunk["_tile"][0].as_py()
        ):
            buffered = None
            for is_streamed, side_batches in groupby(
                chunks, lambda chunk: chunk["_passes"][0].as_py()
            ):
                if not is_streamed:
                    buffered = pa.Table.from_batches(side_batches).combine_chunks()
                elif buffered is not None:
                    yield from func(buffered, side_batches)

    partitioned = df.repartitionById(task_count(df.sparkSession), "task")
    tagged = partitioned.withColumns({"_tile": xxhash64(*keys), "_passes": passes})
    return tagged.sortWithinPartitions("_tile", *keys, "_passes", *order_by).mapInArrow(
        process_partition, schema
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the group or the side changes."""
    for batch in filter(len, batches):
        boundaries = (
            np.flatnonzero((np.diff(batch["_tile"]) != 0) | np.diff(batch["_passes"]))
            + 1
        )
        yield from (
            batch[start:stop] for start, stop in pairwise([0, *boundaries, len(batch)])
        )
