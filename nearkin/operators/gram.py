"""Multiply blocks of vectors by the Gram matrix A^T A in one pass, for several sparse matrices A of any row count.

A^T A is never materialized. The product is a sum over the rows of A, and its size depends only on the column count.
A therefore stays on the executors, which compute partial sums, and the driver collects nothing that grows with the data.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from nearkin.kernels.sparse import SparseRows, add_product, multiply_dense
from nearkin.operators.lanczos import Multiply
from nearkin.session import run_concurrently, small_arrow_batches

# Matrix cells per task: the minimum that justifies a task on an idle core, and the maximum one task processes.
MIN_TASK_CELLS = 100_000
MAX_TASK_CELLS = 32_000_000
# Pre-aggregate on the executors if the partial sums could exceed the final result by more than this many bytes.
GATHERED_BYTES = 64 << 20
# Number of column bands per partial sum. Each band is one row, so different tasks can aggregate different bands.
N_BANDS = 64
BAND_SCHEMA = "band int, entries binary"


@contextmanager
def gram_products(features: DataFrame, shapes: Sequence[Row]) -> Iterator[Multiply]:
    """Yield a function computing Gram products in one pass over the cached (corpus, doc_id, term_ids, weights) rows.

    `shapes` holds (corpus, width, cells) for each matrix.
    """
    spark = features.sparkSession
    n_tasks = tasks_per_pass(features, shapes)
    widths = {shape["corpus"]: shape["width"] for shape in shapes}
    bands_by_corpus = {
        corpus: range(i * N_BANDS, (i + 1) * N_BANDS) for i, corpus in enumerate(widths)
    }

    def serialize_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for corpus, batch in by_corpus(batches):
            rows = SparseRows.from_arrow(batch)
            serialized = pickle.dumps(
                (rows.padded(), rows.transposed(widths[corpus]).padded())
            )
            yield pa.record_batch({"corpus": [corpus], "slice": [serialized]})

    def multiply(blocks: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
        broadcasts = dict(
            zip(
                blocks,
                run_concurrently(spark, spark.sparkContext.broadcast, blocks.values()),
            )
        )

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, np.ndarray]]:
            products: dict[str, np.ndarray] = {}
            for batch in batches:
                for corpus, serialized in zip(
                    batch["corpus"].to_pylist(), batch["slice"]
                ):
                    if corpus in broadcasts:
                        block, (rows, columns) = broadcasts[corpus].value, pickle.loads(
                            serialized.as_buffer()
                        )
                        if corpus not in products:
                            products[corpus] = np.zeros(block.shape)
                        add_product(
                            products[corpus], columns, multiply_dense(rows, block)
                        )
            for corpus, product in products.items():
                yield from zip(
                    bands_by_corpus[corpus], np.array_split(product, N_BANDS)
                )

        sums = slices.mapInArrow(
            lambda batches: _sum_band_batches(compute_partial_sums(batches)),
            BAND_SCHEMA,
        )
        if (n_tasks - 1) * max(
            block.nbytes for block in blocks.values()
        ) > GATHERED_BYTES:
            sums = sums.repartitionById(min(n_tasks, N_BANDS), "band")
            sums = sums.mapInArrow(
                lambda batches: _sum_band_batches(_deserialize_bands(batches)),
                BAND_SCHEMA,
            )
        totals = _sum_by_band(_deserialize_bands(sums.toArrow().to_batches()))
        for block in broadcasts.values():
            block.destroy()
        return {
            corpus: np.concatenate(
                [totals[band] for band in bands_by_corpus[corpus]]
            ).reshape(block.shape)
            for corpus, block in blocks.items()
        }

    with small_arrow_batches(spark):
        partitioned = assign_tasks(features, shapes, n_tasks).repartitionById(
            n_tasks, "task"
        )
        slices = partitioned.mapInArrow(
            serialize_slices, "corpus string, slice binary"
        ).persist()
        try:
            yield multiply
        finally:
            slices.unpersist()


def by_corpus(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split each batch by corpus, yielding (corpus, rows) pairs."""
    for batch in batches:
        for corpus in batch["corpus"].unique():
            yield corpus.as_py(), batch.filter(pc.equal(batch["corpus"], corpus))


def tasks_per_pass(features: DataFrame, shapes: Sequence[Row]) -> int:
    """Return the number of tasks to distribute the matrices across."""
    cells = sum(shape["cells"] for shape in shapes)
    cores = features.sparkSession.sparkContext.defaultParallelism
    return max(
        2, min(cells // MIN_TASK_CELLS, cores), math.ceil(cells / MAX_TASK_CELLS)
    )


def assign_tasks(features: DataFrame, shapes: Sequence[Row], n_tasks: int) -> DataFrame:
    """Add `task` by splitting the concatenated matrices into equal ranges, so each spans as few tasks as possible."""
    corpora = [shape["corpus"] for shape in shapes]
    cells = [shape["cells"] for shape in shapes]
    *starts, total = accumulate(cells, initial=0)
    corpus_idx = (array_position(lit(corpora), col("corpus")) - 1).cast("int")
    offset = lit(starts)[corpus_idx] + pmod(xxhash64("doc_id"), lit(cells)[corpus_idx])
    return features.filter(col("corpus").isin(corpora)).withColumn(
        "task", (offset / total * n_tasks).cast("int")
    )


def _sum_by_band(bands: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for band, entries in bands:
        totals[band] = totals[band] + entries if band in totals else entries
    return totals


def _sum_band_batches(
    bands: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for band, entries in _sum_by_band(bands).items():
        yield pa.record_batch(
            {"band": np.int32([band]), "entries": [entries.tobytes()]}
        )


def _deserialize_bands(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for band, entries in zip(batch["band"], batch["entries"]):
            yield band.as_py(), np.frombuffer(entries.as_buffer())
