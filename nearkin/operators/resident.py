"""The `lanczos` iteration for several large matrices, run entirely on the executors.

Each matrix has a solver task that consumes its Gram product and computes its next block, which is shuffled to the
tasks that hold its rows. A pass stores only its additions to the basis. Rows and earlier steps are never reshuffled,
because a union of RDDs with the same partitioner concatenates matching partitions in order. The driver collects only
the final factors.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from nearkin.kernels.sparse import SparseRows, add_product, multiply_dense
from nearkin.operators.gram import by_corpus, tasks_per_pass, assign_tasks
from nearkin.operators.lanczos import LanczosIteration, Step, require_convergence
from nearkin.session import SMALL_BATCH, small_arrow_batches
from nearkin.settings import MAX_PASSES
from nearkin.sources.workspace import shared_folder

# Maximum number of partial products a solver task sums. Above this, they are pre-aggregated into this many buckets.
MOST_SHARES = 32

KeyedRecords = Iterator[tuple[int, Any]]


def cached_leading_directions(
    features: DataFrame, shapes: Sequence[Row], k: int, passes: int | None = None
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Compute `top_singular_vectors` for (corpus, doc_id, term_ids, weights); `shapes` has (corpus, width, cells)."""
    spark = features.sparkSession
    n_tasks = tasks_per_pass(features, shapes)
    names = [shape["corpus"] for shape in shapes]
    widths = [shape["width"] for shape in shapes]
    offsets = list(accumulate((shape["cells"] for shape in shapes), initial=0))
    task_ranges = [
        range(int(a / offsets[-1] * n_tasks), int((b - 1) / offsets[-1] * n_tasks) + 1)
        for a, b in pairwise(offsets)
    ]

    def advance_solver(
        matrix_id: int, records: KeyedRecords, iteration: int, is_last: bool
    ) -> KeyedRecords:
        solver = LanczosIteration(widths[matrix_id], k, is_short=bool(passes))
        product = None
        for _, record in records:
            if isinstance(record, np.ndarray):
                product = record if product is None else product + record
            elif "block" in record:
                solver.repeat(record)
        if product is not None:
            solver.absorb(product, is_last)
        elif iteration > 0:
            return
        if solver.has_converged or is_last:
            yield matrix_id, {
                "factors": solver.leading(k),
                "has_converged": solver.has_converged,
            }
        else:
            yield matrix_id, solver.last_step()

    def route_block(record: tuple[int, Step]) -> KeyedRecords:
        matrix_id, step = record
        return (
            (task_id, (matrix_id, step["block"]))
            for task_id in task_ranges[matrix_id]
            if "block" in step
        )

    shared_folder(spark)
    n_passes = passes or MAX_PASSES.of(features)
    history = []
    replay_from = {}
    results = {}
    with small_arrow_batches(spark):
        slices = _slice_matrices(
            assign_tasks(features, shapes, n_tasks), names, widths, n_tasks
        )
        slices.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            state = spark.sparkContext.emptyRDD().partitionBy(len(names))
            for iteration in range(n_passes + 1):
                step = partial(
                    advance_solver, iteration=iteration, is_last=iteration == n_passes
                )
                history.append(
                    new_steps := _checkpoint_steps(
                        state.mapPartitionsWithIndex(step, True).mapPartitions(
                            _release_memory, True
                        )
                    )
                )
                for matrix_id, summary in new_steps.mapValues(_step_summary).collect():
                    if "factors" in summary:
                        results[names[matrix_id]] = summary
                        del replay_from[matrix_id]
                    elif summary["is_whole"]:
                        replay_from[matrix_id] = iteration
                if not replay_from:
                    break
                products = _partial_gram_products(
                    new_steps.flatMap(route_block).partitionBy(n_tasks), slices
                ).partitionBy(len(names))
                state = reduce(
                    RDD.union, [*history[min(replay_from.values()) :], products]
                )
        finally:
            slices.unpersist()
    if not passes:
        require_convergence(
            [name for name in names if not results[name]["has_converged"]], n_passes
        )
    return {name: summary["factors"] for name, summary in results.items()}


def _slice_matrices(
    rows: DataFrame, names: Sequence[str], widths: Sequence[int], n_tasks: int
) -> RDD:
    """Return (task id, (matrix id, slice)). A slice is a few megabytes of one matrix, padded by row and by column."""

    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for corpus, batch in by_corpus(batches):
            for task_id in batch["task"].unique():
                chunk = batch.select(["term_ids", "weights"]).filter(
                    pc.equal(batch["task"], task_id)
                )
                yield pa.record_batch(
                    {
                        "task": [task_id.as_py()],
                        "piece": [pickle.dumps((names.index(corpus), chunk))],
                    }
                )

    def build_slices(task_id: int, records: KeyedRecords) -> KeyedRecords:
        pending = defaultdict(list)
        pending_bytes = defaultdict(int)

        def flush(matrix_id: int) -> tuple[int, Any]:
            matrix, pending_bytes[matrix_id] = (
                SparseRows.from_arrow(pa.concat_batches(pending.pop(matrix_id))),
                0,
            )
            return task_id, (
                matrix_id,
                (matrix.padded(), matrix.transposed(widths[matrix_id]).padded()),
            )

        for matrix_id, chunk in (pickle.loads(payload) for _, payload in records):
            pending[matrix_id].append(chunk)
            pending_bytes[matrix_id] += chunk.nbytes
            if pending_bytes[matrix_id] >= SMALL_BATCH:
                yield flush(matrix_id)
        yield from map(flush, list(pending))

    return (
        rows.mapInArrow(serialize_chunks, "task bigint, piece binary")
        .rdd.partitionBy(n_tasks)
        .mapPartitionsWithIndex(build_slices, True)
    )


def _partial_gram_products(blocks: RDD, slices: RDD) -> RDD:
    """Return (matrix id, partial product) pairs that sum to each block's product with its Gram matrix A^T A."""

    def multiply_partition(
        task_id: int, records: KeyedRecords
    ) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        block_by_matrix, products = {}, {}
        for _, (matrix_id, record) in records:
            if isinstance(record, np.ndarray):
                block_by_matrix[matrix_id], products[matrix_id] = np.ascontiguousarray(
                    record
                ), np.zeros(record.shape)
            elif matrix_id in block_by_matrix:
                rows, columns = record
                add_product(
                    products[matrix_id],
                    columns,
                    multiply_dense(rows, block_by_matrix[matrix_id]),
                )
        return (
            ((matrix_id, task_id % MOST_SHARES), product)
            for matrix_id, product in products.items()
        )

    partial_products = (
        blocks.union(slices)
        .mapPartitionsWithIndex(multiply_partition)
        .mapPartitions(_release_memory)
    )
    if slices.getNumPartitions() > MOST_SHARES:
        partial_products = partial_products.reduceByKey(
            np.add, slices.getNumPartitions()
        )
    return partial_products.map(lambda kv: (kv[0][0], kv[1]))


def _checkpoint_steps(steps: RDD) -> RDD:
    """Eagerly checkpoint steps to the shared folder, as a recomputed block might differ from the one multiplied."""
    steps.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    steps.count()
    return steps.unpersist(blocking=True)


def _release_memory(records: Iterator) -> Iterator:
    """Yield the records, then release the unused memory that an idle worker would otherwise retain."""
    yield from records
    pa.system_memory_pool().release_unused()


def _step_summary(step: Step) -> Step:
    return {
        name: step[name]
        for name in ("is_whole", "has_converged", "factors")
        if name in step
    }
