"""Spark session configuration and job execution helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    # Each sort and aggregation in a task starts by zeroing a memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH = 4 << 20
CONCURRENT_JOBS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str = "nearkin", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONFIG, **(config or {})})
        .getOrCreate()
    )


def task_count(spark: SparkSession) -> int:
    """Return the task count for compute-heavy work, where data size is a poor estimate of cost."""
    return max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )


def round_to_full_waves(spark: SparkSession, num_tasks: int) -> int:
    """Round `num_tasks` down to a multiple of the core count, unless there are fewer tasks than cores.

    This avoids a partial final wave, which would leave cores idle on every training pass.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return num_tasks // num_cores * num_cores or num_tasks


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few megabytes for jobs that send large rows to Python.

    Workers hold several copies of each batch in memory. An explicitly configured batch size is not overridden.
    """
    if spark.conf.get(BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES, SMALL_BATCH)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item in a bounded thread pool, inheriting the caller's job group."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> list[Any]:
    """Run independent actions concurrently and return their results."""
    return run_concurrently(spark, lambda action: action(), actions)
