"""Manage the shared directory used for checkpoints and as the default location for job output."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nearkin.sources.sinks import read_stored, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it to a warehouse subdirectory if none is configured."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        shared_dir = f"{spark.conf.get(WAREHOUSE_SETTING)}/nearkin-checkpoints"
        if shared_dir.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                f"the warehouse is local; set {CHECKPOINT_SETTING} to a folder that all executors reach"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return `output_dir` if given, otherwise a unique path for the job under the shared directory."""
    return output_dir or f"{shared_folder(spark)}/nearkin-{job_name}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a named subdirectory for a job's single output, so that a rerun overwrites nothing else."""
    return f"{output_folder(spark, output_dir, name)}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, where it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like `materialize`, but as Parquet, which is much smaller for many narrow rows and gives accurate size stats."""
    return write_table(df, output_folder(df.sparkSession, None, "step"))


def materialize_partitioned(
    df: DataFrame, partition_column: str
) -> Callable[[str], DataFrame]:
    """Write a DataFrame partitioned by a column and return a function that reads a single partition."""
    path = output_folder(df.sparkSession, None, "parts")
    write_table(df, path, split_by=partition_column)
    return lambda value: read_stored(df.sparkSession, path, df.schema, only=value)
