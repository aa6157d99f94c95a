"""Writers for tables and ranked results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from nearkin.functions.fields import to_partition_key

PARTITION_COLUMN = "part"


def write_table(df: DataFrame, path: str, *, split_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back.

    If `split_by` is set, the output is partitioned by that column. Rows are not shuffled by partition value, so
    the largest partition is written by many tasks.
    """
    if split_by is None:
        writer = df.write
    else:
        writer = df.withColumn(
            PARTITION_COLUMN, to_partition_key(split_by)
        ).write.partitionBy(PARTITION_COLUMN)
    writer.option("partitionOverwriteMode", "static").parquet(path, mode="overwrite")
    return read_stored(df.sparkSession, path, df.schema)


def overwrite_partition(df: DataFrame, path: str, partition_value: str) -> DataFrame:
    """Overwrite a single partition, even if `df` is empty, and return the full table."""
    spark = df.sparkSession
    partition_key = (
        spark.range(1).select(to_partition_key(lit(partition_value))).first()[0]
    )
    df.write.parquet(f"{path}/{PARTITION_COLUMN}={partition_key}", mode="overwrite")
    return read_stored(spark, path, df.schema)


def read_stored(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    only: str | None = None,
) -> DataFrame:
    """Read a stored Parquet table. If `only` is set, prune the scan to that value's partition."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(
            StructType([*schema.fields, StructField(PARTITION_COLUMN, StringType())])
        )
    df = reader.parquet(path)
    if only is not None:
        df = df.filter(col(PARTITION_COLUMN) == to_partition_key(lit(only)))
    return df.drop(PARTITION_COLUMN)


def write_recommendations(
    ranked_df: DataFrame, path: str, format: str = "parquet", mode: str = "error"
) -> DataFrame:
    """Write rankings in any Spark format and read them back. Only `overwrite` mode replaces an existing directory."""
    ranked_df.write.format(format).mode(mode).option("header", True).save(path)
    return (
        ranked_df.sparkSession.read.format(format)
        .schema(ranked_df.schema)
        .option("header", True)
        .load(path)
    )


def format_ranking(ranked_df: DataFrame, id_column: str) -> str:
    """Format one seed's recommendations as a line of `(id,score)` pairs in rank order."""
    return ", ".join(
        f"({row[id_column]},{row['score']})"
        for row in ranked_df.orderBy("rank").collect()
    )
