"""DataFrame helpers for adding result columns to inputs with arbitrary column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from nearkin.functions.planning import evaluate_once
from nearkin.session import task_count
from nearkin.sources.workspace import materialize_as_table


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of the given DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct once per row."""
    temp_column = unique_column_name("_fields", df)
    with_struct = df.withColumn(temp_column, evaluate_once(struct))
    return with_struct.withColumns(
        {
            name: col(temp_column)[name]
            for name in with_struct.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join the non-key columns of `results`, which has at most one row per `key`. Unmatched rows get nulls.

    The join key should differ between distinct rows. Spark's skew join handles heavily duplicated rows.
    """
    key_column = unique_column_name("_key", df, results)
    keyed = df.withColumn(key_column, key).drop(*results.drop("key").columns)
    return keyed.join(
        results.withColumnRenamed("key", key_column), key_column, "left"
    ).drop(key_column)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized DataFrame to a lookup table on a key that may be heavily skewed.

    Rows of `df` are salted with a hash of all their columns. Each lookup row is replicated once per salt that occurs
    with its key: once for a rare key, and at most once per task for a hot key.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(*df.columns), lit(task_count(df.sparkSession)))
    )
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def materialize_with_rank(
    df: DataFrame, order_by: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Materialize the `keep` columns and add a zero-based global `rank` in one shuffle. `order_by` must have no ties.

    Each task numbers its own sorted range partition. One offset per partition is then broadcast to make the ranks
    contiguous.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize_as_table(
        ordered.select(
            *keep,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_number"),
        )
    )
    partition_stats = materialized.groupBy("_range").agg(
        count("*").alias("size"), F.min("_number").alias("first")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - col("size") - col("first")
    with_offsets = materialized.join(
        broadcast(partition_stats.select("_range", offset.alias("_shift"))), "_range"
    )
    return with_offsets.select(*keep, (col("_number") + col("_shift")).alias("rank"))
