"""Ranking and running offsets within groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from nearkin.functions.vectors import rank_key
from nearkin.settings import RANK_DECIMALS
from nearkin.sources.workspace import materialize

# Spark applies a window group limit before the shuffle only for limits below this threshold.
MAP_SIDE_LIMIT = 1_000
TOP_N_BUCKETS = 128


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1. A group's final task receives only partial top-`n` results."""
    if n >= MAP_SIDE_LIMIT:
        salted = df.withColumn(
            "_shortlist", pmod(xxhash64(*df.columns), lit(TOP_N_BUCKETS))
        )
        df = _window_top_n(salted, [*keys, "_shortlist"], order_by, n, rank_col).select(
            *df.columns
        )
    return _window_top_n(df, keys, order_by, n, rank_col)


def _window_top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter(col(rank_col) <= n)


def top_by(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tiebreak_col: str,
    n: int,
    *,
    decimals: int = RANK_DECIMALS,
) -> DataFrame:
    """Return the `n` rows per group with the highest rounded `value_col`, breaking ties by lowest `tiebreak_col`."""
    return top_per_group(
        df, keys, [rank_key(value_col, decimals).desc(), tiebreak_col], n
    )


def running_offsets(
    df: DataFrame, group_col: str, order_col: str, size: Column, output_col: str
) -> DataFrame:
    """Add the sum of `size` over the preceding rows of each group. `order_col` must be unique within a group.

    Rows are range-partitioned and summed within each partition. A group that spans partitions then adds its totals
    from the earlier ones. Only a partition's first group can need this, so at most one row per partition is broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(group_col, order_col).withColumn(
            "_range", spark_partition_id()
        )
    )

    def sum_preceding(amount: Column, keys: list[str], sort_col: str) -> Column:
        return F.sum(amount).over(Window.partitionBy(*keys).orderBy(sort_col)) - amount

    partition_offsets = (
        partitioned.groupBy(group_col, "_range")
        .agg(F.sum(size).alias("_size"))
        .select(
            group_col,
            "_range",
            sum_preceding(col("_size"), [group_col], "_range").alias("_carried"),
        )
        .filter(col("_carried") > 0)
    )
    offset = sum_preceding(size, [group_col, "_range"], order_col) + coalesce(
        "_carried", lit(0)
    )
    return partitioned.join(
        broadcast(partition_offsets), [group_col, "_range"], "left"
    ).select(*df.columns, offset.alias(output_col))
