"""Joins against lookup tables of unknown size, on join keys that may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from nearkin.settings import BROADCAST_BYTES, JOIN_SALTS
from nearkin.sources.workspace import materialize

SKEW_JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


class Lookup:
    """A lookup table that estimates its size once, then uses a broadcast join if small and a shuffle join otherwise.

    Shuffle joins rely on Spark's adaptive skew join to split hot keys. For streaming DataFrames, which do not support
    it, or when it is disabled, the join is salted instead.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], n_bytes: int | None = None
    ):
        self.table = table
        self.keys = list(keys)
        if n_bytes is None:
            n_bytes = table.select(_total_bytes(table)).collect()[0][0]
        self.is_small = n_bytes <= BROADCAST_BYTES.of(table)

    @classmethod
    def stored(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Materialize a lookup table and estimate its size in the same pass."""
        observed = table.observe("size", _total_bytes(table))
        materialized = materialize(observed)
        # Read metrics from the plan: in Spark 4.1, an `Observation` makes the session's MLlib models unserializable.
        size_metric = observed._jdf.queryExecution().observedMetrics().get("size")
        return cls(
            materialized,
            keys,
            size_metric.get().getLong(0) if size_metric.isDefined() else None,
        )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` with the lookup table; `how` is inner, left, left_semi or left_anti."""
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        if not rows.isStreaming and all(
            rows.sparkSession.conf.get(key) == "true" for key in SKEW_JOIN_SETTINGS
        ):
            return rows.join(self.table, self.keys, how)
        return self._salted_join(rows, how)

    def _salted_join(self, rows: DataFrame, how: str) -> DataFrame:
        """Salt the join key with a full-row hash to spread it across tasks, replicating the table once per salt."""
        n_salts = JOIN_SALTS.of(rows)
        # Hashing the source partition id spreads even identical rows, and is deterministic across task retries.
        salted = rows.withColumn(
            "_salt", pmod(F.hash(spark_partition_id(), struct("*")), lit(n_salts))
        )
        replicated = self.table.withColumn(
            "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a one-off join through a `Lookup`. The table is read twice, so it should be cheap or materialized."""
    return Lookup(table, keys).join(rows, how)


def _total_bytes(table: DataFrame) -> Column:
    row_size_sql = " + ".join(
        _bytes(f"`{field.name}`", field.dataType) for field in table.schema
    )
    return F.expr(f"coalesce(sum({row_size_sql}), 0)")


def _bytes(expr: str, data_type: DataType) -> str:
    """Return a SQL expression estimating a value's in-memory size in bytes. Arrays are assumed to be numeric."""
    if isinstance(data_type, StringType):
        return f"coalesce(octet_length({expr}), 0) + 16"
    if isinstance(data_type, ArrayType):
        return f"coalesce(array_size({expr}), 0) * 8 + 16"
    if isinstance(data_type, StructType):
        return " + ".join(
            _bytes(f"{expr}.`{field.name}`", field.dataType) for field in data_type
        )
    return "8"
