"""Shuffle a corpus into training shards with a two-pass external shuffle that runs in the JVM.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. Concatenated, the buckets form a uniformly random permutation of
the corpus (Sanders, 1998), which is split into shards balanced by row count. Texts cross the network only once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    element_at,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from nearkin.llm.columns import digest, powers_of_two, let, integer_divide, utf8_size
from nearkin.llm.frames import unique_column_name
from nearkin.operators.joins import Lookup
from nearkin.operators.ranking import running_offsets
from nearkin.sources.workspace import materialize_as_table

BUCKET_BYTES = 32 << 20
# Estimated bytes of memory per record, excluding its text. This also caps the number of records per bucket.
RECORD_OVERHEAD = 512


def write_shards(
    docs: DataFrame, path: str, n_shards: int, **options: int | str
) -> DataFrame:
    """Write the output of `assign_shards` to a new directory as Parquet partitioned by shard, and read it back.

    Each file is sorted by slot. If the directory already exists, the write fails and leaves it unchanged.
    """
    sharded = assign_shards(docs, n_shards, **options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add zero-based `shard` and `slot` (position in the shard) columns. Shard sizes differ by at most one row.

    The order is determined by the seed, ids and texts, including nulls. Rows with the same id and text are shuffled
    independently, based on their input position. With fewer rows than shards, some or all shards are empty.
    A text larger than a bucket is not split. Existing `shard` and `slot` columns are replaced.
    """
    if n_shards < 1 or bucket_bytes < 1:
        raise ValueError(
            "the number of shards and the size of a bucket must be positive"
        )
    key, bucket, rank, plan = (
        unique_column_name(name, docs) for name in ("_key", "_bucket", "_rank", "_plan")
    )
    records, sizes = _make_keys_unique(
        docs.withColumn(key, digest(lit(seed), id_column, text_column)),
        key,
        text_column,
    )
    n_rows, n_bytes = sizes.agg(
        count("*"), F.sum(col("bytes") + RECORD_OVERHEAD)
    ).first()
    bucket_id = pmod(col(key)["low"], lit(math.ceil((n_bytes or 1) / bucket_bytes)))

    counts = (
        sizes.groupBy(bucket_id.alias(bucket))
        .agg(count("*").alias("n"))
        .withColumn("corpus", lit(0))
    )
    offsets = running_offsets(counts, "corpus", bucket, col("n"), "offset").repartition(
        bucket
    )
    permutation = fisher_yates(col("n").cast("int"), xxhash64(lit(seed), bucket))
    plans = offsets.select(
        bucket, struct("offset", permutation.alias("places")).alias(plan)
    )

    ranked = records.withColumn(bucket, bucket_id).withColumn(
        rank, row_number().over(Window.partitionBy(bucket).orderBy(key))
    )
    # A sort-merge join reuses the bucket partitioning and holds only one bucket's permutation at a time.
    position = col(plan)["offset"] + element_at(col(plan)["places"], col(rank))
    shard = integer_divide(position * n_shards, n_rows or 1)
    slot = position - integer_divide(shard * n_rows + n_shards - 1, n_shards)
    sharded = ranked.join(plans.hint("merge"), bucket).withColumns(
        {"shard": shard.cast("int"), "slot": slot}
    )
    return sharded.drop(key, bucket, rank, plan)


def fisher_yates(n: Column, seed: Column) -> Column:
    """Return the final positions of `n` items after swapping each item i, in order, with a random position <= i.

    Spark arrays are immutable, and copying on every swap would cost O(n^2). Instead, swap i is modeled as two moves:
    move i puts item i at the sampled position, and move n + i puts the displaced item at position i. A moved item
    is displaced by the next swap that samples its position. Resolving these chains by pointer doubling gives the
    final permutation in O(n log n) steps.
    """

    def build_move(move_id: Column) -> Column:
        target = when(
            move_id < n, pmod(xxhash64(seed, move_id), move_id + 1).cast("int")
        ).otherwise(move_id - n)
        return struct(
            target.alias("place"), (move_id % n).alias("swap"), move_id.alias("number")
        )

    def find_successors(sorted_moves: Column) -> Column:
        def build_link(move: Column, i: Column) -> Column:
            next_move = get(sorted_moves, i + 1)
            successor = when(
                next_move["place"] == move["place"], n + next_move["swap"]
            ).otherwise(move["number"])
            return struct(move["number"].alias("number"), successor.alias("leads_to"))

        return sort_array(transform(sorted_moves, build_link))["leads_to"]

    def resolve_positions(moves: Column) -> Column:
        successors = let(sort_array(moves), find_successors)
        last_moves = aggregate(
            powers_of_two(n),
            successors,
            lambda acc, _: transform(acc, lambda i: acc[i]),
        )
        return transform(
            F.slice(last_moves, 1, n), lambda move_id: moves[move_id]["place"]
        )

    return let(transform(sequence(lit(0), 2 * n - 1), build_move), resolve_positions)


def _make_keys_unique(
    records: DataFrame, key: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the records with duplicate keys made unique, and a (key, bytes) row for each record.

    Duplicates are materialized with their new keys so that a task retry cannot assign different ones.
    """
    size = utf8_size(text_column).alias("bytes")
    key_counts = materialize_as_table(
        records.groupBy(key, size).agg(count("*").alias("n"))
    )
    unique_keys = key_counts.filter("n = 1").drop("n")
    duplicate_keys = key_counts.filter("n > 1").select(key)
    if duplicate_keys.isEmpty():
        return records, unique_keys
    lookup = Lookup(duplicate_keys, [key])
    rekeyed = lookup.join(records, "left_semi").withColumn(
        key, digest(key, monotonically_increasing_id())
    )
    rekeyed = materialize_as_table(rekeyed)
    return lookup.join(records, "left_anti").union(rekeyed), unique_keys.union(
        rekeyed.select(key, size)
    )
