"""Exact link counts within groups of near-duplicate vectors, without materializing pairs as rows.

Core vectors lie within half the threshold angle of their group's centroid. They are all linked to each other, so a
single aggregate per group counts those links, and a tight cluster takes linear time. The remaining vectors are
boundary vectors (`in_rim`). They are compared with their whole group by matrix multiplication in tiles of bounded
size, each of which returns one count per vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from nearkin.functions.vectors import dot, unit
from nearkin.kernels.dense import to_matrix
from nearkin.kernels.matching import batch_slices
from nearkin.llm.columns import integer_divide
from nearkin.llm.frames import salted_join, materialize_with_rank
from nearkin.operators.scoring import sum_vectors
from nearkin.sources.workspace import materialize_as_table

# Added to the core's cosine threshold so that rounding errors cannot leave two core vectors unlinked.
MARGIN = 1e-9
# Squaring loses precision below this norm. Such vectors are treated as boundary vectors, which are rescaled first.
MIN_NORM = 1e-100


def count_links(members: DataFrame, min_cosine: float, block_size: int) -> DataFrame:
    """Return (node, n_near, group_least) from materialized (node, n_rows, least, vec, group) rows.

    `n_near` is the sum of `n_rows` over the other nodes in the group whose cosine similarity to the node is at least
    `min_cosine`. `group_least` is the minimum of `least` in the group.
    """
    sort_columns = ["group", "in_rim", "node"]
    ranked = materialize_with_rank(
        materialize_as_table(_flag_boundary_nodes(members, min_cosine)),
        sort_columns,
        [*members.columns, "in_rim"],
    )
    ranked = ranked.withColumn("block", integer_divide(col("rank"), block_size))
    group_stats = ranked.groupBy("group").agg(
        F.min("least").alias("group_least"),
        F.sum(when(~col("in_rim"), col("n_rows"))).alias("core_rows"),
        F.min("block").alias("first_block"),
        F.min(when(col("in_rim"), col("block"))).alias("rim_block"),
        F.max("block").alias("last_block"),
    )
    nodes = materialize_as_table(
        salted_join(
            ranked.select("node", "n_rows", "in_rim", "group"), group_stats, "group"
        )
    )

    first_paired_block = (
        when(col("in_rim"), col("first_block"))
        .otherwise(col("rim_block"))
        .alias("first_met")
    )
    replicated = ranked.join(
        nodes.filter("rim_block IS NOT NULL").select(
            "node", first_paired_block, "last_block"
        ),
        "node",
    )
    replicated = replicated.withColumn(
        "met", explode(sequence("first_met", "last_block"))
    )
    n_core_links = when(col("in_rim"), 0).otherwise(col("core_rows") - col("n_rows"))
    with_counts = nodes.join(
        _count_links_in_tiles(replicated, min_cosine), "node", "left"
    )
    return with_counts.select(
        "node",
        (n_core_links + coalesce("n_met", lit(0))).alias("n_near"),
        "group_least",
    )


def group_by_dimension(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the rows and their normalized vectors for each dimension of `vec`, preserving row order."""
    dimensions = np.asarray(pc.list_value_length(table["vec"]))
    for dimension in np.unique(dimensions):
        subset = table.filter(dimensions == dimension)
        yield subset, normalize_rows(subset["vec"])


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension, rescaling them first to avoid overflow and underflow when squaring."""
    matrix = to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _flag_boundary_nodes(members: DataFrame, min_cosine: float) -> DataFrame:
    unit_vector = unit(col("vec").cast("array<double>"), MIN_NORM)
    sums = sum_vectors(
        members.select("group", unit_vector.alias("vec")).dropna(), ["group"]
    )
    centroids = sums.select("group", unit("vec", MIN_NORM).alias("centre"))
    is_core = dot(unit_vector, "centre") >= math.cos(math.acos(min_cosine) / 2) + MARGIN
    return (
        salted_join(members, centroids, "group", "left")
        .withColumn("in_rim", ~is_core.eqNullSafe(True))
        .drop("centre")
    )


def _count_links_in_tiles(replicated: DataFrame, min_cosine: float) -> DataFrame:
    """Return (node, n_met) for links involving a boundary node. A tile is an unordered (`block`, `met`) block pair."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        results = []
        for entries, unit_vectors in group_by_dimension(tile.sort_by("rank")):
            groups, is_boundary, row_counts, blocks = map(
                np.asarray, entries.select(["group", "in_rim", "n_rows", "block"])
            )
            n_lower = np.sum(blocks == tile["lower"][0].as_py())
            upper_start = np.sum(blocks < tile["upper"][0].as_py())
            indices = np.arange(len(entries))
            totals = np.zeros(len(entries), np.int64)
            for rows in batch_slices(n_lower):
                cols = slice(
                    max(rows.start, upper_start),
                    np.searchsorted(groups, groups[rows.stop - 1], "right"),
                )
                links = (unit_vectors[rows] @ unit_vectors[cols].T >= min_cosine) & (
                    indices[rows, None] < indices[cols]
                )
                links &= (groups[rows, None] == groups[cols]) & (
                    is_boundary[rows, None] | is_boundary[cols]
                )
                totals[rows] += np.einsum("ij,j", links, row_counts[cols])
                totals[cols] += np.einsum("ij,i", links, row_counts[rows])
            results.append(pa.table({"node": entries["node"], "n_met": totals}))
        return pa.concat_tables(results)

    tile_key = [
        least("block", "met").alias("lower"),
        greatest("block", "met").alias("upper"),
    ]
    tiles = replicated.select(
        *tile_key, "block", "rank", "group", "in_rim", "node", "n_rows", "vec"
    ).groupBy("lower", "upper")
    return (
        tiles.applyInArrow(count_tile_links, "node bigint, n_met bigint")
        .groupBy("node")
        .agg(F.sum("n_met").alias("n_met"))
    )
