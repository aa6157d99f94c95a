"""Connected components and PageRank centrality for similarity graphs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from nearkin.operators.joins import lookup_join
from nearkin.operators.pairs import ordered_pair
from nearkin.operators.tiling import block_count
from nearkin.sources.workspace import materialize, materialize_as_table

STEPS_PER_RUN = 10
# PageRank contributions (`visits`) to a subset of the nodes (`places`) in one block.
FLOW_SCHEMA = "block bigint, places array<int>, visits array<double>"


def connected_components(
    nodes: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `group_id`, the smallest id in the node's component, and `group_size` to rows of (*keys, doc_id).

    `edges` has columns (*keys, first_id, second_id). Each distinct key value is treated as a separate graph.
    """
    labelled = nodes.withColumn("label", col("doc_id"))
    labelled = materialize(
        _relabel(labelled, "label", component_labels(edges, keys), keys)
    )
    groups = labelled.groupBy(*keys, "label").agg(
        F.min("doc_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(labelled, groups, [*keys, "label"]).drop("label")


def component_labels(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return (*keys, node, merged) for every endpoint of `edges` (*keys, first_id, second_id).

    Connected nodes share the same `merged` label. Runs randomized contraction (Bögeholz, Brand and Todor, 2020) until
    no edges remain. This takes logarithmically many steps regardless of graph diameter, and each step processes only
    the edges left by the previous one.
    """
    merge_history = []
    # Write to a table to reset Spark's size estimates. A checkpoint keeps them, and repeated self-joins inflate them.
    edges = materialize_as_table(edges)
    while not edges.isEmpty():
        merges = materialize_as_table(_contract_nodes(edges, keys, len(merge_history)))
        merge_history.append(merges)
        edges = _relabel(
            _relabel(edges, "first_id", merges, keys), "second_id", merges, keys
        )
        edges = edges.filter("first_id != second_id").select(
            *keys, *ordered_pair("first_id", "second_id")
        )
        edges = materialize_as_table(edges.distinct())

    labels = (
        merge_history.pop()
        if merge_history
        else edges.select(*keys, "first_id", "second_id").toDF(*keys, "node", "merged")
    )
    while merge_history:
        labels = _relabel(merge_history.pop(), "merged", labels, keys)
    return labels


def _relabel(
    rows: DataFrame, column: str, merges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace the node ids in `column` with their merged ids. Spark's skew join handles high-degree nodes."""
    mapping = merges.select(
        *keys, col("node").alias(column), col("merged").alias("_merged")
    )
    return (
        rows.join(mapping, [*keys, column], "left")
        .withColumn(column, coalesce("_merged", column))
        .drop("_merged")
    )


def _contract_nodes(edges: DataFrame, keys: Sequence[str], step: int) -> DataFrame:
    """Return (*keys, node, merged), mapping each node to the lowest-hash node among itself and its neighbours."""
    first, second = (
        struct(xxhash64(endpoint, lit(step)).alias("draw"), col(endpoint).alias("id"))
        for endpoint in ("first_id", "second_id")
    )
    return (
        edges.withColumn("node", explode(array("first_id", "second_id")))
        .groupBy(*keys, "node")
        .agg(F.min(least(first, second))["id"].alias("merged"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return (doc_id, centrality), the stationary distribution of a random walk with teleportation (Page et al., 1999).

    `edges` has columns (seed_id, doc_id, score), with positive scores and bounded out-degree. Centrality is
    proportional to the solution of visits = 1 + damping * inflow. Nodes are indexed within blocks of bounded size,
    and the edges between two blocks are packed into one row. In each iteration, every block pre-aggregates its
    contributions per target node before the shuffle, so high in-degree nodes do not cause skew. The state is
    materialized and checked for convergence only every `STEPS_PER_RUN` iterations.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    weight = damping * col("score") / F.sum("score").over(Window.partitionBy("seed_id"))
    edges = materialize_as_table(
        edges.select("seed_id", "doc_id", weight.alias("share"))
    )
    nodes = _index_nodes(nodes, edges)
    tiles = _build_edge_blocks(edges, nodes)
    jumps = nodes.groupBy("block").agg(
        sort_array(collect_list(struct("place", "jumps"))).alias("nodes")
    )
    jumps = materialize_as_table(
        jumps.select("block", "nodes.place", "nodes.jumps").toDF(
            "block", "places", "visits"
        )
    )
    state = jumps.withColumn("visits", transform("visits", lambda x: x / (1 - damping)))
    # Each run of iterations shrinks the error by at least this factor, so the last residual bounds the remaining error.
    contraction = damping**STEPS_PER_RUN
    while True:
        flows = state = state.select(jumps.columns)
        for _ in range(STEPS_PER_RUN):
            flows = (
                flows.groupBy("block")
                .cogroup(tiles.groupBy("block"))
                .applyInArrow(_compute_outflows, FLOW_SCHEMA)
                .union(jumps)
            )
        cogrouped = flows.groupBy("block").cogroup(state.groupBy("block"))
        state = materialize_as_table(
            cogrouped.applyInArrow(
                _merge_flows_with_residual,
                f"{FLOW_SCHEMA}, total double, change double",
            )
        )
        total, residual = state.agg(F.sum("total"), F.sum("change")).first()
        if (
            total is None
            or residual * contraction / (1 - contraction) <= tolerance * total
        ):
            ranks = state.select("block", posexplode("visits").alias("place", "visits"))
            centrality = (col("visits") / lit(total)).alias("centrality")
            return nodes.join(ranks, ["block", "place"]).select("doc_id", centrality)


def _index_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (doc_id, jumps, block, place), where `place` is the zero-based index within the block.

    Nodes that appear only as edge targets get a teleport weight (`jumps`) of zero.
    """
    all_nodes = nodes.select("doc_id", lit(1.0).alias("jumps")).union(
        edges.select("doc_id", lit(0.0))
    )
    all_nodes = materialize(
        all_nodes.groupBy("doc_id").agg(
            F.sum("jumps").alias("jumps"), count("*").alias("cells")
        )
    )
    n_blocks = all_nodes.select(block_count(all_nodes, col("cells"))).first()[0] or 1
    bucketed = all_nodes.select(
        "doc_id", "jumps", pmod(xxhash64("doc_id"), lit(n_blocks)).alias("block")
    )
    local_idx = row_number().over(Window.partitionBy("block").orderBy("doc_id")) - 1
    return materialize_as_table(bucketed.withColumn("place", local_idx))


def _build_edge_blocks(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (block, target_block, target, source, share), with each block pair's edges as arrays sorted by target."""
    node_index = nodes.select("doc_id", "block", "place")
    indexed_edges = edges.join(node_index.toDF("seed_id", "block", "source"), "seed_id")
    indexed_edges = indexed_edges.join(
        node_index.toDF("doc_id", "target_block", "target"), "doc_id"
    )
    edge_list = sort_array(collect_list(struct("target", "source", "share"))).alias(
        "links"
    )
    tiles = indexed_edges.groupBy("block", "target_block").agg(edge_list)
    return materialize(
        tiles.select(
            "block", "target_block", "links.target", "links.source", "links.share"
        )
    )


def _sum_inflows(flows: pa.Table) -> np.ndarray:
    return np.bincount(
        pc.list_flatten(flows["places"]), pc.list_flatten(flows["visits"])
    )


def _compute_outflows(flows: pa.Table, tiles: pa.Table) -> pa.Table:
    """Compute one block's contributions to each of its target blocks from its inflows."""
    ranks = _sum_inflows(flows)
    target_indices = []
    outflows = []
    for tile in zip(tiles["target"], tiles["source"], tiles["share"]):
        targets, sources, weights = (np.asarray(column.values) for column in tile)
        starts = np.flatnonzero(np.diff(targets, prepend=-1))
        target_indices.append(targets[starts])
        outflows.append(np.add.reduceat(weights * ranks[sources], starts))
    columns = [
        tiles["target_block"],
        pa.array(target_indices, pa.list_(pa.int32())),
        pa.array(outflows, pa.list_(pa.float64())),
    ]
    return pa.table(columns, ["block", "places", "visits"])


def _merge_flows_with_residual(flows: pa.Table, before: pa.Table) -> pa.Table:
    """Merge one block's flows into a single row, with their total and L1 distance from the previous state."""
    ranks = _sum_inflows(flows)
    sums = {
        "visits": [ranks],
        "total": [ranks.sum()],
        "change": [np.abs(ranks - _sum_inflows(before)).sum()],
    }
    return pa.table({"block": before["block"], "places": before["places"]} | sums)
