"""Embedding deduplication by sorted random-projection LSH (Charikar, 2002; Ravichandran, Pantel and Hovy, 2005).

Each pass builds a bit signature per vector from the signs of its random projections. Sorting by signature tends to
place similar vectors close together, so each vector is compared only with a sliding window of its successors. Pairs
that pass the exact cosine check become edges, and the edges from all passes are merged into connected components.
Edges within each component are then counted exactly, including those that never fell in a window.

Exact duplicates are aggregated first and searched once. Each sort order is split into blocks that overlap by one
window, so even a very large label or near-duplicate cluster is spread over many tasks. The full set of pairs is never
materialized: a block emits at most one row per vector, which is enough to preserve connectivity.

The passes shuffle signatures rather than vectors. The Hamming distance between two signatures estimates the angle, so
a vector is sent only to the blocks where a neighbour has a similar signature.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    when,
)

from nearkin.kernels.dense import to_lists
from nearkin.kernels.matching import batch_slices
from nearkin.llm.columns import digest, integer_divide
from nearkin.llm.frames import salted_join, materialize_with_rank
from nearkin.llm.link_counts import group_by_dimension, count_links, normalize_rows
from nearkin.operators.graphs import component_labels
from nearkin.sources.workspace import materialize_as_table

# A signature is stored as two non-negative 64-bit integers.
HALF_BITS = 63
SIGNATURE_BITS = 2 * HALF_BITS
# Minimum probability that a pair at the cosine threshold passes the Hamming distance prefilter.
SCREEN_RECALL = 0.999
WINDOW = 256
MIN_PASSES = 16
WINDOWS_PER_BLOCK = 8


def find_embedding_groups(
    vectors: DataFrame,
    min_cosine: float,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    window: int = WINDOW,
    recall: float = 0.99,
    screen_recall: float = SCREEN_RECALL,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings and return (id, n_links, component_id, kept) for every row.

    `n_links` is the row's number of edges, and `component_id` is the minimum id in its connected component.

    Vectors are compared if they have the same dimension and, when `label_column` is set, the same label. An edge is a
    pair with cosine similarity of at least `min_cosine` in double precision. Its endpoints are assigned to the same
    component with probability at least `recall`; see `estimate_num_passes`. Edge counts are exact within a component
    of any size; see `count_links` for the cost. Setting `screen_recall` to 1 disables the signature prefilter and
    sends every vector to every pass.

    A vector that is null, empty or zero, has a null or non-finite element, or has a null label, gets no edges and is
    kept. Repeated rows are treated as ordinary duplicates. A row with a null id is matched as usual, but is kept only
    if all ids in its component are null. Other columns are ignored, and empty input gives empty output.
    """
    if not (
        0 < min_cosine <= 1
        and 0 < recall < 1
        and 0 < screen_recall <= 1
        and window >= 1
    ):
        raise ValueError(
            "the cosine and the recalls must lie between 0 and 1, and the window must be positive"
        )
    vector = col(vector_column)
    label = col(label_column) if label_column else lit(0)
    is_valid = (
        label.isNotNull()
        & forall(vector, lambda x: F.abs(x) < math.inf)
        & exists(vector, lambda x: x != 0)
    )
    keyed = vectors.select(
        id_column,
        when(is_valid, digest(label, vector)),
        digest(label, size(vector)),
        vector,
    )
    keyed = keyed.toDF("id", "key", "scope", "vec")
    row_keys = materialize_as_table(keyed.select("id", "key"))
    distinct_vectors = materialize_as_table(
        keyed.filter("key IS NOT NULL")
        .groupBy("key", "scope", "vec")
        .agg(count("*").alias("n_rows"), F.min("id").alias("least"))
        .withColumn("node", monotonically_increasing_id())
    )

    max_scope_size = (
        distinct_vectors.groupBy("scope").count().agg(F.max("count")).first()[0] or 1
    )
    ranked = _rank_signatures(
        distinct_vectors,
        estimate_num_passes(max_scope_size, min_cosine, window, recall, screen_recall),
        seed,
    )
    candidates = _select_candidates(
        ranked, window, max_hamming_distance(min_cosine, screen_recall)
    )
    components = component_labels(
        _find_spanning_edges(
            candidates.join(distinct_vectors.select("node", "vec"), "node"),
            window,
            min_cosine,
        )
    )
    linked = distinct_vectors.join(components, "node").select(
        "node", "n_rows", "least", "vec", col("merged").alias("group")
    )
    link_counts = count_links(
        materialize_as_table(linked), min_cosine, window * WINDOWS_PER_BLOCK
    )

    results_by_key = distinct_vectors.join(link_counts, "node", "left").select(
        "key",
        (col("n_rows") - 1 + coalesce("n_near", lit(0))).alias("n_links"),
        coalesce("group_least", "least").alias("least"),
    )
    component_id = coalesce("least", "id")
    return salted_join(row_keys, results_by_key, "key", "left").select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def estimate_num_passes(
    n_vectors: int,
    min_cosine: float,
    window: int,
    recall: float,
    screen_recall: float = SCREEN_RECALL,
) -> int:
    """Estimate the number of passes needed to find a pair at `min_cosine` with probability `recall`.

    Assumes the other vectors are uniformly distributed. A pass finds the pair if their signatures have a common prefix
    long enough that only half a window of other vectors is expected to share it.
    """
    prefix_bits = max(1.0, math.log2(2 * n_vectors / window))
    pass_recall = min(
        screen_recall * (1 - math.acos(min_cosine) / math.pi) ** prefix_bits, recall
    )
    return max(MIN_PASSES, math.ceil(math.log1p(-recall) / math.log1p(-pass_recall)))


def max_hamming_distance(min_cosine: float, screen_recall: float) -> int:
    """Return the Hamming distance threshold that retains a pair at `min_cosine` with probability `screen_recall`."""
    n = SIGNATURE_BITS
    p_flip = math.acos(min_cosine) / math.pi
    cdf = accumulate(
        math.comb(n, bits) * p_flip**bits * (1 - p_flip) ** (n - bits)
        for bits in range(n + 1)
    )
    return next(
        (
            bits
            for bits, probability in enumerate(cdf)
            if screen_recall < min(probability, 1)
        ),
        n,
    )


def _rank_signatures(
    distinct_vectors: DataFrame, n_passes: int, seed: int
) -> DataFrame:
    """Return (scope, pass, high, low, node, rank), ranked globally by scope, pass and signature."""
    signatures = distinct_vectors.select(
        "scope",
        "key",
        "node",
        _compute_signatures(col("vec"), n_passes, seed).alias("halves"),
    )
    high, low = (col("halves")[2 * col("pass") + half] for half in range(2))
    # Break ties differently in each pass so that equal signatures do not produce the same windows every time.
    entries = signatures.withColumn(
        "pass", explode(sequence(lit(0), lit(n_passes - 1)))
    ).select(
        "scope",
        "pass",
        high.alias("high"),
        low.alias("low"),
        F.hash("key", "pass").alias("draw"),
        "node",
    )
    return materialize_with_rank(
        entries, entries.columns, keep=["scope", "pass", "high", "low", "node"]
    )


def _compute_signatures(vector: Column, n_passes: int, seed: int) -> Column:
    """Pack the signs of the vector's random projections into two integers per pass, most significant bit first."""

    @arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        bit_values = 1 << np.arange(HALF_BITS)[::-1]
        dims = np.asarray(pc.list_value_length(vectors))
        signatures = np.empty((len(vectors), 2 * n_passes), np.int64)
        for dim in np.unique(dims):
            unit_vectors = normalize_rows(vectors.filter(dims == dim))
            for pass_index in range(n_passes):
                hyperplanes = np.random.default_rng([seed, pass_index]).standard_normal(
                    (2, dim, HALF_BITS)
                )
                for half, normals in enumerate(hyperplanes):
                    signatures[dims == dim, 2 * pass_index + half] = (
                        unit_vectors @ normals > 0
                    ) @ bit_values
        return to_lists(signatures)

    return hash_vectors(vector)


def _select_candidates(ranked: DataFrame, window: int, max_distance: int) -> DataFrame:
    """Return (block, order, rank, node) for rows that pass the Hamming distance prefilter.

    A row passes if another row in the same scope and pass is within `window` ranks and `max_distance` bits of it.
    """
    block_size = window * WINDOWS_PER_BLOCK

    def filter_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        high = np.asarray(block["high"])
        low = np.asarray(block["low"])
        order_keys = np.column_stack(block.select(["scope", "pass"]).flatten().columns)
        order_ids = np.cumsum(
            np.r_[True, (order_keys[1:] != order_keys[:-1]).any(axis=1)]
        )
        is_candidate = np.zeros(len(block), bool)
        for lag in range(1, window + 1):
            distances = np.bitwise_count(high[:-lag] ^ high[lag:]) + np.bitwise_count(
                low[:-lag] ^ low[lag:]
            )
            is_close = (distances <= max_distance) & (
                order_ids[:-lag] == order_ids[lag:]
            )
            is_candidate[:-lag] |= is_close
            is_candidate[lag:] |= is_close
        return (
            block.select(["block", "rank", "node"])
            .append_column("order", [order_ids])
            .filter(is_candidate)
        )

    rank = col("rank")
    block_ids = sequence(
        integer_divide(greatest(rank - window, lit(0)), block_size),
        integer_divide(rank, block_size),
    )
    grouped = ranked.withColumn("block", explode(block_ids)).groupBy("block")
    return grouped.applyInArrow(
        filter_block, "block bigint, rank bigint, node bigint, order bigint"
    )


def _find_spanning_edges(
    candidates: DataFrame, window: int, min_cosine: float
) -> DataFrame:
    """Return distinct (first_id, second_id) edges with the same connected components as all in-window matches."""

    def find_block_edges(block: pa.Table) -> pa.Table:
        spanning_edges = []
        for entries, unit_vectors in group_by_dimension(block.sort_by("rank")):
            ranks, order_ids, nodes = (
                np.asarray(entries[name]) for name in ("rank", "order", "node")
            )
            edges = []
            for batch in batch_slices(len(entries), window):
                cosines = (
                    unit_vectors[batch]
                    @ unit_vectors[batch.start : batch.stop + window].T
                )
                src, dst = pairs = np.add(
                    np.nonzero(np.triu(cosines >= min_cosine, 1)), batch.start
                )
                edges.append(
                    pairs[
                        :,
                        (ranks[dst] - ranks[src] <= window)
                        & (order_ids[src] == order_ids[dst]),
                    ]
                )
            spanning_edges.append(
                np.sort(
                    [
                        nodes,
                        nodes[_find_component_roots(len(entries), np.hstack(edges))],
                    ],
                    axis=0,
                )
            )
        src, dst = np.hstack(spanning_edges)
        return pa.table({"first_id": src, "second_id": dst}).filter(src != dst)

    return (
        candidates.groupBy("block")
        .applyInArrow(find_block_edges, "first_id bigint, second_id bigint")
        .distinct()
    )


def _find_component_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's connected component. Each column of `edges` is one edge."""
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
