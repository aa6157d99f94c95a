"""All-pairs similarity search: find pairs of sparse unit vectors whose cosine similarity meets a threshold.

Each vector is indexed under a few buckets (`slot`), chosen so that similar vectors share one. A posting holds only the
vector's id and a fixed-size sketch that gives an upper bound on its cosines. Postings in a bucket are filtered pairwise
by matrix multiplication, with hot buckets split into tiles. Identical vectors are deduplicated before indexing.

A candidate pair is stored as an id in the candidate list of the vector with fewer terms. Vectors with similar lists are
verified together in blocks, so a candidate is shuffled once per block that references it rather than once per pair.
Only matching pairs become rows. Vectors with no duplicate or candidate are not shuffled, provided the ids of the other
vectors are small enough to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    signum,
    size,
    struct,
    when,
    xxhash64,
)

from nearkin.kernels.matching import DOCS_PER_BATCH, Matches, batch_slices, read_vectors
from nearkin.kernels.sparse import SparseRows, pair_products, row_products
from nearkin.operators.joins import Lookup, lookup_join
from nearkin.operators.passing import stream_cogroups
from nearkin.operators.ranking import running_offsets
from nearkin.operators.tiling import (
    MIN_TILE_FRACTION,
    ROW_OVERHEAD_CELLS,
    match_in_tiles,
)
from nearkin.session import run_actions_concurrently, task_count
from nearkin.settings import NOISE_TOLERANCE, RANK_DECIMALS, TILE_CELLS
from nearkin.sources.workspace import materialize

# Number of LSH bands in an approximate search. Each band is one chance for a pair to collide.
N_BANDS = 24
# A sketch stores a vector's norm over each of SKETCH_SIZE term bins, quantized upward to SKETCH_STEPS steps.
SKETCH_SIZE, SKETCH_STEPS = 256, 255
POSTINGS_PER_BATCH = 64
# Number of low bits in a bucket id that encode its rarest term. Buckets sharing that term go to the same task.
TERM_BITS = 20
# Vectors are verified together if following the longest candidate for this many hops leads to the same vector.
HOPS = 3
VECTOR_COLUMNS = ["term_ids", "weights"]

# Maps vectors to buckets. A pair needs comparing in a bucket only if the product of its values there meets the threshold.
BucketFunction = Callable[[SparseRows], SparseRows]


def close_pairs(
    vectors: DataFrame,
    threshold: float,
    keys: Sequence[str] = ("corpus",),
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return (*keys, first_id, second_id, score) for all pairs with equal keys whose rounded cosine meets `threshold`.

    Term ids are ordered from common to rare. Only terms up to a pair's rarest shared term contribute to its cosine, so
    it is bounded by the product of the two prefix norms (Anastasiu and Karypis, 2014). A vector is therefore indexed only
    under the rare terms where its prefix norm meets the threshold. The number of pairs checked is added to `compared`.
    """
    min_score = _min_unrounded_score(threshold)

    def bucket_by_rare_terms(rows: SparseRows) -> SparseRows:
        cumulative_squares = np.r_[0.0, np.cumsum(rows.values**2)]
        prefix_norms = (
            np.sqrt(
                cumulative_squares[1:]
                - np.repeat(cumulative_squares[rows.starts[:-1]], rows.lengths)
            )
            + NOISE_TOLERANCE
        )
        return SparseRows(rows.starts, rows.columns, prefix_norms).keep(
            (prefix_norms >= min_score) & (rows.values != 0)
        )

    return _inverted_index_pairs(
        vectors, min_score, keys, bucket_by_rare_terms, compared
    )


def approximate_close_pairs(
    vectors: DataFrame,
    threshold: float,
    keys: Sequence[str] = ("corpus",),
    bands: int = N_BANDS,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return nearly all `close_pairs`, including all pairs of identical vectors, using much smaller LSH buckets.

    In each band, a vector is bucketed by two of its terms, sampled by squared weight so that similar vectors tend to get
    the same terms (Moulton and Jiang, 2018). A pair with a cosine of 0.8 collides in about one band in four.
    """

    def bucket_by_minhash(rows: SparseRows) -> SparseRows:
        rows = rows.keep(rows.values**2 > 0)
        squared_weights, (buckets, rarest_terms) = rows.values**2, np.zeros(
            (2, len(rows), bands), np.int64
        )
        for hash_idx in range(2 * bands):
            term_hashes = np.random.default_rng(hash_idx).standard_exponential(
                rows.width
            )[rows.columns]
            weighted_hashes = term_hashes / squared_weights
            is_min = weighted_hashes == np.repeat(
                np.minimum.reduceat(weighted_hashes, rows.starts[:-1]), rows.lengths
            )
            # The bit pattern of a term's hash identifies both the term and the hash function.
            buckets[:, hash_idx // 2] ^= np.maximum.reduceat(
                term_hashes * is_min, rows.starts[:-1]
            ).view(np.int64)
            sampled_terms = np.maximum.reduceat(rows.columns * is_min, rows.starts[:-1])
            rarest_terms[:, hash_idx // 2] = np.maximum(
                rarest_terms[:, hash_idx // 2], sampled_terms
            )
        buckets = buckets << TERM_BITS | rarest_terms % 2**TERM_BITS
        return SparseRows.of_lengths(
            np.full(len(rows), bands), buckets.ravel(), np.ones(buckets.size)
        )

    return _inverted_index_pairs(
        vectors, _min_unrounded_score(threshold), keys, bucket_by_minhash, compared
    )


def close_pairs_in_tiles(
    vectors: DataFrame, threshold: float, keys: Sequence[str] = ("corpus",)
) -> DataFrame:
    """Compute `close_pairs` by brute-force tile multiplication, for bounded-size groups with no rare columns."""
    min_score = _min_unrounded_score(threshold)
    vectors = vectors.select(*keys, "doc_id", *VECTOR_COLUMNS)

    def match(
        seed_rows: pa.Table, doc_rows: pa.Table, _: pa.Table
    ) -> Iterator[Matches]:
        seeds = read_vectors(seed_rows)
        docs = read_vectors(doc_rows)
        for seed_slice in batch_slices(len(seeds)):
            for doc_slice in batch_slices(len(docs), DOCS_PER_BATCH):
                scores = row_products(seeds[seed_slice], docs[doc_slice])
                seed_idx, doc_idx = np.nonzero(scores >= min_score)
                yield seed_idx + seed_slice.start, doc_idx + doc_slice.start, scores[
                    seed_idx, doc_idx
                ]

    pairs = match_in_tiles(
        vectors.withColumnRenamed("doc_id", "seed_id"), vectors, keys, match
    )
    return pairs.filter("seed_id < doc_id").toDF(
        *keys, "first_id", "second_id", "score"
    )


def ordered_pair(left_col: str, right_col: str) -> list[Column]:
    """Return the smaller of two id columns as `first_id` and the larger as `second_id`."""
    return [
        least(left_col, right_col).alias("first_id"),
        greatest(left_col, right_col).alias("second_id"),
    ]


def _min_unrounded_score(threshold: float) -> float:
    if threshold <= 0:
        raise ValueError("the threshold must be positive")
    return threshold - 0.5 * 10.0**-RANK_DECIMALS


def _inverted_index_pairs(
    vectors: DataFrame,
    min_score: float,
    keys: Sequence[str],
    bucket_fn: BucketFunction,
    compared: Accumulator | None,
) -> DataFrame:
    """Find similar pairs, indexing duplicate vectors once under their lowest id (`leader`). Reads `vectors` three times."""
    vectors = vectors.select(
        xxhash64(*keys, *VECTOR_COLUMNS).alias("code"), *keys, *VECTOR_COLUMNS, "doc_id"
    )
    duplicate_hashes = Lookup.stored(
        vectors.groupBy("code").count().filter("count > 1").select("code"), ["code"]
    )
    possible_duplicates = materialize(duplicate_hashes.join(vectors, "left_semi"))
    singletons = duplicate_hashes.join(vectors, "left_anti")
    distinct_vectors = possible_duplicates.groupBy("code", *keys, *VECTOR_COLUMNS)
    distinct_vectors = distinct_vectors.agg(
        F.min("doc_id").alias("leader"), count("*").alias("n_members")
    )
    distinct_vectors = distinct_vectors.union(
        singletons.withColumn("n_members", lit(1))
    ).drop("code")
    distinct_vectors = materialize(
        _with_postings(distinct_vectors, bucket_fn).withColumn(
            "number", monotonically_increasing_id()
        )
    )
    duplicate_groups = distinct_vectors.filter("n_members > 1").select(
        *keys, *VECTOR_COLUMNS, "leader"
    )

    def build_duplicate_lookup() -> Lookup:
        members = lookup_join(
            possible_duplicates, duplicate_groups, [*keys, *VECTOR_COLUMNS]
        )
        return Lookup.stored(
            members.select(*keys, "leader", "doc_id"), [*keys, "leader"]
        )

    def find_pairs() -> DataFrame:
        candidates = materialize(
            _filter_candidates(
                _tiled_postings(distinct_vectors, keys), keys, min_score, compared
            )
        )
        return _verify_candidates(
            _assign_blocks(candidates), distinct_vectors, keys, min_score
        )

    duplicates, pairs = run_actions_concurrently(
        vectors.sparkSession, build_duplicate_lookup, find_pairs
    )

    def expand_duplicates(rows: DataFrame, id_col: str) -> DataFrame:
        joined = duplicates.join(rows.withColumnRenamed(id_col, "leader"), "left")
        return joined.withColumn(id_col, coalesce("doc_id", "leader")).select(
            *keys, "first_id", "second_id", "score"
        )

    intra_group_pairs = duplicates.table.select(
        *keys, "doc_id", "leader", lit(1.0)
    ).toDF(*keys, "first_id", "second_id", "score")
    cross_group_pairs = expand_duplicates(
        expand_duplicates(pairs, "first_id"), "second_id"
    )
    all_pairs = cross_group_pairs.union(
        expand_duplicates(intra_group_pairs, "second_id").filter("first_id < second_id")
    )
    return all_pairs.filter(col("score") >= min_score).select(
        *keys, *ordered_pair("first_id", "second_id"), "score"
    )


def _with_postings(vectors: DataFrame, bucket_fn: BucketFunction) -> DataFrame:
    """Add each vector's `sketch` and its `postings` array of (slot, reach)."""

    def add_index_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = SparseRows.from_arrow(batch)
            bins = rows.cell_rows * SKETCH_SIZE + rows.columns % SKETCH_SIZE
            norms = np.sqrt(
                np.bincount(bins, rows.values**2, len(rows) * SKETCH_SIZE)
            ).reshape(-1, SKETCH_SIZE)
            sketches = np.ceil(np.minimum(norms, 1.0) * SKETCH_STEPS).astype(np.uint8)
            buckets = bucket_fn(rows)
            postings = pa.StructArray.from_arrays(
                [buckets.columns.astype(np.int64), buckets.values], ["slot", "reach"]
            )
            batch = batch.append_column(
                "sketch", pa.array(map(bytes, sketches), pa.binary())
            )
            yield batch.append_column(
                "postings", pa.ListArray.from_arrays(buckets.starts, postings)
            )

    new_col_types = {
        "sketch": "binary",
        "postings": "array<struct<slot: bigint, reach: double>>",
    }
    schema = vectors.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in new_col_types.items()}
    ).schema
    return vectors.mapInArrow(add_index_columns, schema)


def _tiled_postings(distinct_vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign postings to tiles. Hot buckets are salted, and each pair of salts forms the two `side`s of a `tile`.

    Each tile of a hot bucket gets its own partition key (`route`). Other buckets are partitioned by their rarest term,
    so a vector's postings land in few partitions, where its sketch repeats in adjacent rows and compresses well.
    """
    postings = distinct_vectors.select(
        *keys, "number", size("term_ids").alias("cells"), "sketch", inline("postings")
    )
    n_salts = ceil(count("*") * (2 * SKETCH_SIZE) / TILE_CELLS.of(distinct_vectors))
    hot_buckets = (
        postings.groupBy(*keys, "slot")
        .agg(n_salts.alias("n_parts"))
        .filter("n_parts > 1")
    )
    with_salt_counts = (
        Lookup.stored(hot_buckets, [*keys, "slot"])
        .join(postings, "left")
        .fillna({"n_parts": 1})
    )
    salt = pmod(xxhash64("number"), col("n_parts"))
    other_salt = col("other")
    tile = xxhash64(*keys, "slot", least(salt, other_salt), greatest(salt, other_salt))
    replicated = with_salt_counts.withColumn(
        "other", explode(sequence(lit(0), col("n_parts") - 1))
    )
    side = signum(salt - other_salt).alias("side")
    partition_key = when(col("n_parts") > 1, tile).otherwise(
        xxhash64(*keys, pmod("slot", lit(2**TERM_BITS)))
    )
    return replicated.select(
        *keys,
        "number",
        "cells",
        "sketch",
        "reach",
        tile.alias("tile"),
        side,
        partition_key.alias("route"),
    )


def _filter_candidates(
    postings: DataFrame,
    keys: Sequence[str],
    min_score: float,
    compared: Accumulator | None,
) -> DataFrame:
    """Return each vector's candidate list as (*keys, number, cells, partners, anchor).

    `partners` holds the longer vectors that share a tile with it and pass both upper-bound checks, and `anchor` is the
    longest of them. Length is the number of terms, with ties going to the higher `number`.
    """
    label_cols = [*keys, "number", "cells"]

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_shared_tiles(batches):
            tiles, norm_bounds, sides = (
                np.asarray(rows[name]) for name in ("tile", "reach", "side")
            )
            vector_ids = np.asarray(rows["number"])
            term_counts = np.asarray(rows["cells"])
            sketches = np.frombuffer(
                b"".join(rows["sketch"].to_pylist()), np.uint8
            ).reshape(-1, SKETCH_SIZE)
            # Sketch dot products are integers below 2**24, so float32 is exact.
            sketches = sketches.astype(np.float32)
            tile_ends = np.searchsorted(tiles, tiles, "right")
            if compared is not None:
                compared.add(int(np.sum(tile_ends - np.arange(len(rows)) - 1)))
            for chunk in batch_slices(len(rows), POSTINGS_PER_BATCH):
                upper_bounds = (
                    sketches[chunk]
                    @ sketches[chunk.start : tile_ends[chunk.stop - 1]].T
                )
                left_idx, right_idx = np.add(
                    np.nonzero(
                        upper_bounds >= (min_score - NOISE_TOLERANCE) * SKETCH_STEPS**2
                    ),
                    chunk.start,
                )
                is_pair = (
                    (left_idx < right_idx)
                    & (right_idx < tile_ends[left_idx])
                    & (sides[left_idx] * sides[right_idx] <= 0)
                )
                is_candidate = (
                    is_pair
                    & (vector_ids[left_idx] != vector_ids[right_idx])
                    & (norm_bounds[left_idx] * norm_bounds[right_idx] >= min_score)
                )
                if is_candidate.any():
                    row_idx, counts = np.unique(
                        left_idx[is_candidate], return_counts=True
                    )
                    candidate_idx = right_idx[is_candidate]
                    stops = np.cumsum(counts)
                    candidate_lists = pa.ListArray.from_arrays(
                        np.r_[0, stops], vector_ids[candidate_idx]
                    )
                    longest_idx = candidate_idx[stops - 1]
                    columns = [
                        *rows.select(label_cols).take(row_idx).columns,
                        candidate_lists,
                        term_counts[longest_idx],
                        vector_ids[longest_idx],
                    ]
                    yield pa.record_batch(
                        columns, [*label_cols, "partners", "longest", "anchor"]
                    )

    partitioned = postings.repartition(task_count(postings.sparkSession), "route").drop(
        "route"
    )
    new_cols = [
        array("number").alias("partners"),
        col("cells").alias("longest"),
        col("number").alias("anchor"),
    ]
    schema = postings.select(*label_cols, *new_cols).schema.toNullable()
    candidates = partitioned.sortWithinPartitions("tile", "cells", "number").mapInArrow(
        filter_partition, schema
    )
    candidate_ids = array_distinct(flatten(collect_list("partners"))).alias("partners")
    return candidates.groupBy(*label_cols).agg(
        candidate_ids, F.max(struct("longest", "anchor"))["anchor"].alias("anchor")
    )


def _batch_shared_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch tile-sorted postings so that no tile spans batches, dropping tiles with a single posting."""

    def drop_singleton_tiles(rows: pa.RecordBatch) -> pa.RecordBatch:
        tile_sizes = np.unique(rows["tile"], return_counts=True)[1]
        return rows.filter(np.repeat(tile_sizes > 1, tile_sizes))

    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = np.searchsorted(rows["tile"], rows["tile"][-1].as_py())
        pending = [rows[last_tile_start:]]
        yield drop_singleton_tiles(rows[:last_tile_start])
    yield from map(drop_singleton_tiles, pending)


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Return (*keys, number, partners, block), grouping vectors with similar candidates into bounded-size blocks.

    Candidate lists grow with the number of pairs, so blocks are assigned from list sizes before the lists are shuffled.
    """
    edges = candidates.select("number", "anchor").toDF("anchor", "further")
    paths = candidates.select(
        "number", "anchor", array("anchor", "number").alias("path")
    )
    for _ in range(HOPS - 1):
        paths = paths.join(edges, "anchor", "left").withColumn(
            "anchor", coalesce("further", "anchor")
        )
        paths = paths.select(
            "number", "anchor", array_prepend("path", col("anchor")).alias("path")
        )
    row_size = col("cells") + 2 * size("partners") + ROW_OVERHEAD_CELLS
    max_block_size = TILE_CELLS.of(candidates)
    size_per_core = (
        candidates.agg(F.sum(row_size)).first()[0] or 0
    ) / candidates.sparkSession.sparkContext.defaultParallelism
    block_size = math.ceil(
        min(max(size_per_core, max_block_size * MIN_TILE_FRACTION), max_block_size)
    )
    sized_paths = candidates.select(
        "number", row_size.alias("load"), lit(0).alias("line")
    ).join(paths.drop("anchor"), "number")
    offsets = running_offsets(sized_paths, "line", "path", col("load"), "earlier")
    blocks = Lookup.stored(
        offsets.select("number", expr(f"int(earlier div {block_size}) AS block")),
        ["number"],
    )
    partitioned = blocks.join(candidates.drop("cells", "anchor")).repartitionById(
        task_count(candidates.sparkSession), "block"
    )
    return materialize(partitioned)


def _verify_candidates(
    candidates: DataFrame,
    distinct_vectors: DataFrame,
    keys: Sequence[str],
    min_score: float,
) -> DataFrame:
    """Return (*keys, first_id, second_id, score) for candidate pairs whose exact cosine is at least `min_score`."""
    vectors = distinct_vectors.select(*keys, "number", "leader", *VECTOR_COLUMNS)
    join_keys = [*keys, "number"]
    right_blocks = candidates.select(
        *keys, explode("partners").alias("number"), "block"
    ).distinct()
    left_blocks = candidates.select(*join_keys, "block", lit(False).alias("is_partner"))
    rows = Lookup.stored(
        left_blocks.union(right_blocks.withColumn("is_partner", lit(True))), join_keys
    ).join(vectors)
    rows = rows.unionByName(
        candidates.withColumn("is_partner", lit(False)), allowMissingColumns=True
    )

    def verify_block(
        block: pa.Table, candidate_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # The first half of a block holds its vectors; the second half holds their candidate lists in the same order.
        left_rows = block[: len(block) // 2]
        candidate_lists = block["partners"][len(block) // 2 :]
        left_vectors, candidate_ids = SparseRows.from_arrow(left_rows), np.asarray(
            pc.list_flatten(candidate_lists)
        )
        parent_idx, candidate_ids = np.asarray(pc.list_parent_indices(candidate_lists))[
            np.argsort(candidate_ids)
        ], np.sort(candidate_ids)
        for batch in candidate_batches:
            starts, stops = (
                np.searchsorted(candidate_ids, batch["number"], side)
                for side in ("left", "right")
            )
            right_idx = np.repeat(np.arange(len(batch)), stops - starts)
            left_idx = parent_idx[
                (stops - np.cumsum(stops - starts))[right_idx]
                + np.arange(len(right_idx))
            ]
            scores = pair_products(
                left_vectors, SparseRows.from_arrow(batch), left_idx, right_idx
            )
            if (is_match := scores >= min_score).any():
                matches = left_rows.select([*keys, "leader"]).take(left_idx[is_match])
                matches = matches.append_column(
                    "partner", batch["leader"].take(right_idx[is_match])
                )
                yield from matches.append_column(
                    "score", [scores[is_match]]
                ).to_batches()

    schema = rows.select(
        *keys, "leader", col("leader").alias("partner"), lit(0.0).alias("score")
    ).schema
    rows = rows.withColumns({"task": col("block"), "is_list": isnotnull("partners")})
    pairs = stream_cogroups(
        rows,
        [*keys, "block"],
        col("is_partner"),
        verify_block,
        schema,
        ["is_list", "number"],
    )
    return pairs.toDF(*keys, "first_id", "second_id", "score")
