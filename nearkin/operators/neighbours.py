"""Batch nearest-neighbour search: find the most similar documents for many seeds at once.

Candidate pairs are never materialized as rows. Each seed is shuffled only to the document blocks that could contain a
match. Each task then scores its tile of seeds and documents by matrix multiplication and emits only the top matches.
In groups with many blocks this would replicate seeds too often, so further candidates are read from materialized packs.
Vectors are L2-normalized and either dense (`vec`) or sparse (`term_ids`, `weights`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from nearkin.kernels.matching import (
    PADDING_SCORE,
    ExcludedPairs,
    Matches,
    CandidateBlock,
    top_n_matches,
    read_vectors,
)
from nearkin.operators.cells import CellIndex, FlatIndex
from nearkin.operators.joins import Lookup
from nearkin.operators.packs import match_in_packs
from nearkin.operators.scoring import top_similar
from nearkin.operators.tiling import (
    MatchFunction,
    match_in_tiles,
    match_within_groups,
    vector_columns,
)
from nearkin.session import run_actions_concurrently, small_arrow_batches
from nearkin.settings import DEFAULT_TOP_N, NOISE_TOLERANCE
from nearkin.sources.workspace import materialize

# Number of cells probed per seed in an approximate search.
PROBES = 12

Index = CellIndex | FlatIndex


def as_seeds(vectors: DataFrame) -> DataFrame:
    """Rename `doc_id` to `seed_id` so that documents can be used as seeds."""
    return vectors.withColumnRenamed("doc_id", "seed_id")


def nearest(
    seeds: DataFrame,
    docs: DataFrame | Index,
    n: int = DEFAULT_TOP_N,
    *,
    keys: Sequence[str] = ("corpus",),
    exclude_self: bool = False,
    excluded: DataFrame | None = None,
    variants: Sequence[str] = (),
    noise: float = NOISE_TOLERANCE,
    probes: int | None = None,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return (*keys, seed_id, doc_id, score, rank): each seed's top `n` documents with the same keys, by cosine.

    For dense vectors, the seed's nearest cell gives an initial result, which is refined using only the shells of other
    cells that could beat its lowest score. With `probes`, only that many nearest cells are searched: the result count
    is the same and scores are exact, but matches may be missed. Pass an index as `docs` to reuse it across searches.

    Dense scores smaller than `noise` are treated as 0, and sparse vectors match only with a positive score. `excluded`
    holds distinct (*keys, seed_id, doc_id) pairs to filter out before taking the top `n`.
    Seeds may share a seed_id, and therefore its exclusions, if the `variants` columns distinguish them.
    The number of seed-document comparisons is added to the `compared` accumulator.
    """
    if n < 1:
        raise ValueError("the length of the lists must be positive")
    index = _build_index(docs, keys)
    seed_keys = [*keys, "seed_id"]
    seeds = seeds.select(*keys, *variants, "seed_id", *vector_columns(seeds))
    if excluded is not None:
        doc_blocks = index.docs.select(*keys, "doc_id", "block", "home")
        excluded = materialize(
            excluded.select(*seed_keys, "doc_id")
            .dropna()
            .join(doc_blocks, [*keys, "doc_id"])
        )
    search = _SearchContext(
        index, n, keys, variants, exclude_self, excluded, noise, compared
    )
    if isinstance(index, FlatIndex):
        return search.ranked(search.winners(materialize(seeds)))

    seeds = seeds.withColumn("needed", lit(n + exclude_self))
    if excluded is not None:
        seeds = seeds.join(excluded.groupBy(*seed_keys).count(), seed_keys, "left")
        seeds = seeds.withColumn(
            "needed", col("needed") + coalesce("count", lit(0))
        ).drop("count")
    seeds = materialize(index.with_nearest_cells(seeds, probes or 1).drop("needed"))
    neighbours = search.ranked(search.winners(seeds))
    return neighbours if probes else search.challenged(materialize(neighbours), seeds)


def nearest_others(
    docs: DataFrame,
    n: int = DEFAULT_TOP_N,
    *,
    keys: Sequence[str] = ("corpus",),
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return each document's `nearest` other documents by brute force, for vectors that gain nothing from an index.

    Suited to sparse vectors. Each cosine is computed once and used for both documents. The vectors are read twice.
    """
    if n < 1:
        raise ValueError("the length of the lists must be positive")

    def match(
        rows: pa.Table, candidate_blocks: Iterable[CandidateBlock]
    ) -> Iterator[Matches]:
        vectors = read_vectors(rows)
        row_idx = np.arange(len(rows))
        return top_n_matches(
            vectors,
            vectors,
            _count_comparisons(candidate_blocks, compared),
            n,
            ExcludedPairs(row_idx, row_idx, row_idx),
            mutual=True,
        )

    return top_similar(
        match_within_groups(
            docs.select(*keys, "doc_id", *vector_columns(docs)), keys, match
        ),
        n,
        keys,
    )


def update_neighbours(
    neighbours: DataFrame,
    retained_docs: DataFrame,
    new_docs: DataFrame,
    n: int = DEFAULT_TOP_N,
    *,
    keys: Sequence[str] = ("corpus",),
    compared: Accumulator | None = None,
) -> DataFrame:
    """Incrementally update each document's `n` nearest neighbours after documents are added or removed.

    `retained_docs` holds the stored vectors of remaining documents that already have a neighbour list, and `new_docs`
    those without one. Lists that lost no neighbours are only checked against the new documents; the rest are recomputed.
    """
    seed_keys = [*keys, "seed_id"]
    doc_keys = [*keys, "doc_id"]
    stale_seeds = Lookup.stored(
        neighbours.join(retained_docs.select(*doc_keys), doc_keys, "left_anti")
        .select(*seed_keys)
        .distinct(),
        seed_keys,
    )

    def refine_existing() -> DataFrame:
        seeds = stale_seeds.join(as_seeds(retained_docs), "left_anti").withColumn(
            "cells", array().cast("array<int>")
        )
        search = _SearchContext(
            _build_index(new_docs, keys), n, keys, compared=compared
        )
        return search.challenged(neighbours.join(seeds, seed_keys, "left_semi"), seeds)

    def search_stale_and_new() -> DataFrame:
        seeds = stale_seeds.join(as_seeds(retained_docs), "left_semi").unionByName(
            as_seeds(new_docs)
        )
        return nearest(
            seeds,
            retained_docs.unionByName(new_docs),
            n,
            keys=keys,
            exclude_self=True,
            compared=compared,
        )

    return DataFrame.unionByName(
        *run_actions_concurrently(
            neighbours.sparkSession, refine_existing, search_stale_and_new
        )
    )


def _build_index(docs: DataFrame | Index, keys: Sequence[str]) -> Index:
    if isinstance(docs, Index):
        return docs
    return CellIndex(docs, keys) if "vec" in docs.columns else FlatIndex(docs, keys)


@dataclass(frozen=True)
class _SearchContext:
    """State shared across the phases of a search. The fields mirror the arguments of `nearest`."""

    index: Index
    n: int
    keys: Sequence[str]
    variants: Sequence[str] = ()
    exclude_self: bool = False
    excluded: DataFrame | None = None
    noise: float = NOISE_TOLERANCE
    compared: Accumulator | None = None

    @cached_property
    def docs(self) -> DataFrame:
        return self.index.contenders(self.n + self.exclude_self, self.excluded)

    def ranked(self, matches: DataFrame) -> DataFrame:
        return top_similar(matches, self.n, [*self.keys, *self.variants])

    def challenged(self, neighbours: DataFrame, seeds: DataFrame) -> DataFrame:
        """Refine each seed's top `n` neighbours with candidates from outside its `cells`."""
        seed_keys = [*self.keys, *self.variants, "seed_id"]
        min_scores = neighbours.filter(col("rank") == self.n).select(
            *seed_keys, (col("score") - self.noise).alias("floor")
        )
        candidates = self.challengers(
            materialize(
                seeds.join(min_scores, seed_keys, "left").fillna(
                    {"floor": PADDING_SCORE}
                )
            )
        )
        return self.ranked(candidates.unionByName(neighbours.drop("rank")))

    def challengers(self, seeds: DataFrame) -> DataFrame:
        """Return the top matches for seeds with a minimum score (`floor`), from any block in their group."""
        if isinstance(self.index, FlatIndex) or not self.index.large_groups:
            return self.winners(seeds)
        is_large = self.index.in_large_group()
        excluded = None if self.excluded is None else self.excluded.filter(is_large)
        join_inputs = seeds.filter(is_large), self.index.packed(self.docs)
        matches = match_in_packs(
            *join_inputs, self.keys, self.matcher(), excluded, self.variants
        )
        # Each row holds two packs. At the usual batch size, a worker would hold multiple copies of several such rows.
        with small_arrow_batches(matches.sparkSession):
            matches = materialize(self.ranked(matches)).drop("rank")
        remaining_seeds = seeds.filter(~is_large)
        return (
            matches
            if remaining_seeds.isEmpty()
            else matches.unionByName(self.winners(remaining_seeds))
        )

    def winners(self, seeds: DataFrame) -> DataFrame:
        """Return each seed's top matches in every tile it is routed to, dropping scores below its `floor`."""
        block = col("block" if "floor" in seeds.columns else "home")
        excluded = (
            None if self.excluded is None else self.excluded.withColumn("block", block)
        )
        join_inputs = self.index.routed(seeds), self.docs.withColumn("block", block)
        return match_in_tiles(
            *join_inputs, [*self.keys, "block"], self.matcher(), excluded, self.variants
        ).drop("block")

    def matcher(self) -> MatchFunction:
        n = self.n
        noise = self.noise
        exclude_self = self.exclude_self
        compared = self.compared
        get_candidate_blocks = self.index.visits()

        def match(
            seed_rows: pa.Table, doc_rows: pa.Table, excluded_rows: pa.Table
        ) -> Iterator[Matches]:
            encoded_seed_ids = seed_rows["seed_id"].combine_chunks().dictionary_encode()
            seed_ids = encoded_seed_ids.dictionary
            doc_ids = doc_rows["doc_id"]
            seed_idx = _find_positions(excluded_rows["seed_id"], seed_ids)
            doc_idx = _find_positions(excluded_rows["doc_id"], doc_ids)
            if exclude_self:
                seed_idx = np.r_[seed_idx, np.arange(len(seed_ids))]
                doc_idx = np.r_[doc_idx, _find_positions(seed_ids, doc_ids)]
            exclusions = ExcludedPairs(
                np.asarray(encoded_seed_ids.indices), seed_idx, doc_idx
            )
            candidate_blocks = _count_comparisons(
                get_candidate_blocks(seed_rows, doc_rows), compared
            )
            min_scores = (
                np.asarray(seed_rows["floor"])
                if "floor" in seed_rows.column_names
                else PADDING_SCORE
            )
            return top_n_matches(
                read_vectors(seed_rows),
                read_vectors(doc_rows),
                candidate_blocks,
                n,
                exclusions,
                noise,
                min_scores,
            )

        return match


def _count_comparisons(
    candidate_blocks: Iterable[CandidateBlock], compared: Accumulator | None
) -> Iterator[CandidateBlock]:
    for seed_idx, doc_idx in candidate_blocks:
        if compared is not None:
            compared.add(len(seed_idx) * len(doc_idx))
        yield seed_idx, doc_idx


def _find_positions(
    ids: pa.Array | pa.ChunkedArray, reference_ids: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each id in `reference_ids`, or -1 if it is missing."""
    return np.asarray(pc.index_in(ids, reference_ids).fill_null(-1))
