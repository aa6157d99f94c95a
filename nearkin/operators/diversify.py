"""Diversity re-ranking of shortlists with maximal marginal relevance (MMR)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearkin.kernels.dense import to_matrix
from nearkin.kernels.matching import denoise_scores
from nearkin.operators.joins import lookup_join
from nearkin.operators.weighting import DOCUMENT_KEYS
from nearkin.settings import RANK_DECIMALS


def diversify(
    shortlists: DataFrame, vectors: DataFrame, n: int, relevance_weight: float
) -> DataFrame:
    """Select up to `n` rows per seed from (corpus, seed_id, doc_id, score, rank) by maximal marginal relevance.

    Each step maximizes `relevance_weight` * score - (1 - `relevance_weight`) * the highest cosine similarity to an
    already selected document (Carbonell and Goldstein, 1998); `rank` becomes the selection order. Each group is a
    single shortlist, so its size is fixed.
    """
    columns = ["corpus", "seed_id", "doc_id", "score"]

    def rerank(shortlist: pa.Table) -> pa.Table:
        shortlist = shortlist.sort_by("doc_id")
        matrix = to_matrix(shortlist["vec"])
        weighted_scores = relevance_weight * np.asarray(shortlist["score"])
        similarities = denoise_scores(matrix @ matrix.T)
        selected: list[int] = []
        for _ in range(min(n, len(shortlist))):
            redundancy = similarities[selected].max(axis=0) if selected else 0.0
            mmr_scores = np.round(
                weighted_scores - (1 - relevance_weight) * redundancy, RANK_DECIMALS
            )
            mmr_scores[selected] = -np.inf
            selected.append(int(mmr_scores.argmax()))
        return (
            shortlist.select(columns)
            .take(selected)
            .append_column("rank", [np.arange(1, len(selected) + 1, dtype=np.int32)])
        )

    candidates = lookup_join(shortlists, vectors, DOCUMENT_KEYS)
    return candidates.groupBy("corpus", "seed_id").applyInArrow(
        rerank, shortlists.select(*columns, "rank").schema
    )
