"""Operations on dense vector tables, and scoring a corpus against a single seed. For many seeds, see `neighbours`."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    zip_with,
)

from nearkin.functions.planning import evaluate_once
from nearkin.functions.vectors import denoise_score, dot, unit
from nearkin.kernels.dense import to_matrix
from nearkin.kernels.matching import top_n_columns
from nearkin.operators.joins import lookup_join
from nearkin.operators.ranking import top_by
from nearkin.operators.weighting import DOCUMENT_KEYS
from nearkin.settings import DEFAULT_TOP_N, NOISE_TOLERANCE
from nearkin.sources.workspace import materialize


def scale_by_diagonal(vectors: DataFrame, spectrum: DataFrame) -> DataFrame:
    """Multiply entry i of every `vec` by the i-th singular value of its corpus."""
    diagonal = sort_array(collect_list(struct("component", "singular_value")))[
        "singular_value"
    ]
    return (
        vectors.join(
            _broadcast_corpus_vectors(
                spectrum.groupBy("corpus").agg(diagonal.alias("diagonal"))
            ),
            "corpus",
        )
        .withColumn(
            "vec", zip_with("vec", "diagonal", lambda entry, factor: entry * factor)
        )
        .drop("diagonal")
    )


def l2_normalize(vectors: DataFrame, min_norm: float = 0.0) -> DataFrame:
    """Scale every `vec` to unit length. Vectors whose norm is zero or below `min_norm` become null."""
    return vectors.withColumn("vec", unit("vec", min_norm))


def unit_vectors(vectors: DataFrame, min_norm: float = NOISE_TOLERANCE) -> DataFrame:
    """L2-normalize and materialize the vectors, dropping those whose norm is zero or below `min_norm`."""
    return materialize(l2_normalize(vectors, min_norm)).filter(col("vec").isNotNull())


def sum_vectors(
    vectors: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Return each group's optionally weighted vector sum as (*keys, vec), using map-side aggregation."""
    total = Summarizer.sum(array_to_vector(col("vec")), weight)
    return vectors.groupBy(*keys).agg(vector_to_array(total).alias("vec"))


def extreme_entry_candidates(vectors: DataFrame, n: int) -> DataFrame:
    """Return a superset of the `n` largest and `n` smallest entries per component as (doc_id, component, entry)."""

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("doc_id")
            entries = to_matrix(batch["vec"]).T
            mask = np.zeros(entries.shape, bool)
            for sign in (1, -1):
                np.put_along_axis(mask, top_n_columns(sign * entries, n), True, axis=1)
            components, row_indices = np.nonzero(mask)
            columns = [
                batch["doc_id"].take(row_indices),
                (components + 1).astype(np.int32),
                entries[mask],
            ]
            yield pa.record_batch(columns, ["doc_id", "component", "entry"])

    schema = vectors.select(
        "doc_id", lit(0).alias("component"), lit(0.0).alias("entry")
    ).schema
    return vectors.select("doc_id", "vec").mapInArrow(select_candidates, schema)


def lookup_vector(vectors: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the materialized vectors for the distinct (corpus, doc_id) pairs in `seeds`, keyed by `seed_id`."""
    seed_vectors = lookup_join(
        vectors, seeds.select(*DOCUMENT_KEYS).distinct(), DOCUMENT_KEYS, "left_semi"
    )
    return materialize(
        seed_vectors.select(*vectors.columns).withColumnRenamed("doc_id", "seed_id")
    )


def score_against(vectors: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each vector's cosine similarity to its corpus's single seed as (corpus, seed_id, doc_id, score).

    The score is null if either vector is missing or has a near-zero norm.
    """
    normalized_seeds = seeds.select(
        "corpus", "seed_id", unit("vec", NOISE_TOLERANCE).alias("seed_vec")
    )
    cosine = dot(unit("vec", NOISE_TOLERANCE), "seed_vec")
    joined = vectors.join(_broadcast_corpus_vectors(normalized_seeds), "corpus")
    scores = joined.select(
        "corpus", "seed_id", "doc_id", evaluate_once(cosine).alias("score")
    )
    return scores.withColumn("score", denoise_score(col("score")))


def drop_undefined_scores(scores: DataFrame) -> DataFrame:
    """Drop null and NaN scores, which come from missing vectors. Zero and negative scores are kept."""
    return scores.dropna(subset="score")


def top_similar(
    scores: DataFrame, n: int = DEFAULT_TOP_N, keys: Sequence[str] = ("corpus",)
) -> DataFrame:
    """Return the top `n` documents per seed with a 1-based `rank`, breaking ties by lowest `doc_id`."""
    return top_by(scores, ["seed_id", *keys], "score", "doc_id", n)


def rank_against_seed(
    vectors: DataFrame,
    seeds: DataFrame,
    n: int = DEFAULT_TOP_N,
    include_seed: bool = True,
) -> DataFrame:
    """Return the `n` documents most similar to each seed as (corpus, seed_id, doc_id, score, rank).

    `seeds` holds one (corpus, doc_id) row per corpus. The result is computed in a single query plan.
    """
    seed_vectors = vectors.join(
        _broadcast_corpus_vectors(seeds.select(*DOCUMENT_KEYS)),
        DOCUMENT_KEYS,
        "left_semi",
    )
    scores = drop_undefined_scores(
        score_against(vectors, seed_vectors.withColumnRenamed("doc_id", "seed_id"))
    )
    return top_similar(
        scores if include_seed else scores.filter(col("doc_id") != col("seed_id")), n
    )


def _broadcast_corpus_vectors(df: DataFrame) -> DataFrame:
    """Broadcast one vector per corpus. No size check is needed, as fitting already broadcasts one vector per term."""
    return broadcast(df)
