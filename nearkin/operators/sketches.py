"""Fixed-size sketches of high-dimensional vectors and long-tailed term counts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from nearkin.kernels.sparse import SparseRows
from nearkin.operators.cleaning import Lexicon, terms_with_sentinels, preprocess_reviews
from nearkin.operators.joins import Lookup
from nearkin.operators.weighting import TERM_KEYS, collect_weights
from nearkin.session import task_count
from nearkin.sources.workspace import materialize

# Vectors are compressed in chunks of roughly this many cells, counting both input and output.
CELLS_PER_BATCH = 1 << 17
# Bytes of text per term-counting task, and the fraction of a shard above which a document is split across tasks.
SHARD_BYTES, LARGEST_SHARE = 128 << 20, 1 / 4


def hash_vectors(
    feature_weights: DataFrame, keys: Sequence[str], feature_col: str, width: int
) -> DataFrame:
    """Hash (*keys, feature, weight) rows into (*keys, term_ids, weights) vectors with `width` buckets.

    Each feature is added to one bucket with a pseudo-random sign (Weinberger et al., 2009). The cosine error averages
    about 1 / sqrt(width), but is much larger for the rare pair whose dominant features collide.
    """
    feature_hash = xxhash64(feature_col)
    bucket = pmod(feature_hash, lit(width)).cast("int").alias("term_id")
    signed_weight = when(feature_hash < 0, -col("weight")).otherwise(col("weight"))
    return collect_weights(
        feature_weights.groupBy(*keys, bucket).agg(
            F.sum(signed_weight).alias("weight")
        ),
        keys,
    )


def compress_vectors(
    vectors: DataFrame, input_width: int, width: int, n_sections: int = 4
) -> DataFrame:
    """Project sparse vectors to `width` dimensions, limiting the cosine error from any single collision.

    Each entry is added, with a random sign, to one bucket in each of `n_sections` sections (Kane and Nelson, 2014).
    """
    section_width = width // n_sections
    passthrough_cols = vectors.drop("term_ids", "weights").columns

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = np.random.default_rng(0).integers(
            2 * section_width, size=(input_width, n_sections), dtype=np.int32
        )
        for batch in batches:
            chunk_ids = (
                np.cumsum(np.asarray(pc.list_value_length(batch["term_ids"])) + width)
                // CELLS_PER_BATCH
            )
            for start, stop in pairwise(
                [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
            ):
                chunk = batch[start:stop]
                rows = SparseRows.from_arrow(chunk)
                buckets, sign_bits = np.divmod(hashes[rows.columns], 2)
                flat_indices = (
                    rows.cell_rows[:, None] * width
                    + np.arange(n_sections) * section_width
                    + buckets
                )
                signed_weights = (
                    rows.values[:, None] * (1 - 2 * sign_bits) / math.sqrt(n_sections)
                )
                dense = np.bincount(
                    flat_indices.ravel(),
                    signed_weights.ravel(),
                    minlength=len(rows) * width,
                ).reshape(-1, width)
                yield pa.record_batch(
                    {name: chunk[name] for name in passthrough_cols}
                    | SparseRows.from_dense(dense).to_arrow()
                )

    return vectors.mapInArrow(
        compress_batches,
        vectors.select(*passthrough_cols, "term_ids", "weights").schema,
    )


def frequent_terms(
    texts: DataFrame, lexicon: Lexicon, error_fraction: float, min_terms: int
) -> DataFrame:
    """Estimate document frequencies (corpus, term, df) from (corpus, doc_id, text) rows, omitting rare terms.

    `df` undercounts by at most `error_fraction` of the corpus's documents, and an omitted term occurs in at most that
    fraction of them. Each corpus keeps at least `min_terms` terms, or all of them if it has fewer.

    This is lossy counting (Manku and Motwani, 2002) over shards of whole documents. Only the texts are shuffled, as
    they are smaller than their exploded terms. Each shard emits its `min_terms` most frequent terms plus any that
    occur in more than `error_fraction` of its documents, and discards the rest. The few documents large enough to skew
    a shard are processed in their existing partitions.
    """
    if not 0 <= error_fraction < 1:
        raise ValueError("the error share must be at least 0 and below 1")
    doc_sizes = materialize(
        texts.groupBy("doc_id").agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + 1).alias("n")
        )
    )
    total_bytes = doc_sizes.agg(F.sum("n")).first()[0] or 0
    n_shards = max(task_count(texts.sparkSession), math.ceil(total_bytes / SHARD_BYTES))
    large_docs = Lookup(
        doc_sizes.filter(col("n") > total_bytes / n_shards * LARGEST_SHARE).select(
            "doc_id"
        ),
        ["doc_id"],
    )

    shard = pmod(F.hash("doc_id"), lit(n_shards))
    sharded = (
        large_docs.join(texts, "left_anti")
        .withColumn("shard", shard)
        .repartitionById(n_shards, "shard")
    )
    counts = (
        terms_with_sentinels(sharded, lexicon)
        .distinct()
        .groupBy("shard", *TERM_KEYS)
        .agg(count("*").alias("df"))
    )
    # Every document has the null sentinel term, so it sorts first and its `df` is the document count.
    shard_window = Window.partitionBy("shard", "corpus").orderBy(desc("df"), "term")
    is_frequent = col("df") > first("df").over(shard_window) * error_fraction
    is_retained = is_frequent | (row_number().over(shard_window) <= min_terms + 1)
    retained_counts = (
        counts.withColumn("reported", is_retained)
        .filter("reported AND term IS NOT NULL")
        .select(*TERM_KEYS, "df")
    )

    large_doc_counts = (
        preprocess_reviews(large_docs.join(texts, "left_semi"), lexicon)
        .distinct()
        .select(*TERM_KEYS, lit(1))
    )
    return (
        retained_counts.union(large_doc_counts)
        .groupBy(*TERM_KEYS)
        .agg(F.sum("df").alias("df"))
    )
