"""Cosine similarity between document parts, such as a business's reviews, and their parent documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from nearkin.kernels.sparse import SparseRows, pair_products
from nearkin.operators.joins import lookup_join
from nearkin.operators.passing import stream_cogroups
from nearkin.operators.tiling import MIN_TILE_FRACTION, ROW_OVERHEAD_CELLS
from nearkin.operators.weighting import DOCUMENT_KEYS
from nearkin.settings import TILE_CELLS

# A document is replicated once per this many parts, which spreads a skewed document across several tasks.
PARTS_PER_COPY = 5_000


def part_document_cosines(
    parts: DataFrame, documents: DataFrame, key: str
) -> DataFrame:
    """Return each part's cosine similarity to its parent document as (doc_id, corpus, key, score).

    `parts` holds nonzero vectors (corpus, doc_id, key, term_ids, weights), each of which is shuffled once. `documents`
    holds the document vectors with their approximate part count, `n_parts`, and should be materialized.
    """
    documents = documents.withColumn(
        "n_copies", greatest(ceil(col("n_parts") / PARTS_PER_COPY), lit(1))
    )
    total_cells = (
        documents.agg(
            F.sum((size("term_ids") + ROW_OVERHEAD_CELLS) * col("n_copies"))
        ).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_cells / (TILE_CELLS.of(documents) * MIN_TILE_FRACTION))
    parts = lookup_join(
        parts,
        documents.filter("n_copies > 1").select(*DOCUMENT_KEYS, "n_copies"),
        DOCUMENT_KEYS,
        "left",
    )
    vector_cols = [*DOCUMENT_KEYS, "term_ids", "weights"]
    salted_parts = parts.select(
        *vector_cols,
        key,
        pmod(xxhash64(key), coalesce("n_copies", lit(1))).alias("copy"),
    )
    replicated_docs = documents.select(
        *vector_cols, explode(sequence(lit(0), col("n_copies") - 1)).alias("copy")
    )
    task_id = pmod(xxhash64(*DOCUMENT_KEYS, "copy"), lit(n_blocks)).cast("int")
    rows = salted_parts.unionByName(
        replicated_docs, allowMissingColumns=True
    ).withColumn("task", task_id)
    id_cols = [*DOCUMENT_KEYS, key]

    def score_parts(
        doc_rows: pa.Table, part_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        doc_vectors = SparseRows.from_arrow(doc_rows)
        doc_norms = _norms(doc_vectors)
        for batch in part_batches:
            doc_indices = pc.index_in(batch["doc_id"], doc_rows["doc_id"])
            batch = batch.filter(doc_indices.is_valid())
            doc_indices = np.asarray(doc_indices.drop_null())
            part_vectors = SparseRows.from_arrow(batch)
            products = pair_products(
                part_vectors, doc_vectors, np.arange(len(batch)), doc_indices
            )
            yield batch.select(id_cols).append_column(
                "score",
                pa.array(products / (_norms(part_vectors) * doc_norms[doc_indices])),
            )

    schema = rows.select(*id_cols, lit(0.0).alias("score")).schema
    return stream_cogroups(
        rows, ["corpus", "task"], isnotnull(key), score_parts, schema
    )


def _norms(rows: SparseRows) -> np.ndarray:
    return np.sqrt(np.bincount(rows.cell_rows, rows.values**2, len(rows)))
