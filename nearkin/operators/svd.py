"""Truncated singular value decomposition of sparse document-term matrices, one per corpus.

Every matrix A is factorized the same way regardless of shape: the cluster multiplies successive blocks of vectors by
A^T A until they span the top right singular vectors. The rows of A never leave the executors. Only the blocks are
broadcast and collected: 10 MB per pass for 10,000 terms and 200 components. Corpora are batched to share passes, up to
the block size limit. With several large corpora, the blocks also stay on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, lit, size

from nearkin.functions.vectors import norm
from nearkin.kernels.dense import to_lists
from nearkin.kernels.sparse import SparseRows, multiply_dense
from nearkin.operators.gram import by_corpus, gram_products
from nearkin.operators.joins import lookup_join
from nearkin.operators.lanczos import (
    block_bytes,
    top_singular_vectors,
    require_block_within_limit,
)
from nearkin.operators.resident import cached_leading_directions
from nearkin.session import small_arrow_batches
from nearkin.settings import BLOCK_BYTES, COMPONENTS, MAX_PASSES, NOISE_TOLERANCE
from nearkin.sources.workspace import materialize, materialize_partitioned

# If the combined block size of several corpora exceeds this, iterate on the executors and collect only the factors.
DRIVER_BYTES = 20 << 20


class Factors(NamedTuple):
    """SVD factors A ~= U S V^T per corpus. Each component is signed so that its largest entry in V is positive."""

    spectrum: DataFrame
    """(corpus, component, singular_value, energy_share), with components numbered from 1."""
    term_factors: DataFrame
    """(corpus, term_id, vec): the rows of V."""
    vectors: DataFrame
    """(corpus, doc_id, vec): the rows of U S, which equal those of A V."""
    left_vectors: DataFrame
    """(corpus, doc_id, vec): the rows of U."""


def truncated_svd(
    features: DataFrame, k: int = COMPONENTS, passes: int | None = None
) -> Factors:
    """Factorize materialized (corpus, doc_id, term_ids, weights) rows without centring or rescaling them.

    The iteration runs until convergence or, for an approximate fit, for at most the given number of `passes`.
    Components whose singular value is numerical noise are dropped, so a corpus may get fewer than `k`, and an
    all-zero corpus gets none. Every row gets a vector; a zero row gets a zero vector.

    A corpus whose block could exceed `BLOCK_BYTES` is rejected before the first pass, and an exact fit fails if it
    does not converge within `MAX_PASSES`.
    """
    if k < 1 or (passes is not None and passes < 2):
        raise ValueError("a factorization needs at least one component and two passes")
    features = features.select("corpus", "doc_id", "term_ids", "weights")
    shapes = features.groupBy("corpus").agg(
        coalesce(F.max(array_max("term_ids")) + 1, lit(0)).alias("width"),
        F.sum(size("term_ids")).alias("cells"),
        F.sum(norm("weights") ** 2).alias("energy"),
    )
    shapes = shapes.collect() or [Row(corpus="", width=0, cells=0, energy=0.0)]
    batches = _batch_corpora(shapes, k, passes, BLOCK_BYTES.of(features))
    is_resident = (
        len(shapes) > 1
        and sum(block_bytes(shape["width"], k, passes) for shape in shapes)
        > DRIVER_BYTES
    )
    factorize = partial(_factorize, k=k, passes=passes, is_resident=is_resident)
    if len(batches) == 1:
        return factorize(features, batches[0])
    assignments = [
        (shape["corpus"], str(batch_id))
        for batch_id, batch in enumerate(batches)
        for shape in batch
    ]
    assignments = features.sparkSession.createDataFrame(
        assignments, "corpus string, wave string"
    )
    read_partition = materialize_partitioned(
        lookup_join(features, assignments, ["corpus"]), "wave"
    )
    batch_factors = [
        factorize(read_partition(str(batch_id)).drop("wave"), batch)
        for batch_id, batch in enumerate(batches)
    ]
    return Factors(*(reduce(DataFrame.union, tables) for tables in zip(*batch_factors)))


def project(features: DataFrame, term_factors: Broadcast) -> DataFrame:
    """Replace sparse vectors with `vec`, their product with a matrix that has one row per term."""
    return _projected(features, lambda _: term_factors.value)


def _projected(
    features: DataFrame, get_factors: Callable[[str], np.ndarray]
) -> DataFrame:
    passthrough = features.drop("term_ids", "weights")
    passthrough_cols = passthrough.columns

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for corpus, batch in by_corpus(batches):
            product = multiply_dense(
                SparseRows.from_arrow(batch).padded(), get_factors(corpus)
            )
            yield batch.select(passthrough_cols).append_column("vec", to_lists(product))

    return features.mapInArrow(
        multiply, passthrough.withColumn("vec", lit(None).cast("array<double>")).schema
    )


def _batch_corpora(
    shapes: Sequence[Row], k: int, passes: int | None, max_bytes: int
) -> list[list[Row]]:
    """Group corpora into batches whose blocks fit within `max_bytes`.

    Corpora of similar size are batched together because they need a similar number of passes.
    """
    batches: list[list[Row]] = [[]]
    batch_bytes = 0
    for shape in sorted(shapes, key=lambda shape: (-shape["cells"], shape["corpus"])):
        required_bytes = block_bytes(shape["width"], k, passes)
        require_block_within_limit(required_bytes, max_bytes)
        if batch_bytes + required_bytes > max_bytes:
            batches.append([])
            batch_bytes = 0
        batches[-1].append(shape)
        batch_bytes += required_bytes
    return batches


def _factorize(
    features: DataFrame,
    shapes: Sequence[Row],
    k: int,
    passes: int | None,
    is_resident: bool,
) -> Factors:
    spark, eigenpairs = features.sparkSession, {}
    nonzero_shapes = [shape for shape in shapes if shape["energy"] > 0]
    if nonzero_shapes and is_resident:
        eigenpairs = cached_leading_directions(features, nonzero_shapes, k, passes)
    elif nonzero_shapes:
        limits = {
            "max_passes": MAX_PASSES.of(features),
            "max_bytes": BLOCK_BYTES.of(features),
        }
        widths = {shape["corpus"]: shape["width"] for shape in nonzero_shapes}
        with gram_products(features, nonzero_shapes) as multiply:
            eigenpairs = top_singular_vectors(multiply, widths, k, passes, **limits)

    singular_values = {}
    right_vectors = {}
    spectra = []
    for corpus, width, _, energy in shapes:
        singular_values[corpus], eigenvectors = _drop_noise_components(
            *eigenpairs.pop(corpus, (np.zeros(0), np.zeros((width, 0))))
        )
        right_vectors[corpus] = spark.sparkContext.broadcast(eigenvectors)
        spectra.append(_spectrum_table(corpus, width, singular_values[corpus], energy))
    spectrum = spark.createDataFrame(pa.concat_tables(spectra).combine_chunks())
    terms = spectrum.filter("component = 1").selectExpr(
        "corpus", "explode(sequence(0, width - 1)) AS term_id"
    )
    terms = terms.selectExpr("*", "array(term_id) AS term_ids", "array(1D) AS weights")
    with small_arrow_batches(spark):
        vectors = materialize(
            _projected(features, lambda corpus: right_vectors[corpus].value)
        )
    return Factors(
        spectrum.drop("width").coalesce(1),
        _projected(terms, lambda corpus: right_vectors[corpus].value),
        vectors,
        _projected(
            features,
            lambda corpus: right_vectors[corpus].value / singular_values[corpus],
        ),
    )


def _drop_noise_components(
    squares: np.ndarray, eigenvectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values above the noise threshold and their columns of V.

    Each column is signed so that its largest-magnitude entry is positive.
    """
    is_significant = squares > NOISE_TOLERANCE**2 * squares.max(initial=0.0)
    signs = [
        np.sign(column[np.abs(column).round(12).argmax()])
        for column in eigenvectors.T[is_significant]
    ]
    return np.sqrt(squares[is_significant]), np.ascontiguousarray(
        eigenvectors[:, is_significant] * signs
    )


def _spectrum_table(
    corpus: str, width: int, singular_values: np.ndarray, energy: float
) -> pa.Table:
    columns = {
        "corpus": pa.repeat(corpus, len(singular_values)),
        "width": np.full(len(singular_values), width, np.int32),
        "component": np.arange(1, len(singular_values) + 1, dtype=np.int32),
        "singular_value": singular_values,
        "energy_share": np.minimum(np.cumsum(singular_values**2) / energy, 1.0),
    }
    return pa.table(columns)
