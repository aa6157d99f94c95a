"""Jobs that fit and inspect latent models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, sequence, signum, try_divide, when

from nearkin.functions.vectors import is_finite_vector, norm, unit
from nearkin.models.corpus import GLOBAL_CORPUS, Corpus
from nearkin.models.latent import LatentModel
from nearkin.operators.joins import lookup_join
from nearkin.operators.neighbours import as_seeds, nearest
from nearkin.operators.ranking import top_by
from nearkin.operators.scoring import (
    scale_by_diagonal,
    extreme_entry_candidates,
    unit_vectors,
)
from nearkin.operators.svd import truncated_svd
from nearkin.operators.weighting import DOCUMENT_KEYS
from nearkin.plans.site import Site, as_businesses
from nearkin.settings import (
    COMPONENTS,
    DEFAULT_STATE,
    DEFAULT_TOP_N,
    NOISE_TOLERANCE,
    VOCABULARY_SIZE,
)
from nearkin.sources.sinks import write_table
from nearkin.sources.tables import read_table
from nearkin.sources.workspace import materialize, output_folder, output_path

EMBEDDING_SIZE = 64


def fit_latent_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    state: str = DEFAULT_STATE,
    vocab_size: int = VOCABULARY_SIZE,
    k: int = COMPONENTS,
) -> DataFrame:
    """Fit and publish a state's latent model; report its singular values and how much of the matrix they explain."""
    model = LatentModel.fit(Site(spark, data_dir).corpus(state, vocab_size), k)
    return (
        model.save(output_folder(spark, output, "model"), state=state)
        .summary()
        .drop("corpus")
    )


def approx_latent_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    k: int = COMPONENTS,
    passes: int = 4,
) -> DataFrame:
    """Fit and publish one global model for all states, using at most `passes` passes over the matrix.

    Four passes approximate the singular values to within 1-2%, whereas the exact fit takes fifteen or more.
    """
    site = Site(spark, data_dir)
    global_businesses = site.businesses.dropna(subset="state").withColumn(
        "state", lit(GLOBAL_CORPUS)
    )
    model = LatentModel.fit(
        Corpus.of_businesses(site.review_texts, global_businesses, site.lexicon),
        k,
        passes,
    )
    return (
        model.save(output_folder(spark, output, "global-model"))
        .summary()
        .drop("corpus", "energy_share")
    )


def latent_business_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
) -> DataFrame:
    """Write each business's normalized latent vector, its original norm, and the fraction of TF-IDF energy retained."""
    corpus = Site(spark, data_dir).corpus(state)
    full_norms = corpus.features.select(
        *DOCUMENT_KEYS, norm("weights").alias("full_norm")
    )
    vectors = _to_unit_vectors(LatentModel.fit(corpus, k).vectors).join(
        full_norms, DOCUMENT_KEYS
    )
    retained_energy = least(
        try_divide("norm", "full_norm") ** 2, when(col("norm").isNotNull(), 1.0)
    )
    rows = as_businesses(corpus.documents.join(vectors, DOCUMENT_KEYS, "left"))
    rows = rows.select(
        "business_id", "norm", retained_energy.alias("kept_share"), "unit_vector"
    )
    return write_table(rows, output_path(spark, output, "business-vectors"))


def left_singular_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
) -> DataFrame:
    """Return each document's row of the left singular vectors, with the reason if the business cannot be scored.

    `status` is `no_terms` if no terms remain after preprocessing, `zero_weights` if all weights are zero,
    `not_captured` if the projection onto the components is negligible, and otherwise `ok`.
    """
    corpus = Site(spark, data_dir).corpus(state)
    factors = truncated_svd(corpus.features, k)
    status = (
        when(col("doc_len").isNull(), "no_terms")
        .when(col("full_norm") == 0, "zero_weights")
        .when(col("norm") < NOISE_TOLERANCE, "not_captured")
        .otherwise("ok")
    )
    rows = (
        factors.left_vectors.join(corpus.lengths, DOCUMENT_KEYS, "left")
        .join(
            corpus.features.select(*DOCUMENT_KEYS, norm("weights").alias("full_norm")),
            DOCUMENT_KEYS,
        )
        .join(
            factors.vectors.select(*DOCUMENT_KEYS, norm("vec").alias("norm")),
            DOCUMENT_KEYS,
        )
    )
    return as_businesses(rows).select(
        "business_id", status.alias("status"), col("vec").alias("factors")
    )


def reduce_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 16, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Project dense vectors onto the top `k` SVD components. Malformed ones are excluded from the fit and get nulls."""
    embeddings = read_table(spark, data_dir, "embeddings").withColumnRenamed(
        "vec_id", "doc_id"
    )
    features = embeddings.filter(is_finite_vector("embedding", size)).select(
        lit(GLOBAL_CORPUS).alias("corpus"),
        "doc_id",
        sequence(lit(0), lit(size - 1)).alias("term_ids"),
        col("embedding").cast("array<double>").alias("weights"),
    )
    reduced = _to_unit_vectors(truncated_svd(materialize(features), k).vectors)
    return embeddings.join(reduced, "doc_id", "left").select(
        col("doc_id").alias("vec_id"), "norm", "unit_vector"
    )


def _to_unit_vectors(vectors: DataFrame) -> DataFrame:
    """Return (corpus, doc_id, norm, unit_vector). The last two are null if the norm is below `NOISE_TOLERANCE`."""
    normalized = vectors.select(
        *DOCUMENT_KEYS,
        norm("vec").alias("norm"),
        unit("vec", NOISE_TOLERANCE).alias("unit_vector"),
    )
    return normalized.withColumn(
        "norm", when(col("norm") >= NOISE_TOLERANCE, col("norm"))
    )


def concept_top_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the terms with the highest loadings on each latent concept."""
    loadings = Site(spark, data_dir).model(state, k).term_vectors
    return _top_component_entries(loadings, loadings, n).toDF(
        "component", "rank", "term", "loading"
    )


def concept_top_businesses(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the businesses with the highest scores on each latent concept."""
    model = Site(spark, data_dir).model(state, k)
    return _top_component_entries(model.vectors, model.term_vectors, n).toDF(
        "component", "rank", "business_id", "strength"
    )


def _top_component_entries(
    vectors: DataFrame, loadings: DataFrame, n: int
) -> DataFrame:
    """Return the top `n` positive entries per component, oriented so its largest-magnitude loading is positive."""
    extreme_loadings = extreme_entry_candidates(loadings, 1).withColumn(
        "magnitude", F.abs("entry")
    )
    signs = top_by(extreme_loadings, ["component"], "magnitude", "doc_id", 1).select(
        "component", signum("entry").alias("sign")
    )
    signed = lookup_join(
        extreme_entry_candidates(vectors, n), materialize(signs), ["component"]
    )
    signed = signed.withColumn("entry", col("entry") * col("sign")).filter(
        col("entry") > NOISE_TOLERANCE
    )
    return top_by(signed, ["component"], "entry", "doc_id", n).select(
        "component", "rank", "doc_id", "entry"
    )


def related_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each vocabulary term's nearest neighbours in the latent space, for synonyms and search suggestions."""
    model = Site(spark, data_dir).model(state, k)
    terms = unit_vectors(scale_by_diagonal(model.term_vectors, model.spectrum))
    related = nearest(as_seeds(terms), terms, n, exclude_self=True)
    return related.select("seed_id", "rank", "doc_id", "score").toDF(
        "term", "rank", "related_term", "score"
    )
