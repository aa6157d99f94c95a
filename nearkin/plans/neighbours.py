"""All-pairs similarity jobs: nearest neighbours, near-duplicate detection and derived metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from nearkin.functions.vectors import is_finite_vector, unit
from nearkin.models.corpus import GLOBAL_CORPUS
from nearkin.operators.cells import CellIndex, FlatIndex
from nearkin.operators.documents import (
    filter_businesses_by_state,
    largest_documents,
    filter_reviews_by_business,
)
from nearkin.operators.graphs import page_rank
from nearkin.operators.joins import lookup_join
from nearkin.operators.neighbours import PROBES, as_seeds, nearest
from nearkin.operators.pairs import (
    N_BANDS,
    close_pairs,
    close_pairs_in_tiles,
    approximate_close_pairs,
)
from nearkin.operators.ranking import top_per_group
from nearkin.operators.scoring import lookup_vector, unit_vectors
from nearkin.operators.sketches import hash_vectors, compress_vectors
from nearkin.operators.weighting import (
    DOCUMENT_KEYS,
    explode_weights,
    tfidf,
    tfidf_of_all_terms,
    normalize_weights,
)
from nearkin.plans.latent import EMBEDDING_SIZE
from nearkin.plans.site import Site, as_businesses, as_documents
from nearkin.session import small_arrow_batches
from nearkin.settings import COMPONENTS, DEFAULT_STATE, DEFAULT_TOP_N
from nearkin.sources.sinks import write_table
from nearkin.sources.tables import read_table, repartition_small_scan
from nearkin.sources.workspace import materialize, output_path

# Caps the size of each term vector, regardless of how many businesses use the term.
COLUMN_SLOTS = 1 << 19


def all_business_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Write the exact `n` nearest neighbours of every business in a state."""
    neighbours = neighbour_lists(Site(spark, data_dir).model(state, k).neighbours(n))
    return write_table(neighbours, output_path(spark, output, "neighbours"))


def approx_business_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
    n_cells: int | None = None,
    probes: int = PROBES,
) -> DataFrame:
    """Approximate `all_business_neighbours` for states too large for an all-pairs comparison.

    Businesses are indexed into `n_cells` cells (default: the square root of the business count), and each is
    compared with those in its `probes` nearest cells. More probes improve recall.
    """
    vectors = Site(spark, data_dir).model(state, k).unit_vectors
    index = CellIndex(vectors, n_cells=n_cells)
    return neighbour_lists(
        nearest(as_seeds(vectors), index, n, exclude_self=True, probes=probes)
    )


def neighbour_lists(ranked: DataFrame) -> DataFrame:
    """Project ranked neighbours to (business_id, rank, neighbour_id, score)."""
    return ranked.select("seed_id", "rank", "doc_id", "score").toDF(
        "business_id", "rank", "neighbour_id", "score"
    )


def cross_state_lookalikes(
    spark: SparkSession,
    data_dir: str,
    *,
    home_state: str = "ZK",
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Match each business in a traveller's `home_state` to the most similar ones in the destination `state`."""
    site = Site(spark, data_dir)
    home_reviews = as_documents(
        filter_reviews_by_business(
            site.review_texts, filter_businesses_by_state(site.businesses, home_state)
        )
    )
    matches = as_businesses(
        site.model(state, k).match_texts(home_reviews, n, exclude_self=True)
    )
    return matches.select(
        col("seed_id").alias("home_id"), "rank", "business_id", "score"
    )


def business_centrality(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each business's PageRank and in-degree in the nearest-neighbour graph."""
    model = Site(spark, data_dir).model(state, k)
    edges = materialize(model.neighbours().filter(col("score") > 0))
    in_degrees = edges.groupBy("doc_id").agg(count("*").alias("n_inbound"))
    ranks = page_rank(model.unit_vectors.select("doc_id"), edges, damping)
    return as_businesses(
        ranks.join(in_degrees, "doc_id", "left").fillna({"n_inbound": 0})
    )


def twin_listings(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Find all same-state business pairs with near-duplicate reviews, such as duplicate listings and branches."""
    return as_businesses(
        close_pairs(Site(spark, data_dir).corpus().unit_features, threshold)
    )


def approx_twin_listings(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8, bands: int = N_BANDS
) -> DataFrame:
    """Approximate `twin_listings` for very large states. Scores are exact, and more `bands` improve recall."""
    return as_businesses(
        approximate_close_pairs(
            Site(spark, data_dir).corpus().unit_features, threshold, bands=bands
        )
    )


def approx_term_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.5,
    min_df: int = 5,
    width: int = 2_048,
) -> DataFrame:
    """Find term pairs that co-occur across businesses, as candidates for synonyms and stem dictionary entries.

    Each term's weights across businesses are hashed into `width` dimensions, so the data is read once and the
    comparison cost depends only on the vocabulary size.
    """
    corpus = Site(spark, data_dir).corpus()
    candidate_terms = corpus.vocabulary.filter((col("df") >= min_df) & (col("idf") > 0))
    weights = tfidf(corpus.term_counts, candidate_terms, corpus.lengths)
    term_vectors = hash_vectors(
        weights, ["term", "corpus"], "doc_id", COLUMN_SLOTS
    ).withColumnRenamed("term", "doc_id")
    with small_arrow_batches(spark):
        compressed_vectors = materialize(
            normalize_weights(compress_vectors(term_vectors, COLUMN_SLOTS, width))
        )
        pairs = materialize(close_pairs_in_tiles(compressed_vectors, threshold))
    return pairs.toDF("state", "first_term", "second_term", "score")


def compact_vector_similarity(
    spark: SparkSession, data_dir: str, *, output: str | None = None, width: int = 4_096
) -> DataFrame:
    """Hash all terms into `width` dimensions, write the vectors and estimate cosine similarity to each state's seed."""
    corpus = Site(spark, data_dir).corpus()
    weights = tfidf_of_all_terms(corpus.term_counts, corpus.sizes).filter(
        col("weight") > 0
    )
    hashed = hash_vectors(weights, DOCUMENT_KEYS, "term", width)
    # Hash collisions can cancel out to a zero vector, which is kept and scores 0.
    hashed = hashed.withColumn("weights", coalesce(unit("weights"), "weights"))
    vectors = write_table(hashed, output_path(spark, output, "compact-vectors"))

    seeds = lookup_vector(vectors, largest_documents(corpus.documents))
    seed_weights = explode_weights(seeds).select(
        "corpus", "term_id", col("weight").alias("seed_weight")
    )
    scores = (
        lookup_join(
            explode_weights(vectors), seed_weights, ["corpus", "term_id"], "left"
        )
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            coalesce(F.sum(col("weight") * col("seed_weight")), lit(0.0)).alias("score")
        )
    )
    scored = as_businesses(
        lookup_join(scores, seeds.select("corpus", "seed_id"), ["corpus"])
    )
    return scored.select("state", "business_id", "seed_id", "score")


def embedding_top_similar(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = DEFAULT_TOP_N,
    size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Return the top `n` embeddings by cosine similarity to each label's first vector, skipping malformed ones."""
    valid_embeddings = repartition_small_scan(
        read_table(spark, data_dir, "embeddings")
    ).filter(is_finite_vector("embedding", size))
    vectors = valid_embeddings.select(
        lit(GLOBAL_CORPUS), "vec_id", "label", col("embedding").cast("array<double>")
    )
    vectors = unit_vectors(
        vectors.toDF("corpus", "doc_id", "label", "vec"), min_norm=0.0
    )
    seeds = materialize(
        as_seeds(
            top_per_group(vectors.dropna(subset="label"), ["label"], ["doc_id"], 1)
        )
    )
    neighbours = nearest(seeds, FlatIndex(vectors), n, noise=0.0)
    return neighbours.select("seed_id", "rank", col("doc_id").alias("vec_id"), "score")
