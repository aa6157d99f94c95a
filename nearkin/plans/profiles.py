"""Text profiles of businesses and cities: keywords, representative reviews and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lag,
    lit,
    map_from_entries,
    sqrt,
    struct,
    try_element_at,
    when,
    year,
)

from nearkin.functions.fields import parse_date
from nearkin.functions.vectors import rank_key
from nearkin.models.corpus import Corpus
from nearkin.operators.cleaning import preprocess_reviews
from nearkin.operators.documents import get_business_locations
from nearkin.operators.joins import lookup_join
from nearkin.operators.merging import deduplicate_reviews
from nearkin.operators.parts import part_document_cosines
from nearkin.operators.ranking import top_by
from nearkin.operators.weighting import (
    DOCUMENT_KEYS,
    collect_weights,
    restrict_to_vocabulary,
    term_frequencies,
    tfidf_of_all_terms,
)
from nearkin.plans.site import Site, as_businesses, as_documents
from nearkin.session import task_count
from nearkin.settings import DEFAULT_TOP_N
from nearkin.sources.workspace import materialize

# Small enough for each task to aggregate term counts in memory.
REVIEWS_PER_TASK = 30_000


def business_keywords(
    spark: SparkSession, data_dir: str, *, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each business's top `n` TF-IDF terms and the number of its reviews containing each term."""
    site = Site(spark, data_dir)
    corpus = site.corpus()
    keywords = materialize(
        top_by(corpus.weights.filter("weight > 0"), DOCUMENT_KEYS, "weight", "term", n)
    )
    join_keys = ["doc_id", "term"]
    terms = preprocess_reviews(
        as_documents(site.review_texts).select("doc_id", "review_id", "text"),
        site.lexicon,
    )
    mentions = lookup_join(terms, keywords.select(*join_keys), join_keys, "left_semi")
    keyword_counts = keywords.join(
        mentions.groupBy(*join_keys).agg(
            count_distinct("review_id").alias("n_reviews")
        ),
        join_keys,
    )
    return as_businesses(keyword_counts).select(
        "state", "business_id", "rank", "term", "weight", "n_reviews"
    )


def city_keywords(
    spark: SparkSession, data_dir: str, *, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each city's top `n` TF-IDF terms, treating cities as documents in a single corpus."""
    site = Site(spark, data_dir)
    city_reviews = lookup_join(
        site.review_texts,
        materialize(get_business_locations(site.businesses)),
        ["business_id"],
    )
    city_corpus = Corpus(
        city_reviews.withColumn("doc_id", struct("state", "city")), lexicon=site.lexicon
    )
    weights = tfidf_of_all_terms(city_corpus.term_counts, city_corpus.sizes).filter(
        "weight > 0"
    )
    return top_by(weights, ["doc_id"], "weight", "term", n, decimals=12).select(
        "doc_id.*", "rank", "term", "weight"
    )


def representative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each business, return the review with the highest cosine similarity to its combined reviews."""
    site = Site(spark, data_dir)
    corpus = site.corpus()
    business_vectors = corpus.weighted_documents.withColumnRenamed(
        "n_reviews", "n_parts"
    )
    n_partitions = max(
        task_count(spark),
        (business_vectors.agg(F.sum("n_parts")).first()[0] or 0) // REVIEWS_PER_TASK,
    )
    # Partitioning by review_id keeps term aggregation partition-local, so only whole reviews are shuffled.
    texts = corpus.per_corpus(
        as_documents(site.reviews).select("review_id", "doc_id", "text")
    )
    reviews = deduplicate_reviews(
        texts.repartition(n_partitions, "review_id"), "corpus"
    )
    weights = _part_weights(corpus, reviews).withColumnRenamed("mass", "weight")
    scores = part_document_cosines(
        collect_weights(weights, ["review_id", *DOCUMENT_KEYS]),
        business_vectors,
        "review_id",
    )
    best_review = F.min(
        struct((-rank_key("score")).alias("shortfall"), "review_id", "score")
    )
    top_reviews = as_businesses(
        scores.groupBy(*DOCUMENT_KEYS).agg(
            best_review.alias("best"), count("*").alias("n_candidates")
        )
    )
    return top_reviews.select(
        "state", "business_id", "best.review_id", "best.score", "n_candidates"
    )


def business_text_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year cosine similarity of each business's reviews, skipping years with no weighted terms."""
    site = Site(spark, data_dir)
    corpus = site.corpus()
    review_year = year(parse_date()).alias("review_year")
    dated_reviews = (
        as_documents(site.review_texts).select("doc_id", review_year, "text").dropna()
    )
    term_window = Window.partitionBy(*DOCUMENT_KEYS, "term_id").orderBy("review_year")
    partial_sums = (
        _part_weights(corpus, corpus.per_corpus(dated_reviews))
        .withColumns(
            {
                "last_seen": lag("review_year").over(term_window),
                "last_mass": lag("mass").over(term_window),
            }
        )
        .groupBy(*DOCUMENT_KEYS, "review_year", "last_seen")
        .agg(
            F.sum(col("mass") ** 2).alias("squares"),
            F.sum(col("mass") * col("last_mass")).alias("product"),
        )
    )
    product_entry = when(col("last_seen").isNotNull(), struct("last_seen", "product"))
    yearly_stats = partial_sums.groupBy(*DOCUMENT_KEYS, "review_year").agg(
        sqrt(F.sum("squares")).alias("norm"),
        map_from_entries(collect_list(product_entry)).alias("products"),
    )

    doc_window = Window.partitionBy(*DOCUMENT_KEYS).orderBy("review_year")
    year_pairs = yearly_stats.withColumns(
        {
            "previous_year": lag("review_year").over(doc_window),
            "previous_norm": lag("norm").over(doc_window),
        }
    ).dropna(subset="previous_year")
    dot_product = coalesce(try_element_at("products", "previous_year"), lit(0.0))
    similarity = (dot_product / (col("norm") * col("previous_norm"))).alias(
        "similarity"
    )
    return as_businesses(year_pairs).select(
        "state", "business_id", "review_year", "previous_year", similarity
    )


def _part_weights(corpus: Corpus, texts: DataFrame) -> DataFrame:
    """Compute `mass` (tf * idf) for vocabulary terms with positive IDF, grouped by the non-text columns of `texts`."""
    term_counts = term_frequencies(preprocess_reviews(texts, corpus.lexicon))
    informative_terms = restrict_to_vocabulary(
        term_counts, corpus.vocabulary.filter("idf > 0")
    )
    return informative_terms.withColumn("mass", col("tf") * col("idf")).drop(
        "term", "tf", "idf"
    )
