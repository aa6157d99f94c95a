"""Free-text search jobs. Queries are deduplicated so that each is scored only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, sort_array

from nearkin.operators.cleaning import preprocess_reviews
from nearkin.operators.joins import lookup_join
from nearkin.operators.search import QUERY_KEYS, rank_by_keywords
from nearkin.operators.weighting import restrict_to_vocabulary
from nearkin.plans.site import Site, as_businesses, as_documents
from nearkin.settings import COMPONENTS, DEFAULT_STATE, DEFAULT_TOP_N
from nearkin.sources.workspace import materialize


def keyword_search(
    spark: SparkSession, data_dir: str, *, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """For each search, rank the businesses in its state by the total TF-IDF weight of the query terms."""
    site = Site(spark, data_dir)
    corpus = site.corpus()
    phrases = as_documents(site.table("searches")).select(
        "search_id", "corpus", "phrase"
    )
    searches = materialize(
        restrict_to_vocabulary(
            preprocess_reviews(phrases, site.lexicon, "phrase"), corpus.vocabulary
        )
        .groupBy("search_id", "corpus")
        .agg(sort_array(collect_set("term_id")).alias("query"))
    )
    rankings = materialize(
        rank_by_keywords(searches.select(*QUERY_KEYS).distinct(), corpus.weights, n)
    )
    results = as_businesses(lookup_join(searches, rankings, QUERY_KEYS))
    return results.select("search_id", "rank", "business_id", "score", "n_matched")


def latent_search(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """For each search in a state, rank businesses by latent semantic similarity. No term overlap is required."""
    site = Site(spark, data_dir)
    searches = (
        site.table("searches")
        .filter(col("state") == state)
        .withColumnRenamed("phrase", "seed_id")
    )
    phrases = (
        searches.select(col("seed_id").alias("doc_id"))
        .distinct()
        .withColumn("text", col("doc_id"))
    )
    rankings = materialize(site.model(state, k).match_texts(phrases, n))
    return as_businesses(lookup_join(searches, rankings, ["seed_id"])).select(
        "search_id", "rank", "business_id", "score"
    )
