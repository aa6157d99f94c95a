"""Core recommendation jobs: rank documents by text similarity to a seed document."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nearkin.functions.fields import to_partition_key
from nearkin.models.corpus import GLOBAL_CORPUS, Corpus
from nearkin.models.latent import LatentModel
from nearkin.operators.cleaning import Lexicon, english_stopwords
from nearkin.operators.documents import largest_documents
from nearkin.plans.site import Site, as_businesses
from nearkin.session import run_concurrently
from nearkin.settings import COMPONENTS, DEFAULT_STATE, DEFAULT_TOP_N, VOCABULARY_SIZE
from nearkin.sources.files import is_within_folder
from nearkin.sources.json_lines import read_businesses, read_reviews
from nearkin.sources.sinks import format_ranking, write_recommendations
from nearkin.sources.tables import read_table, repartition_small_scan
from nearkin.sources.versions import VersionStore
from nearkin.sources.word_lists import read_stem_dictionary, read_stopwords
from nearkin.sources.workspace import materialize, output_folder

log = logging.getLogger(__name__)

STATE_RANKING_SCHEMA = (
    "state string, rank int, seed_id string, business_id string, score double"
)


def choose_seed(corpus: Corpus, seed_id: str | int | None = None) -> DataFrame:
    """Return (corpus, doc_id) for the seed, which must be in the corpus. Defaults to the most reviewed document."""
    if seed_id is None:
        return largest_documents(corpus.documents)
    seed = corpus.documents.filter(col("doc_id") == seed_id).select("corpus", "doc_id")
    if seed.isEmpty():
        raise ValueError(
            f"the seed {seed_id!r} is not in the corpus: it is not listed there or has no text rows"
        )
    return seed


def rank_corpus(
    corpus: Corpus,
    seed_id: str | int | None,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
    include_seed: bool = True,
) -> DataFrame:
    """Validate the seed, fit a model and return the ranking as (corpus, seed_id, doc_id, score, rank)."""
    seed = (
        largest_documents(corpus.weighted_documents)
        if seed_id is None
        else choose_seed(corpus, seed_id)
    )
    return LatentModel.fit(corpus, k).similar_to(seed, n, include_seed)


def recommend_similar(
    reviews: DataFrame,
    businesses: DataFrame,
    state: str,
    seed_id: str | None = None,
    stopwords: DataFrame | None = None,
    stems: DataFrame | None = None,
    vocab_size: int = VOCABULARY_SIZE,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
    include_seed: bool = True,
) -> DataFrame:
    """Return (rank, business_id, score) for the `n` businesses in a state with reviews most similar to the seed's.

    Vocabulary, weights and components are fitted on that state alone. The seed defaults to its most reviewed
    business, and `stopwords` to Spark's English stop words. A seed with no weighted terms yields no rows.
    """
    lexicon = Lexicon(
        english_stopwords(reviews.sparkSession) if stopwords is None else stopwords,
        stems,
    )
    corpus = Corpus.of_businesses(reviews, businesses, lexicon, state, vocab_size)
    return as_businesses(rank_corpus(corpus, seed_id, k, n, include_seed)).select(
        "rank", "business_id", "score"
    )


def similar_businesses(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    seed_id: str | None = None,
    vocab_size: int = VOCABULARY_SIZE,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Rank a state's businesses by review similarity to a seed, which defaults to its most reviewed business."""
    site = Site(spark, data_dir)
    stopwords = site.lexicon.stopwords
    stems = site.lexicon.stems
    return recommend_similar(
        site.review_texts,
        site.businesses,
        state,
        seed_id,
        stopwords,
        stems,
        vocab_size,
        k,
        n,
    )


def recommend_from_files(
    spark: SparkSession,
    user_id: str,
    state: str,
    review_path: str,
    business_path: str,
    output_path: str,
    *,
    seed_id: str | None = None,
    stopword_path: str | None = None,
    stem_path: str | None = None,
    quarantine_path: str | None = None,
    vocab_size: int = VOCABULARY_SIZE,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
    output_format: str = "parquet",
) -> DataFrame:
    """Run `recommend_similar` on JSON Lines and word-list files, overwrite the output folder and print the ranking.

    Malformed lines fail the job unless `quarantine_path` is set, in which case they are written there.
    `user_id` is only logged and does not affect the result.
    """
    if None in (user_id, state, review_path, business_path, output_path):
        raise ValueError(
            "the user id, state, review path, business path and output path are all required"
        )
    for path in filter(
        None, (review_path, business_path, stopword_path, stem_path, quarantine_path)
    ):
        if is_within_folder(spark, path, output_path):
            raise ValueError(
                f"{path} lies in the output folder, whose contents would be replaced"
            )
    log.info(
        "recommending in %r for user %r from %s and %s",
        state,
        user_id,
        review_path,
        business_path,
    )

    reviews = read_reviews(spark, review_path, quarantine_path=quarantine_path).select(
        "business_id", "text"
    )
    businesses = read_businesses(spark, business_path, quarantine_path=quarantine_path)
    stopwords = read_stopwords(spark, stopword_path) if stopword_path else None
    stems = read_stem_dictionary(spark, stem_path) if stem_path else None
    ranked = recommend_similar(
        materialize(reviews),
        businesses,
        state,
        seed_id,
        stopwords,
        stems,
        vocab_size,
        k,
        n,
    )
    recommendations = write_recommendations(
        ranked, output_path, output_format, mode="overwrite"
    )
    print(format_ranking(recommendations, "business_id"))
    return recommendations


def similar_businesses_every_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Write the `similar_businesses` ranking of every state to its own folder. Reruns skip completed states.

    All pending states are weighted in one plan and fitted in shared passes. Each ranking is then published
    separately, which marks its state as complete. Existing rankings with different parameters raise an error.
    """
    site = Site(spark, data_dir)
    folder = output_folder(spark, output, "state-lists")
    states = (
        site.businesses.select("state", to_partition_key("state"))
        .dropna()
        .distinct()
        .collect()
    )
    stores = {
        state: VersionStore(spark, f"{folder}/{partition_key}")
        for state, partition_key in states
    }
    completed = {
        state
        for state, store in stores.items()
        if (version := store.latest()) and version.require(k=k, n=n)
    }

    if pending := sorted(stores.keys() - completed):
        listings = site.businesses.filter(col("state").isin(pending))
        corpus = Corpus.of_businesses(site.review_texts, listings, site.lexicon)
        rankings = materialize(as_businesses(rank_corpus(corpus, None, k, n)))

        def publish_ranking(state: str) -> None:
            stores[state].publish(
                {"list": rankings.filter(col("state") == state)},
                {"state": state, "k": k, "n": n},
            )

        run_concurrently(spark, publish_ranking, pending)
    return spark.read.schema(STATE_RANKING_SCHEMA).parquet(
        *(f"{store.latest().path}/list" for store in stores.values())
    )


def similar_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "documents",
    key: str = "doc_id",
    text: str = "text",
    seed_id: str | int | None = None,
    stopwords: DataFrame | None = None,
    stems: DataFrame | None = None,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Rank similar documents in any table with key and text columns. The default seed has the most terms."""
    texts = repartition_small_scan(
        read_table(spark, data_dir, table).select(key, text).toDF("doc_id", "text")
    )
    corpus = Corpus(texts, lexicon=Lexicon(stopwords, stems))
    seed = (
        largest_documents(corpus.lengths, "doc_len")
        if seed_id is None
        else choose_seed(corpus, seed_id)
    )
    return (
        LatentModel.fit(corpus, k)
        .similar_to(seed, n)
        .select("rank", "seed_id", col("doc_id").alias(key), "score")
    )


def similar_reviewers(
    spark: SparkSession,
    data_dir: str,
    *,
    seed_id: str | None = None,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Rank users by review similarity to a seed user, who defaults to the most active reviewer."""
    site = Site(spark, data_dir)
    users = (
        site.table("reviewers")
        .select(col("user_id").alias("doc_id"), "name")
        .distinct()
    )
    members = users.select(lit(GLOBAL_CORPUS).alias("corpus"), "doc_id")
    corpus = Corpus(
        site.review_texts.withColumnRenamed("user_id", "doc_id"), members, site.lexicon
    )
    ranked = rank_corpus(corpus, seed_id, k, n).join(users, "doc_id")
    return ranked.select("rank", col("doc_id").alias("user_id"), "name", "score")
