"""Jobs that build each state's documents and compute their size statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from nearkin.models.corpus import Corpus
from nearkin.operators.cleaning import preprocess_reviews
from nearkin.operators.documents import (
    REVIEWS_PER_CHUNK,
    filter_businesses_by_state,
    group_reviews,
    index_documents,
    resolve_doc_ids,
    filter_reviews_by_business,
)
from nearkin.operators.joins import lookup_join
from nearkin.operators.weighting import DOCUMENT_KEYS, restrict_to_vocabulary
from nearkin.plans.site import Site, as_businesses, as_documents
from nearkin.sources.sinks import overwrite_partition, write_table
from nearkin.sources.workspace import materialize, output_folder, output_path

# 2^15 HyperLogLog buckets give a standard error of about 0.6%.
SKETCH_BITS = 15


def reviews_by_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """Write reviews partitioned by state for partition pruning. If `state` is set, overwrite only that partition."""
    site = Site(spark, data_dir)
    reviews = lookup_join(
        site.reviews,
        filter_businesses_by_state(site.businesses, state),
        ["business_id"],
    )
    reviews = reviews.select("state", "business_id", "review_id", "text")
    path = output_path(spark, output, "reviews-by-state")
    return (
        write_table(reviews, path, split_by="state")
        if state is None
        else overwrite_partition(reviews, path, state)
    )


def business_documents(
    spark: SparkSession, data_dir: str, *, piece_size: int = REVIEWS_PER_CHUNK
) -> DataFrame:
    """Return each listed business's review texts in review_id order, chunked to limit row size."""
    site = Site(spark, data_dir)
    reviews = filter_reviews_by_business(
        site.reviews, filter_businesses_by_state(site.businesses)
    )
    return group_reviews(reviews, piece_size=piece_size)


def business_term_counts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write per-business term counts and the full document list, partitioned by state, overwriting earlier output."""
    corpus = Site(spark, data_dir).corpus()
    output_dir = output_folder(spark, output, "term-counts")
    counts = lookup_join(corpus.term_counts, corpus.lengths, DOCUMENT_KEYS)
    write_table(
        as_businesses(corpus.documents), f"{output_dir}/documents", split_by="state"
    )
    return write_table(as_businesses(counts), f"{output_dir}/counts", split_by="state")


def document_index(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the matrix row index of each state's documents, then use it to map row indices back to business IDs."""
    site = Site(spark, data_dir)
    indexed_docs = index_documents(
        Corpus.of_businesses(site.reviews, site.businesses).documents
    )
    index = as_businesses(indexed_docs).select("state", "doc_idx", "business_id")
    stored_index = write_table(
        index, output_path(spark, output, "document-index"), split_by="state"
    )
    resolved = resolve_doc_ids(indexed_docs.drop("doc_id"), as_documents(stored_index))
    return as_businesses(resolved).select(
        "state", "doc_idx", "business_id", "n_reviews"
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document lengths before and after vocabulary filtering, to find documents too short to recommend from."""
    corpus = Site(spark, data_dir).corpus()
    lengths = (
        restrict_to_vocabulary(corpus.term_counts, corpus.vocabulary, "left")
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            F.sum("tf").alias("doc_len"),
            count("*").alias("n_distinct"),
            F.sum(when(col("term_id").isNotNull(), col("tf"))).alias("vocab_len"),
        )
    )
    return as_businesses(
        corpus.documents.join(lengths, DOCUMENT_KEYS, "left").fillna(0)
    )


def corpus_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of businesses, documents, empty documents, reviews and terms per state."""
    corpus = Site(spark, data_dir).corpus()
    business_counts = corpus.members.groupBy("corpus").agg(
        count("*").alias("n_businesses")
    )
    doc_stats = (
        corpus.documents.join(corpus.lengths, DOCUMENT_KEYS, "left")
        .groupBy("corpus")
        .agg(
            count("*").alias("n_docs"),
            count_if(col("doc_len").isNull()).alias("n_empty_docs"),
            F.sum("n_reviews").alias("n_reviews"),
            F.sum("doc_len").alias("n_occurrences"),
        )
    )
    term_stats = corpus.term_counts.groupBy("corpus").agg(
        count_distinct("term").alias("n_distinct_terms")
    )
    return as_businesses(
        business_counts.join(doc_stats, "corpus", "left")
        .join(term_stats, "corpus", "left")
        .fillna(0)
    )


def approx_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct terms, businesses and users per state and overall. Only small HLL sketches are shuffled."""
    site = Site(spark, data_dir)
    corpus = site.corpus()

    def build_sketch(column: str) -> Column:
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), SKETCH_BITS
        ).alias(column)

    def estimate_counts(sketches: DataFrame, *keys: str) -> DataFrame:
        metrics = {
            "approx_terms": "term",
            "approx_docs": "doc_id",
            "approx_users": "user_id",
        }
        estimates = (
            hll_sketch_estimate(hll_union_agg(column, True)).alias(name)
            for name, column in metrics.items()
        )
        return sketches.groupBy(*keys).agg(
            F.sum("n_reviews").alias("n_reviews"), *estimates
        )

    reviews = as_documents(site.reviews).select("doc_id", "user_id")
    review_stats = corpus.per_corpus(reviews).groupBy("corpus")
    review_stats = review_stats.agg(
        count("*").alias("n_reviews"), build_sketch("doc_id"), build_sketch("user_id")
    )
    term_stats = (
        preprocess_reviews(corpus.per_corpus(corpus.texts), corpus.lexicon)
        .groupBy("corpus")
        .agg(build_sketch("term"))
    )
    sketches = materialize(
        review_stats.unionByName(term_stats, allowMissingColumns=True)
    )

    # A business in several states counts once overall, so the per-state review counts cannot simply be summed.
    total = corpus.in_scope(reviews).agg(count("*").alias("n_reviews"))
    overall = estimate_counts(
        sketches.drop("n_reviews").unionByName(total, allowMissingColumns=True)
    )
    per_state = as_businesses(estimate_counts(sketches, "corpus")).select(
        lit("state").alias("scope"), "*"
    )
    return per_state.union(overall.select(lit("all"), lit(""), "*"))
