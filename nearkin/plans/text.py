"""Jobs that clean review text and audit the cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    size,
    sort_array,
)

from nearkin.functions.text import tokens
from nearkin.operators.cleaning import (
    filter_alphabetic,
    remove_stopwords,
    with_term_lists,
    tokenize,
    trace_cleaning,
)
from nearkin.operators.joins import lookup_join
from nearkin.operators.merging import deduplicate_reviews
from nearkin.operators.weighting import document_frequencies
from nearkin.plans.site import Site, as_businesses


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's lowercase tokens in their original order."""
    reviews_df = deduplicate_reviews(Site(spark, data_dir).reviews)
    tokens_df = reviews_df.select("review_id", tokens("text").alias("tokens"))
    return tokens_df.withColumn("n_tokens", size("tokens").cast("bigint"))


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's stemmed alphabetic tokens in their original order, excluding stop words."""
    site = Site(spark, data_dir)
    terms_df = with_term_lists(
        deduplicate_reviews(site.reviews.select("review_id", "text")), site.lexicon
    )
    return terms_df.withColumn("n_terms", size("terms").cast("bigint"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens removed or changed by each cleaning step, per state."""
    corpus = Site(spark, data_dir).corpus()
    is_token = col("token").isNotNull()
    conditions = {
        "n_tokens": is_token,
        "n_stop": col("is_stop"),
        "n_non_letter": is_token & ~col("is_stop") & col("term").isNull(),
        "n_kept": col("term").isNotNull(),
        "n_stemmed": col("term") != col("token"),
    }
    trace_df = trace_cleaning(corpus.in_scope(corpus.texts), corpus.lexicon)
    per_doc_df = trace_df.groupBy("doc_id").agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )
    per_state_df = (
        corpus.per_corpus(per_doc_df)
        .groupBy("corpus")
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )
    return as_businesses(per_state_df)


def stop_word_candidates(
    spark: SparkSession, data_dir: str, *, min_docs: int = 10, min_share: float = 0.25
) -> DataFrame:
    """Find cleaned terms that are common enough to be stop word candidates.

    A candidate appears in at least `min_share` of the documents in every state with at least `min_docs` documents.
    """
    corpus = Site(spark, data_dir).corpus()
    eligible_states_df = corpus.sizes.filter(col("n_docs") >= min_docs)
    doc_share = col("df") / col("n_docs")
    return (
        lookup_join(
            document_frequencies(corpus.count_terms()), eligible_states_df, ["corpus"]
        )
        .filter(doc_share >= min_share)
        .groupBy("term")
        .agg(
            F.min(doc_share).alias("min_share"),
            F.max(doc_share).alias("max_share"),
            F.sum("total_tf").alias("total_tf"),
            count("*").alias("n_states"),
        )
        .filter(col("n_states") == eligible_states_df.count())
        .drop("n_states")
    )


def word_usage(words_df: DataFrame, occurrences_df: DataFrame) -> DataFrame:
    """Add `n_hits` to `words_df`: the number of rows in `occurrences_df` whose `term` matches each `word`."""
    counts_df = occurrences_df.groupBy(col("term").alias("word")).agg(
        count("*").alias("n_hits")
    )
    return words_df.join(counts_df, "word", "left").fillna({"n_hits": 0})


def stem_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stem's source words and usage counts, flagging stems that are stop words or map to another stem."""
    site = Site(spark, data_dir)
    lexicon = site.lexicon
    filtered_tokens_df = filter_alphabetic(
        remove_stopwords(tokenize(site.review_texts.select("text")), lexicon)
    )
    usage_df = (
        word_usage(lexicon.stems, filtered_tokens_df)
        .groupBy("stem")
        .agg(
            sort_array(collect_list("word")).alias("words"),
            count_if(col("n_hits") > 0).alias("n_words_used"),
            F.sum("n_hits").alias("n_hits"),
        )
    )
    lookups = {
        "is_stop_word": lexicon.stopwords,
        "is_chained": lexicon.stems.filter(col("word") != col("stem")),
    }
    for flag, lookup_df in lookups.items():
        flagged_df = lookup_df.select(col("word").alias("stem"), lit(True).alias(flag))
        usage_df = usage_df.join(flagged_df, "stem", "left").fillna({flag: False})
    return usage_df
