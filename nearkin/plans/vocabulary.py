"""Per-state vocabularies and term weights, with reports for tuning vocabulary size and detecting drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, lit

from nearkin.models.corpus import Corpus
from nearkin.operators import weighting
from nearkin.operators.joins import lookup_join
from nearkin.plans.site import Site, as_businesses
from nearkin.session import run_concurrently
from nearkin.settings import VOCABULARY_SIZE
from nearkin.sources.versions import VersionStore
from nearkin.sources.workspace import materialize, output_folder

SWEPT_SIZES = (1_000, 2_000, 5_000, 10_000, 20_000)


def document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document frequency and total term frequency per state and term, before vocabulary truncation."""
    return as_businesses(
        weighting.document_frequencies(Site(spark, data_dir).corpus().count_terms())
    )


def state_vocabulary(
    spark: SparkSession, data_dir: str, *, vocab_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return each state's top terms by document frequency, with their column indices and IDF values."""
    corpus = Site(spark, data_dir).corpus()
    return as_businesses(
        weighting.build_vocabulary(corpus.count_terms(), corpus.sizes, vocab_size)
    )


def approx_vocabulary(
    spark: SparkSession,
    data_dir: str,
    *,
    vocab_size: int = VOCABULARY_SIZE,
    error_share: float = 0.002,
) -> DataFrame:
    """Return each state's top terms by estimated document frequency, without counting every rare term.

    Estimates never overcount, and undercount by at most `error_share` of the state's document count. No excluded
    term's document frequency exceeds that of a selected term by more than this bound.
    """
    estimates_df = (
        Site(spark, data_dir)
        .corpus(vocab_size=vocab_size)
        .estimate_frequencies(error_share)
    )
    vocab_df = weighting.index_terms(weighting.top_vocabulary(estimates_df, vocab_size))
    return as_businesses(vocab_df).select(
        "state", "term_id", "term", col("df").alias("df_estimate")
    )


def tfidf_weights(
    spark: SparkSession, data_dir: str, *, vocab_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return length-normalized TF-IDF weights for each business's vocabulary terms, computed per state."""
    return as_businesses(
        Site(spark, data_dir).corpus(vocab_size=vocab_size).weights
    ).drop("term_id")


def sparse_document_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    vocab_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Publish each state's document-term matrix (one sparse row per business) and its vocabulary."""
    corpus = Site(spark, data_dir).corpus(vocab_size=vocab_size)
    vectors_df = weighting.to_sparse_vectors(
        corpus.term_counts, corpus.vocabulary, corpus.documents
    )
    tables = {
        "vectors": as_businesses(vectors_df),
        "vocabulary": as_businesses(corpus.vocabulary),
    }
    return (
        VersionStore(spark, output_folder(spark, output, "sparse-vectors"))
        .publish(tables)
        .table("vectors")
    )


def vocabulary_size_sweep(
    spark: SparkSession, data_dir: str, *, sizes: Sequence[int] = SWEPT_SIZES
) -> DataFrame:
    """Report each state's token coverage at several vocabulary sizes, reusing a single term ranking."""
    corpus = Site(spark, data_dir).corpus()
    frequencies_df = weighting.document_frequencies(corpus.term_counts)
    ranked_df = materialize(weighting.top_vocabulary(frequencies_df, max(sizes)))

    def group_by_vocab_size(df: DataFrame) -> GroupedData:
        exploded_df = df.withColumn("vocab_size", explode(lit(list(sizes))))
        return exploded_df.filter(col("rank") <= col("vocab_size")).groupBy(
            "corpus", "vocab_size"
        )

    doc_stats_df = materialize(
        lookup_join(
            corpus.term_counts,
            ranked_df.select(*weighting.TERM_KEYS, "rank"),
            weighting.TERM_KEYS,
            "left",
        )
        .groupBy(*weighting.DOCUMENT_KEYS)
        .agg(F.min("rank").alias("rank"), F.sum("tf").alias("doc_len"))
    )
    term_stats_df = group_by_vocab_size(ranked_df).agg(
        count("*").alias("n_terms"),
        F.min("df").alias("min_df"),
        F.sum("df").alias("n_cells"),
        F.sum("total_tf").alias("n_kept"),
    )
    coverage_df = group_by_vocab_size(doc_stats_df).agg(count("*").alias("n_covered"))
    totals_df = (
        doc_stats_df.groupBy("corpus")
        .agg(F.sum("doc_len").alias("n_occurrences"))
        .join(corpus.sizes, "corpus")
    )
    return as_businesses(
        term_stats_df.join(coverage_df, ["corpus", "vocab_size"]).join(
            totals_df, "corpus"
        )
    ).select(
        "state",
        "vocab_size",
        "n_terms",
        "min_df",
        "n_cells",
        (col("n_kept") / col("n_occurrences")).alias("coverage"),
        (col("n_docs") - col("n_covered")).alias("n_empty_docs"),
    )


def vocabulary_drift(
    spark: SparkSession, data_dir: str, *, vocab_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Measure vocabulary and IDF drift after merging incoming records, to identify states that need a refit."""
    site = Site(spark, data_dir)
    old = site.corpus(vocab_size=vocab_size)
    merged_texts_df = materialize(site.merged_reviews.select("business_id", "text"))
    new = Corpus.of_businesses(
        merged_texts_df, site.merged_businesses, site.lexicon, vocab_size=vocab_size
    )
    old_vocab_df, new_vocab_df = run_concurrently(
        spark, lambda corpus: corpus.vocabulary.drop("term_id", "df"), [old, new]
    )

    idf_shift = F.abs(col("new_idf") - col("old_idf"))
    drift_df = (
        old_vocab_df.withColumnRenamed("idf", "old_idf")
        .join(
            new_vocab_df.withColumnRenamed("idf", "new_idf"),
            weighting.TERM_KEYS,
            "full",
        )
        .groupBy("corpus")
        .agg(
            count(idf_shift).alias("n_kept"),
            count_if(col("old_idf").isNull()).alias("n_added"),
            count_if(col("new_idf").isNull()).alias("n_dropped"),
            avg(idf_shift).alias("mean_idf_shift"),
        )
    )
    sizes_df = old.sizes.toDF("corpus", "old_docs").join(
        new.sizes.toDF("corpus", "new_docs"), "corpus", "full"
    )
    count_columns = ["old_docs", "new_docs", "n_kept", "n_added", "n_dropped"]
    return as_businesses(
        sizes_df.join(drift_df, "corpus", "left").fillna(0, count_columns)
    )
