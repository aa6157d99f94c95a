"""Compute TF-IDF vectors from term occurrences.

Counts stay in long format, one row per document and term, so Spark can partially aggregate them before every
shuffle. A document is collected into one row only after vocabulary filtering has bounded its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    sort_array,
    struct,
    transform,
    when,
)

from nearkin.functions.vectors import unit
from nearkin.operators.joins import Lookup, lookup_join
from nearkin.operators.ranking import top_per_group
from nearkin.settings import VOCABULARY_SIZE
from nearkin.sources.workspace import materialize

# The high-cardinality column comes first, because Spark sorts fastest when the first key has few ties.
DOCUMENT_KEYS = ["doc_id", "corpus"]
TERM_KEYS = ["corpus", "term"]


def term_frequencies(terms: DataFrame) -> DataFrame:
    """Count the occurrences (`tf`) of each term, grouped by all other columns."""
    return terms.groupBy(*terms.columns).agg(count("*").alias("tf"))


def document_lengths(counts: DataFrame) -> DataFrame:
    """Return (corpus, doc_id, doc_len): each document's total term count before vocabulary filtering."""
    return counts.groupBy(*DOCUMENT_KEYS).agg(F.sum("tf").alias("doc_len"))


def document_frequencies(counts: DataFrame) -> DataFrame:
    """Return (corpus, term, df, total_tf): each term's document frequency and total occurrence count."""
    return counts.groupBy(*TERM_KEYS).agg(
        count("*").alias("df"), F.sum("tf").alias("total_tf")
    )


def top_vocabulary(
    frequencies: DataFrame, vocab_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the top terms per corpus by `df`, with a 1-based `rank`. Ties are broken by term."""
    if vocab_size < 1:
        raise ValueError("the vocabulary size must be positive")
    return top_per_group(frequencies, ["corpus"], [desc("df"), "term"], vocab_size)


def index_terms(ranked_terms: DataFrame) -> DataFrame:
    """Convert the ranks from `top_vocabulary` to 0-based matrix column indices (`term_id`)."""
    return ranked_terms.withColumn("term_id", col("rank") - 1).drop("rank")


def inverse_document_frequency(
    frequencies: DataFrame, corpus_sizes: DataFrame
) -> DataFrame:
    """Add the unsmoothed `idf`, ln(n_docs / df). Terms found in every document are retained with an IDF of 0."""
    return (
        lookup_join(frequencies, corpus_sizes, ["corpus"])
        .withColumn("idf", _idf())
        .drop("n_docs")
    )


def _idf() -> Column:
    return log(col("n_docs") / col("df"))


def build_vocabulary(
    counts: DataFrame, corpus_sizes: DataFrame, vocab_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return (corpus, term, term_id, df, idf) for the top terms per corpus by document frequency."""
    top_terms = index_terms(
        top_vocabulary(document_frequencies(counts).drop("total_tf"), vocab_size)
    )
    return top_terms.join(corpus_sizes, "corpus").select(
        *TERM_KEYS, "term_id", "df", _idf().alias("idf")
    )


def build_vocabulary_from_tallies(
    counts: DataFrame, vocab_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Like `build_vocabulary`, but every document must have a null sentinel term, whose `df` is the corpus size."""
    if vocab_size < 1:
        raise ValueError("the vocabulary size must be positive")
    ranked = top_vocabulary(
        document_frequencies(counts).drop("total_tf"), vocab_size + 1
    )
    top_terms = ranked.withColumn(
        "n_docs", F.max("df").over(Window.partitionBy("corpus"))
    ).filter("rank > 1")
    return top_terms.select(
        *TERM_KEYS, (col("rank") - 2).alias("term_id"), "df", _idf().alias("idf")
    )


def restrict_to_vocabulary(
    counts: DataFrame, vocabulary: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `term_id` and `idf` on (corpus, term). Out-of-vocabulary rows are dropped, or get nulls in a left join."""
    return lookup_join(
        counts, vocabulary.select(*TERM_KEYS, "term_id", "idf"), TERM_KEYS, how
    )


def tfidf(counts: DataFrame, vocabulary: DataFrame, lengths: DataFrame) -> DataFrame:
    """Return (corpus, doc_id, term, term_id, weight) with weight = tf * idf / doc_len, including zero weights."""
    return _with_tfidf_weight(
        restrict_to_vocabulary(counts, vocabulary), lengths
    ).select("corpus", "doc_id", "term", "term_id", "weight")


def tfidf_of_all_terms(counts: DataFrame, corpus_sizes: DataFrame) -> DataFrame:
    """Return (corpus, doc_id, term, weight): the `tfidf` weights without vocabulary filtering."""
    idfs = materialize(
        inverse_document_frequency(document_frequencies(counts), corpus_sizes).select(
            *TERM_KEYS, "idf"
        )
    )
    lengths = materialize(document_lengths(counts))
    return _with_tfidf_weight(lookup_join(counts, idfs, TERM_KEYS), lengths).select(
        *DOCUMENT_KEYS, "term", "weight"
    )


def _with_tfidf_weight(counts: DataFrame, lengths: DataFrame) -> DataFrame:
    return lookup_join(counts, lengths, DOCUMENT_KEYS).withColumn(
        "weight", col("tf") * col("idf") / col("doc_len")
    )


def tfidf_vectors(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the `tfidf` weights as one (corpus, doc_id, term_ids, weights) row per document, using one shuffle."""
    return _collect_tfidf_vectors(
        restrict_to_vocabulary(counts, vocabulary, "left")
    ).drop("n_reviews")


def build_vectors_from_tallies(counts: DataFrame, vocabulary: Lookup) -> DataFrame:
    """Like `tfidf_vectors`, but include every document, with the count of its null sentinel term as `n_reviews`."""
    return _collect_tfidf_vectors(vocabulary.join(counts, "left"))


def _collect_tfidf_vectors(counts: DataFrame) -> DataFrame:
    entry = when(
        col("term_id").isNotNull(),
        struct("term_id", (col("tf") * col("idf")).alias("mass")),
    )
    documents = counts.groupBy(*DOCUMENT_KEYS).agg(
        F.sum(when(isnotnull("term"), col("tf"))).alias("doc_len"),
        F.sum(when(isnull("term"), col("tf"))).alias("n_reviews"),
        sort_array(collect_list(entry)).alias("cells"),
    )
    weights = transform("cells.mass", lambda raw_weight: raw_weight / col("doc_len"))
    return documents.select(
        *DOCUMENT_KEYS,
        col("cells.term_id").alias("term_ids"),
        weights.alias("weights"),
        "n_reviews",
    )


def with_empty_rows(vectors: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one sparse vector per document, with empty arrays for documents missing from `vectors`."""
    rows = documents.select(*DOCUMENT_KEYS).join(vectors, DOCUMENT_KEYS, "left")
    return rows.withColumns(
        {name: coalesce(name, array()) for name in ("term_ids", "weights")}
    )


def to_sparse_vectors(
    counts: DataFrame, vocabulary: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return `tfidf_vectors` with the vocabulary size as `width`, and empty arrays for documents without terms."""
    vocab_sizes = vocabulary.groupBy("corpus").agg(
        count("*").cast("int").alias("width")
    )
    rows = lookup_join(
        with_empty_rows(tfidf_vectors(counts, vocabulary), documents),
        vocab_sizes,
        ["corpus"],
        "left",
    )
    return rows.select(
        "corpus",
        "doc_id",
        coalesce("width", lit(0)).alias("width"),
        "term_ids",
        "weights",
    )


def normalize_weights(vectors: DataFrame) -> DataFrame:
    """L2-normalize sparse vectors so that dot products equal cosine similarities. Zero vectors are dropped."""
    return vectors.filter(exists("weights", lambda weight: weight != 0)).withColumn(
        "weights", unit("weights")
    )


def collect_weights(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect (*keys, term_id, weight) into (*keys, term_ids, weights). The term ID range bounds the group size."""
    return (
        entries.groupBy(*keys)
        .agg(sort_array(collect_list(struct("term_id", "weight"))).alias("cells"))
        .select(
            *keys,
            col("cells.term_id").alias("term_ids"),
            col("cells.weight").alias("weights"),
        )
    )


def explode_weights(vectors: DataFrame) -> DataFrame:
    """Explode sparse vectors into one (term_id, weight) row per entry."""
    entries = inline(arrays_zip("term_ids", "weights")).alias("term_id", "weight")
    return vectors.select("*", entries).drop("term_ids", "weights")
