"""A collection of documents and the statistics that every job derives from it."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from nearkin.operators.cleaning import Lexicon, terms_with_sentinels, preprocess_reviews
from nearkin.operators.documents import (
    filter_businesses_by_state,
    corpus_size,
    review_counts,
)
from nearkin.operators.joins import Lookup
from nearkin.operators.sketches import frequent_terms
from nearkin.operators.weighting import (
    TERM_KEYS,
    document_lengths,
    term_frequencies,
    tfidf,
    normalize_weights,
    build_vectors_from_tallies,
    build_vocabulary_from_tallies,
)
from nearkin.session import run_actions_concurrently
from nearkin.settings import VOCABULARY_SIZE
from nearkin.sources.workspace import materialize

# Corpus name used when documents are not split into multiple corpora.
GLOBAL_CORPUS = "all"


class Corpus:
    """Texts grouped into documents, with term weights computed separately for each corpus.

    `texts` has (doc_id, text), with any number of rows per document. `members` has the distinct (corpus, doc_id)
    pairs in scope; without it, all documents form one corpus. Each table is computed lazily on first access, and
    tables shared by several steps are materialized once.
    """

    def __init__(
        self,
        texts: DataFrame,
        members: DataFrame | None = None,
        lexicon: Lexicon | None = None,
        vocab_size: int = VOCABULARY_SIZE,
    ):
        self.texts = texts.select("doc_id", "text").filter(col("doc_id").isNotNull())
        self.members = members
        self.lexicon = lexicon or Lexicon()
        self.vocab_size = vocab_size

    @classmethod
    def of_businesses(
        cls,
        reviews: DataFrame,
        businesses: DataFrame,
        lexicon: Lexicon | None = None,
        state: str | None = None,
        vocab_size: int = VOCABULARY_SIZE,
    ) -> Corpus:
        """Build one document per reviewed business and one corpus per state, optionally restricted to `state`."""
        members = filter_businesses_by_state(businesses, state).toDF("doc_id", "corpus")
        return cls(
            reviews.withColumnRenamed("business_id", "doc_id"),
            members,
            lexicon,
            vocab_size,
        )

    @cached_property
    def _membership(self) -> Lookup | None:
        if self.members is None:
            return None
        return Lookup.stored(self.members.select("corpus", "doc_id"), ["doc_id"])

    def _prepare_lookups(self) -> None:
        lookups = [
            lambda: self.lexicon.stem_lookup,
            lambda: self.lexicon.stop_lookup,
            lambda: self._membership,
        ]
        run_actions_concurrently(self.texts.sparkSession, *lookups)

    def in_scope(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `doc_id` belongs to at least one corpus, without duplicating them."""
        return self._membership.join(df, "left_semi") if self._membership else df

    def per_corpus(self, df: DataFrame) -> DataFrame:
        """Add a `corpus` column, emitting each row once for every corpus that its `doc_id` belongs to."""
        return (
            self._membership.join(df)
            if self._membership
            else df.withColumn("corpus", lit(GLOBAL_CORPUS))
        )

    def count_terms(self) -> DataFrame:
        """Return (corpus, doc_id, term, tf), unmaterialized. A document in several corpora is cleaned only once."""
        return self._count(preprocess_reviews)

    def estimate_frequencies(self, relative_error: float) -> DataFrame:
        """Estimate (corpus, term, df) for enough terms to fill the vocabulary.

        Document frequencies may be underestimated by up to `relative_error` times the number of documents.
        """
        self._prepare_lookups()
        return frequent_terms(
            self.per_corpus(self.texts), self.lexicon, relative_error, self.vocab_size
        )

    def _count(
        self, preprocess: Callable[[DataFrame, Lexicon], DataFrame]
    ) -> DataFrame:
        self._prepare_lookups()
        counts = term_frequencies(preprocess(self.in_scope(self.texts), self.lexicon))
        return self.per_corpus(counts).select("corpus", "doc_id", "term", "tf")

    @cached_property
    def _tallies(self) -> DataFrame:
        """Term counts plus each document's text count under a null sentinel term, so one scan builds the matrix."""
        return materialize(self._count(terms_with_sentinels))

    @cached_property
    def documents(self) -> DataFrame:
        """(corpus, doc_id, n_reviews), including documents with no terms."""
        return materialize(
            self.per_corpus(review_counts(self.texts)).select(
                "corpus", "doc_id", "n_reviews"
            )
        )

    @cached_property
    def sizes(self) -> DataFrame:
        """(corpus, n_docs)."""
        return corpus_size(self.documents)

    @cached_property
    def term_counts(self) -> DataFrame:
        """The result of `count_terms`, materialized for reuse."""
        return self._tallies.filter(isnotnull("term"))

    @cached_property
    def lengths(self) -> DataFrame:
        """(corpus, doc_id, doc_len) for documents with at least one term."""
        return materialize(document_lengths(self.term_counts))

    @cached_property
    def vocabulary(self) -> DataFrame:
        """(corpus, term, term_id, df, idf)."""
        return self._vocabulary.table

    @cached_property
    def _vocabulary(self) -> Lookup:
        return Lookup.stored(
            build_vocabulary_from_tallies(self._tallies, self.vocab_size), TERM_KEYS
        )

    @cached_property
    def weights(self) -> DataFrame:
        """(corpus, doc_id, term, term_id, weight)."""
        return tfidf(self.term_counts, self.vocabulary, self.lengths)

    @cached_property
    def features(self) -> DataFrame:
        """(corpus, doc_id, term_ids, weights) for every document; the arrays are empty if it has no terms."""
        return self.weighted_documents.drop("n_reviews")

    @cached_property
    def weighted_documents(self) -> DataFrame:
        """The `features` with each document's `n_reviews`."""
        return materialize(build_vectors_from_tallies(self._tallies, self._vocabulary))

    @cached_property
    def unit_features(self) -> DataFrame:
        """The nonzero `features`, normalized to unit length."""
        return normalize_weights(self.features)
