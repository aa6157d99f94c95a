"""Latent semantic analysis (Deerwester et al., 1990): a fitted model that can be stored and applied to new text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from nearkin.kernels.dense import to_matrix
from nearkin.models.corpus import Corpus
from nearkin.operators.cells import CellIndex
from nearkin.operators.cleaning import Lexicon, preprocess_reviews
from nearkin.operators.documents import corpus_size
from nearkin.operators.joins import lookup_join
from nearkin.operators.neighbours import as_seeds, nearest
from nearkin.operators.scoring import lookup_vector, rank_against_seed, unit_vectors
from nearkin.operators.svd import project, truncated_svd
from nearkin.operators.weighting import term_frequencies, tfidf_vectors
from nearkin.settings import COMPONENTS, DEFAULT_TOP_N
from nearkin.sources.versions import Version, VersionStore

TABLES = ("vocabulary", "sizes", "spectrum", "term_factors", "vectors")
WORD_LISTS = ("stopwords", "stems")


@dataclass(frozen=True)
class LatentModel:
    """An LSA model, fitted independently for each corpus."""

    vocabulary: DataFrame
    """(corpus, term, term_id, df, idf)."""
    sizes: DataFrame
    """(corpus, n_docs) at fit time."""
    spectrum: DataFrame
    """(corpus, component, singular_value, energy_share)."""
    term_factors: DataFrame
    """(corpus, term_id, vec): each term's entries in the right singular vectors."""
    vectors: DataFrame
    """(corpus, doc_id, vec): each document's weights projected onto the right singular vectors."""
    lexicon: Lexicon
    parameters: Mapping[str, Any]

    @classmethod
    def fit(
        cls, corpus: Corpus, k: int = COMPONENTS, passes: int | None = None
    ) -> LatentModel:
        """Reduce each corpus's TF-IDF matrix to at most `k` components. The SVD is approximate if `passes` is set."""
        factors = truncated_svd(corpus.features, k, passes)
        parameters = {"vocab_size": corpus.vocab_size, "k": k, "passes": passes}
        sizes = corpus_size(corpus.features)
        tables = (
            corpus.vocabulary,
            sizes,
            factors.spectrum,
            factors.term_factors,
            factors.vectors,
        )
        return cls(*tables, corpus.lexicon, parameters)

    def tables(self) -> dict[str, DataFrame]:
        """Return the model tables and word lists that `of_version` expects in a version partitioned by corpus."""
        word_lists = {
            name: df
            for name in WORD_LISTS
            if (df := getattr(self.lexicon, name)) is not None
        }
        return {name: getattr(self, name) for name in TABLES} | word_lists

    def publish(self, path: str, **facts: Any) -> Version:
        """Write the model as the next version at `path`, with its parameters and any extra `facts` as metadata."""
        store = VersionStore(self.vectors.sparkSession, path)
        return store.publish(
            self.tables(), {**self.parameters, **facts}, split_by="corpus"
        )

    def save(self, path: str, **facts: Any) -> LatentModel:
        """Publish the model and return it reloaded from storage."""
        return self.of_version(self.publish(path, **facts))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, corpus: str | None = None
    ) -> LatentModel:
        """Load the latest complete model at `path`, optionally restricted to one corpus."""
        version = VersionStore(spark, path).latest()
        if version is None:
            raise FileNotFoundError(f"no complete model at {path}")
        return cls.of_version(version, corpus)

    @classmethod
    def of_version(cls, version: Version, corpus: str | None = None) -> LatentModel:
        """Load the model from a published version."""
        lexicon = Lexicon(
            *(
                version.table(name) if name in version.schemas else None
                for name in WORD_LISTS
            )
        )
        return cls(
            *(version.table(name, corpus) for name in TABLES), lexicon, version.facts
        )

    @cached_property
    def unit_vectors(self) -> DataFrame:
        """The `vectors` normalized to unit length, excluding those with a near-zero norm."""
        return unit_vectors(self.vectors)

    @cached_property
    def index(self) -> CellIndex:
        """A nearest-neighbour search index over `unit_vectors`."""
        return CellIndex(self.unit_vectors)

    @cached_property
    def term_vectors(self) -> DataFrame:
        """The `term_factors` as (corpus, doc_id, vec), with each term as the `doc_id`."""
        terms = self.vocabulary.select("corpus", "term_id", col("term").alias("doc_id"))
        return lookup_join(self.term_factors, terms, ["corpus", "term_id"]).select(
            "corpus", "doc_id", "vec"
        )

    def summary(self) -> DataFrame:
        """Return the `spectrum` with the dimensions of each fitted matrix, `n_docs` by `n_terms`."""
        vocab_sizes = self.vocabulary.groupBy("corpus").agg(count("*").alias("n_terms"))
        return self.spectrum.join(self.sizes, "corpus").join(vocab_sizes, "corpus")

    def similar_to(
        self, seeds: DataFrame, n: int = DEFAULT_TOP_N, include_seed: bool = True
    ) -> DataFrame:
        """Return (corpus, seed_id, doc_id, score, rank) matches, given one (corpus, doc_id) seed per corpus."""
        return rank_against_seed(self.vectors, seeds, n, include_seed)

    def matches_for(
        self, seeds: DataFrame, n: int = DEFAULT_TOP_N, include_seed: bool = True
    ) -> DataFrame:
        """Like `similar_to`, but for any number of seeds. Seeds are deduplicated."""
        return nearest(
            lookup_vector(self.unit_vectors, seeds),
            self.index,
            n,
            exclude_self=not include_seed,
        )

    def neighbours(self, n: int = DEFAULT_TOP_N) -> DataFrame:
        """Return each document's `n` nearest neighbours, excluding itself: (corpus, seed_id, doc_id, score, rank)."""
        return nearest(as_seeds(self.unit_vectors), self.index, n, exclude_self=True)

    def match_texts(
        self, texts: DataFrame, n: int = DEFAULT_TOP_N, exclude_self: bool = False
    ) -> DataFrame:
        """Return the top `n` matches for each new document in `texts`, whose `doc_id` becomes the `seed_id`."""
        return nearest(
            as_seeds(unit_vectors(self.embed(texts))),
            self.index,
            n,
            exclude_self=exclude_self,
        )

    def embed(self, texts: DataFrame) -> DataFrame:
        """Project new (doc_id, text) rows to (corpus, doc_id, vec), like `vectors`. Requires a single-corpus model."""
        corpus, term_factors = self._projection
        counts = term_frequencies(
            preprocess_reviews(texts.select("doc_id", "text"), self.lexicon)
        )
        return project(
            tfidf_vectors(counts.withColumn("corpus", lit(corpus)), self.vocabulary),
            term_factors,
        )

    @cached_property
    def _projection(self) -> tuple[str, Broadcast]:
        """The name of the model's only corpus and its broadcast term factors (at most vocab_size * k values)."""
        corpora = [
            row["corpus"] for row in self.spectrum.select("corpus").distinct().take(2)
        ]
        if len(corpora) > 1:
            raise ValueError(
                "texts are folded into one corpus at a time; load the model for that corpus"
            )
        factors = to_matrix(self.term_factors.toArrow().sort_by("term_id")["vec"])
        if not corpora:
            corpora = [""]
            factors = np.zeros((self.parameters["vocab_size"], 0))
        return corpora[0], self.vectors.sparkSession.sparkContext.broadcast(factors)
