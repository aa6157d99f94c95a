"""Run the main pipeline up to a given operator to inspect its output.

Each function is named after its last step. Text and weighting steps process all reviews and
states; steps that require a fitted model process a single state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearkin.models.corpus import Corpus
from nearkin.operators import cleaning, documents, scoring, svd, weighting
from nearkin.plans import recommend
from nearkin.plans.site import Site, as_businesses, as_documents
from nearkin.settings import COMPONENTS, DEFAULT_STATE, NOISE_TOLERANCE
from nearkin.sources import sinks
from nearkin.sources.workspace import materialize, output_folder


def businesses_in_state(
    spark: SparkSession, data_dir: str, *, state: str | None = None
) -> DataFrame:
    """Return distinct (business_id, state) pairs, optionally filtered by state."""
    return documents.filter_businesses_by_state(Site(spark, data_dir).businesses, state)


def reviews_of_businesses(
    spark: SparkSession, data_dir: str, *, state: str | None = None
) -> DataFrame:
    """Return (business_id, text) for reviews of the businesses selected by `businesses_in_state`."""
    site = Site(spark, data_dir)
    businesses_df = documents.filter_businesses_by_state(site.businesses, state)
    return documents.filter_reviews_by_business(site.reviews, businesses_df).select(
        "business_id", "text"
    )


def group_reviews(
    spark: SparkSession, data_dir: str, *, key: str = "business_id"
) -> DataFrame:
    """Group review texts into one chunked document per business (including unlisted ones) or per user."""
    return documents.group_reviews(
        Site(spark, data_dir).reviews.dropna(subset=key), key
    )


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count per state as (state, n_docs)."""
    return as_businesses(documents.corpus_size(_documents(spark, data_dir)))


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document index as (state, business_id, doc_idx)."""
    return as_businesses(
        documents.index_documents(_documents(spark, data_dir).drop("n_reviews"))
    )


def resolve_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map matrix row indices back to business IDs, returning (state, doc_idx, n_reviews, business_id)."""
    index_df = materialize(documents.index_documents(_documents(spark, data_dir)))
    return as_businesses(documents.resolve_doc_ids(index_df.drop("doc_id"), index_df))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    site = Site(spark, data_dir)
    return Corpus.of_businesses(site.reviews, site.businesses).documents


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (business_id, term) with one row per token in each review row."""
    return _tokens(Site(spark, data_dir))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that are not stop words."""
    site = Site(spark, data_dir)
    return cleaning.remove_stopwords(_tokens(site), site.lexicon)


def keep_alphabetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that contain only letters."""
    return cleaning.filter_alphabetic(_tokens(Site(spark, data_dir)))


def stem_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each token with its stem, leaving tokens without a stem unchanged."""
    site = Site(spark, data_dir)
    return cleaning.stem_terms(_tokens(site), site.lexicon)


def preprocess_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all four cleaning steps and return one (business_id, term) row per term occurrence."""
    site = Site(spark, data_dir)
    return cleaning.preprocess_reviews(
        site.review_texts.select("business_id", "text"), site.lexicon
    )


def _tokens(site: Site) -> DataFrame:
    return cleaning.tokenize(site.review_texts.select("business_id", "text"))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term frequencies per business as (business_id, term, tf)."""
    return weighting.term_frequencies(preprocess_reviews(spark, data_dir))


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top terms by document frequency as (state, term, df, rank)."""
    return as_businesses(_ranked_terms(Site(spark, data_dir).corpus()))


def index_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs to vocabulary terms, returning (state, term, df, term_id)."""
    return weighting.index_terms(top_vocabulary(spark, data_dir))


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (state, term, df, idf) for each vocabulary term."""
    corpus = Site(spark, data_dir).corpus()
    return as_businesses(
        weighting.inverse_document_frequency(
            _ranked_terms(corpus).drop("rank"), corpus.sizes
        )
    )


def _ranked_terms(corpus: Corpus) -> DataFrame:
    return weighting.top_vocabulary(
        weighting.document_frequencies(corpus.count_terms()).drop("total_tf")
    )


def restrict_to_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-vocabulary term counts as (state, term, business_id, tf, term_id, idf)."""
    corpus = Site(spark, data_dir).corpus()
    return as_businesses(
        weighting.restrict_to_vocabulary(corpus.term_counts, corpus.vocabulary)
    )


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's TF-IDF matrix entries as (state, business_id, term_id, weight)."""
    return as_businesses(Site(spark, data_dir).corpus().weights).drop("term")


def to_sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's sparse TF-IDF matrix rows as (state, business_id, width, term_ids, weights)."""
    corpus = Site(spark, data_dir).corpus()
    return as_businesses(
        weighting.to_sparse_vectors(
            corpus.term_counts, corpus.vocabulary, corpus.documents
        )
    )


def truncated_svd(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
) -> DataFrame:
    """Return the truncated SVD spectrum as (state, component, singular_value, energy_share)."""
    return as_businesses(
        svd.truncated_svd(Site(spark, data_dir).corpus(state).features, k).spectrum
    )


def scale_by_diagonal(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
) -> DataFrame:
    """Scale the left singular vectors by the singular values, returning (state, business_id, vec) per document."""
    factors = svd.truncated_svd(Site(spark, data_dir).corpus(state).features, k)
    return as_businesses(
        scoring.scale_by_diagonal(factors.left_vectors, factors.spectrum)
    )


def l2_normalize(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
) -> DataFrame:
    """Return L2-normalized latent vectors as (state, business_id, vec). Near-zero vectors become null."""
    return as_businesses(_unit_vectors_and_seed(spark, data_dir, state, k)[0])


def lookup_vector(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
) -> DataFrame:
    """Return the unit vectors of all requested seeds in a state as (state, seed_id, vec)."""
    site = Site(spark, data_dir)
    return as_businesses(
        scoring.lookup_vector(
            site.model(state, k).unit_vectors, site.requested_seeds(state)
        )
    )


def score_against(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
) -> DataFrame:
    """Compute each business's cosine similarity to the most reviewed business.

    Returns (state, seed_id, business_id, score), with a null score where the similarity is undefined.
    """
    return as_businesses(
        scoring.score_against(*_unit_vectors_and_seed(spark, data_dir, state, k))
    )


def drop_undefined_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
) -> DataFrame:
    """Return the rows of `score_against` that have a defined score."""
    return scoring.drop_undefined_scores(
        score_against(spark, data_dir, state=state, k=k)
    )


def top_similar(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
) -> DataFrame:
    """Return the ten most similar businesses with their ranks, excluding undefined scores."""
    return as_businesses(
        scoring.top_similar(
            as_documents(drop_undefined_scores(spark, data_dir, state=state, k=k))
        )
    )


def _unit_vectors_and_seed(
    spark: SparkSession, data_dir: str, state: str, k: int
) -> tuple[DataFrame, DataFrame]:
    corpus = Site(spark, data_dir).corpus(state)
    unit_vectors_df = materialize(
        scoring.l2_normalize(
            svd.truncated_svd(corpus.features, k).vectors, NOISE_TOLERANCE
        )
    )
    return unit_vectors_df, scoring.lookup_vector(
        unit_vectors_df, recommend.choose_seed(corpus)
    )


def write_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    state: str = DEFAULT_STATE,
    format: str = "json",
) -> DataFrame:
    """Write the output of `top_similar` to a new directory and read it back."""
    ranked_df = top_similar(spark, data_dir, state=state)
    return sinks.write_recommendations(
        ranked_df, output_folder(spark, output, "recommendations"), format
    )


def recommend_similar(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    include_seed: bool = True,
) -> DataFrame:
    """Run the pipeline end to end and return (rank, business_id, score)."""
    site = Site(spark, data_dir)
    lexicon_kwargs = {"stopwords": site.lexicon.stopwords, "stems": site.lexicon.stems}
    return recommend.recommend_similar(
        site.review_texts,
        site.businesses,
        state,
        include_seed=include_seed,
        **lexicon_kwargs,
    )
