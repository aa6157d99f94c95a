"""Filter businesses and group their reviews into indexed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
)

from nearkin.functions.fields import normalize_city
from nearkin.operators.joins import lookup_join
from nearkin.operators.ranking import running_offsets

REVIEWS_PER_CHUNK = 1_000


def filter_businesses_by_state(
    businesses: DataFrame, state: str | None = None
) -> DataFrame:
    """Return distinct (business_id, state) rows matching `state` exactly, or for all states if it is None."""
    state_filter = col("state").isNotNull() if state is None else col("state") == state
    return (
        businesses.filter(state_filter & col("business_id").isNotNull())
        .select("business_id", "state")
        .distinct()
    )


def get_business_locations(businesses: DataFrame) -> DataFrame:
    """Return distinct non-null (business_id, state, city) rows, with city names normalized."""
    return (
        businesses.select("business_id", "state", normalize_city().alias("city"))
        .dropna()
        .distinct()
    )


def filter_reviews_by_business(
    reviews: DataFrame, businesses: DataFrame, key: str = "business_id"
) -> DataFrame:
    """Return the reviews of the given businesses, preserving duplicates."""
    return lookup_join(reviews, businesses.select(key), [key], "left_semi")


def review_counts(reviews: DataFrame, key: str = "doc_id") -> DataFrame:
    """Count reviews per key as (key, n_reviews), including duplicates."""
    return reviews.groupBy(key).agg(count("*").alias("n_reviews"))


def corpus_size(documents: DataFrame) -> DataFrame:
    """Aggregate (corpus, doc_id) to (corpus, n_docs), including documents with no terms after cleaning."""
    return documents.groupBy("corpus").agg(count("*").alias("n_docs"))


def largest_documents(documents: DataFrame, size_col: str = "n_reviews") -> DataFrame:
    """Return (corpus, doc_id) for the largest document in each corpus, breaking ties by smallest id."""
    return documents.groupBy("corpus").agg(
        min_by("doc_id", struct(-col(size_col), "doc_id")).alias("doc_id")
    )


def index_documents(documents: DataFrame) -> DataFrame:
    """Add `doc_idx`, a contiguous zero-based index within each corpus, ordered by `doc_id`."""
    return running_offsets(documents, "corpus", "doc_id", lit(1), "doc_idx")


def resolve_doc_ids(rows: DataFrame, doc_index: DataFrame) -> DataFrame:
    """Add `doc_id` by joining on (corpus, doc_idx)."""
    return lookup_join(
        rows, doc_index.select("corpus", "doc_idx", "doc_id"), ["corpus", "doc_idx"]
    )


def group_reviews(
    reviews: DataFrame, key: str = "business_id", piece_size: int = REVIEWS_PER_CHUNK
) -> DataFrame:
    """Group (review_id, key, text) into document chunks (key, piece, texts, n_reviews), ordered by review_id.

    Offsets are computed from ids only, and duplicate reviews are shuffled as one row with a count. No group holds
    more than one chunk of text, even for very large documents or heavily duplicated reviews.
    """
    duplicate_counts = reviews.groupBy(key, "review_id").agg(count("*").alias("copies"))
    offsets = running_offsets(
        duplicate_counts, key, "review_id", col("copies"), "start"
    )
    texts = reviews.select(
        "review_id", coalesce("text", lit("")).alias("text")
    ).dropDuplicates(["review_id"])

    start = col("start")
    end = col("start") + col("copies")
    chunk_start = col("piece") * piece_size
    copies_in_chunk = least(end, chunk_start + piece_size) - greatest(
        start, chunk_start
    )
    text_run = struct(
        "start", array_repeat("text", copies_in_chunk.cast("int")).alias("texts")
    )
    chunks = (
        offsets.join(texts, "review_id")
        .withColumn(
            "piece",
            explode(sequence(floor(start / piece_size), floor((end - 1) / piece_size))),
        )
        .groupBy(key, col("piece").cast("int").alias("piece"))
        .agg(flatten(sort_array(collect_list(text_run))["texts"]).alias("texts"))
    )
    return lookup_join(chunks, review_counts(reviews, key), [key])
