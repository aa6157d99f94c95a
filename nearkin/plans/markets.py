"""Jobs that measure competition within a city by the cosine similarity of businesses' TF-IDF vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nearkin.functions.fields import parse_listing_stars
from nearkin.operators.documents import get_business_locations
from nearkin.operators.graphs import connected_components
from nearkin.operators.joins import lookup_join
from nearkin.operators.neighbours import as_seeds, nearest, nearest_others
from nearkin.operators.pairs import ordered_pair
from nearkin.operators.weighting import DOCUMENT_KEYS
from nearkin.plans.site import Site, as_businesses, as_documents
from nearkin.sources.workspace import materialize

CITY_KEYS = ["corpus", "city"]
NUM_COMPETITORS = 5


def city_competitors(
    spark: SparkSession, data_dir: str, *, n: int = NUM_COMPETITORS
) -> DataFrame:
    """Return each business's `n` most similar competitors in the same city."""
    site = Site(spark, data_dir)
    competitors = _nearest_competitors(site, site.corpus().unit_features, n).select(
        *CITY_KEYS, "seed_id", "rank", "doc_id", "score"
    )
    return competitors.toDF("state", "city", "business_id", "rank", "rival_id", "score")


def better_rated_alternatives(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 3,
    low_rating: float = 3.0,
    high_rating: float = 4.0,
) -> DataFrame:
    """For each business rated at most `low_rating`, find the most similar in its city rated at least `high_rating`."""
    site = Site(spark, data_dir)
    ratings = materialize(
        as_documents(site.businesses)
        .groupBy("doc_id")
        .agg(F.max(parse_listing_stars()).alias("rating"))
    )
    rated = materialize(
        _join_cities(site, site.corpus().unit_features).join(ratings, "doc_id")
    )
    matches = nearest(
        as_seeds(rated.filter(col("rating") <= low_rating)),
        rated.filter(col("rating") >= high_rating),
        n,
        keys=CITY_KEYS,
    )
    matches = lookup_join(matches, ratings, ["doc_id"]).select(
        *CITY_KEYS, "seed_id", "rank", "doc_id", "rating", "score"
    )
    return matches.toDF(
        "state",
        "city",
        "business_id",
        "rank",
        "alternative_id",
        "alternative_rating",
        "score",
    )


def competitor_groups(
    spark: SparkSession, data_dir: str, *, n: int = NUM_COMPETITORS
) -> DataFrame:
    """Split each city into local markets: the connected components of the mutual nearest-neighbour graph."""
    site = Site(spark, data_dir)
    corpus = site.corpus()
    edge_counts = (
        _nearest_competitors(site, corpus.unit_features, n)
        .groupBy(*CITY_KEYS, *ordered_pair("seed_id", "doc_id"))
        .count()
    )
    mutual_edges = edge_counts.filter("count = 2").drop("count")
    groups = connected_components(
        _join_cities(site, corpus.documents).select(*CITY_KEYS, "doc_id"),
        mutual_edges,
        CITY_KEYS,
    )
    return as_businesses(groups).select(
        "state", "city", "business_id", "group_id", "group_size"
    )


def _join_cities(site: Site, documents: DataFrame) -> DataFrame:
    """Join documents to their listed cities, producing one row per document and city within its state."""
    return documents.join(
        as_documents(get_business_locations(site.businesses)), DOCUMENT_KEYS
    )


def _nearest_competitors(site: Site, vectors: DataFrame, n: int) -> DataFrame:
    return nearest_others(materialize(_join_cities(site, vectors)), n, keys=CITY_KEYS)
