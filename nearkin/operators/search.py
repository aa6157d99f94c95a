"""Exact top-n keyword search that expands only the highest-weighted entries of each term's posting list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    size,
)

from nearkin.operators.joins import lookup_join
from nearkin.operators.ranking import top_by
from nearkin.settings import DEFAULT_TOP_N, RANK_DECIMALS
from nearkin.sources.workspace import materialize

QUERY_KEYS = ["corpus", "query"]
POSTING_LIST_KEYS = ["corpus", "term_id"]
# Weights are bucketed into power-of-two bands, which turns the range join on minimum weight into an equi-join.
LOWEST_BAND, HIGHEST_BAND = -16, 0


def rank_by_keywords(
    queries: DataFrame, weights: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the `n` documents per query with the highest positive sum of term weights.

    `queries` holds distinct (corpus, query) rows, where a query is an array of distinct term ids. The output columns
    are (corpus, query, doc_id, score, n_matched, rank).

    Following Cao and Wang (2004), each term's top `n` postings give a lower bound on the final top `n` scores. A
    document can reach that bound only if one of its terms weighs at least the bound divided by the query length, so
    only those candidates are scored in full.
    """
    query_terms = queries.withColumn("term_id", explode("query"))
    postings = weights.select(*POSTING_LIST_KEYS, "doc_id", "weight")
    postings = materialize(
        lookup_join(
            postings,
            query_terms.select(*POSTING_LIST_KEYS).distinct(),
            POSTING_LIST_KEYS,
            "left_semi",
        )
    )

    top_postings = materialize(
        top_by(postings, POSTING_LIST_KEYS, "weight", "doc_id", n).drop("rank")
    )
    lower_bounds = (
        _rank_matches(lookup_join(query_terms, top_postings, POSTING_LIST_KEYS), n)
        .filter(col("rank") == n)
        .select(*QUERY_KEYS, "score")
    )
    min_weight = (coalesce("score", lit(0.0)) - 2 * 10.0**-RANK_DECIMALS) / size(
        "query"
    )
    thresholds = query_terms.join(lower_bounds, QUERY_KEYS, "left").select(
        *query_terms.columns, min_weight.alias("min_weight")
    )
    thresholds = materialize(
        thresholds.withColumn(
            "band", explode(sequence(_weight_band("min_weight"), lit(HIGHEST_BAND)))
        )
    )

    candidates = (
        lookup_join(
            postings.filter("weight > 0").withColumn("band", _weight_band("weight")),
            thresholds,
            [*POSTING_LIST_KEYS, "band"],
        )
        .filter(col("weight") >= col("min_weight"))
        .select(*QUERY_KEYS, "doc_id")
        .distinct()
    )
    return _rank_matches(
        candidates.withColumn("term_id", explode("query")).join(
            postings, [*POSTING_LIST_KEYS, "doc_id"]
        ),
        n,
    )


def _rank_matches(matches: DataFrame, n: int) -> DataFrame:
    scores = matches.groupBy(*QUERY_KEYS, "doc_id").agg(
        F.sum("weight").alias("score"), count("*").alias("n_matched")
    )
    return top_by(scores, QUERY_KEYS, "score", "doc_id", n)


def _weight_band(weight_col: str) -> Column:
    exponent = floor(log2(greatest(weight_col, lit(2.0**LOWEST_BAND))))
    return least(exponent, lit(HIGHEST_BAND)).cast("int")
