"""Data quality checks on the stored tables and requests, to run before model fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from nearkin.functions.fields import parse_date, parse_count, parse_review_stars
from nearkin.operators.cleaning import preprocess_reviews
from nearkin.operators.documents import filter_businesses_by_state
from nearkin.operators.joins import lookup_join
from nearkin.plans.site import Site
from nearkin.sources.sinks import write_table
from nearkin.sources.workspace import materialize, output_path


def validate_reviews(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count the review rows failing each of eight checks, and write every invalid review with its failed checks."""
    site = Site(spark, data_dir)
    reviews = site.reviews.groupBy(
        "review_id",
        "business_id",
        "user_id",
        "stars",
        "date",
        col("text").isNotNull().alias("has_text"),
    ).agg(count("*").alias("n_rows"))
    reviews = lookup_join(
        reviews,
        _flag_distinct_keys(site.businesses, "business_id", "is_listed"),
        ["business_id"],
        "left",
    )
    reviews = lookup_join(
        reviews,
        _flag_distinct_keys(site.table("reviewers"), "user_id", "is_member"),
        ["user_id"],
        "left",
    )
    terms = preprocess_reviews(
        site.review_texts.select("review_id", "text"), site.lexicon
    )
    reviews = reviews.join(
        _flag_distinct_keys(terms, "review_id", "has_terms"), "review_id", "left"
    )

    checks = {
        "repeated": col("n_rows") > 1,
        "null_business": col("business_id").isNull(),
        "unknown_business": col("business_id").isNotNull() & col("is_listed").isNull(),
        "unknown_user": col("is_member").isNull(),
        "null_text": ~col("has_text"),
        "no_terms": col("has_text") & col("has_terms").isNull(),
        "bad_stars": parse_review_stars().isNull(),
        "bad_date": parse_date().isNull(),
    }
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    invalid_reviews = reviews.select(
        "review_id", "n_rows", failed_checks.alias("problems")
    ).filter(size("problems") > 0)
    report = write_table(invalid_reviews, output_path(spark, output, "review-problems"))

    def count_failures(name: str) -> Column:
        failed = array_contains("problems", name)
        n_rows = coalesce(F.sum(when(failed, col("n_rows"))), lit(0))
        return struct(
            lit(name).alias("problem"),
            n_rows.alias("n_rows"),
            count_if(failed).alias("n_reviews"),
        )

    return report.agg(array(*map(count_failures, checks)).alias("tallies")).select(
        inline("tallies")
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status and the document count of its state."""
    site = Site(spark, data_dir)
    reviewed = _flag_distinct_keys(site.reviews, "business_id", "is_reviewed")
    listings = filter_businesses_by_state(site.businesses).join(
        reviewed, "business_id", "left"
    )
    listings = materialize(listings.fillna({"is_reviewed": False}))
    corpus_sizes = listings.groupBy("state").agg(
        count_if("is_reviewed").alias("n_docs")
    )

    requests = lookup_join(site.requests, corpus_sizes, ["state"], "left").fillna(
        {"n_docs": 0}
    )
    requests = lookup_join(
        requests,
        _flag_distinct_keys(site.businesses, "business_id", "is_listed"),
        ["business_id"],
        "left",
    )
    requests = lookup_join(requests, listings, ["state", "business_id"], "left")
    status = (
        when(
            col("user_id").isNull()
            | col("state").isNull()
            | col("business_id").isNull(),
            "missing_argument",
        )
        .when(col("n_docs") == 0, "empty_corpus")
        .when(col("is_listed").isNull(), "unknown_business")
        .when(col("is_reviewed").isNull(), "other_state")
        .when(~col("is_reviewed"), "no_reviews")
        .otherwise("ok")
    )
    return requests.select("request_id", status.alias("status"), "n_docs")


def reconcile_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return businesses and users whose declared review count is unparseable or differs from the actual count."""
    site = Site(spark, data_dir)
    reviews = site.reviews.select("review_id", "business_id", "user_id").distinct()

    def compare_counts(kind: str, entities: DataFrame, key: str) -> DataFrame:
        declared = entities.groupBy(key).agg(F.max(parse_count()).alias("declared"))
        actual = reviews.groupBy(key).agg(count("*").alias("actual"))
        joined = declared.join(actual, key, "left").fillna({"actual": 0})
        return joined.select(
            lit(kind).alias("kind"), col(key).alias("subject_id"), "declared", "actual"
        )

    business_counts = compare_counts("business", site.businesses, "business_id")
    user_counts = compare_counts("reviewer", site.table("reviewers"), "user_id")
    return business_counts.union(user_counts).filter(
        ~col("declared").eqNullSafe(col("actual"))
    )


def _flag_distinct_keys(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Return the distinct keys with `flag_col` set to true, for existence checks via a left join."""
    return df.select(key).distinct().withColumn(flag_col, lit(True))
