"""Ingestion jobs that parse batches of raw lines and merge them into the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from nearkin.operators.cleaning import preprocess_reviews
from nearkin.operators.joins import lookup_join
from nearkin.operators.merging import (
    detect_business_changes,
    count_changes,
    deduplicate_reviews,
    get_rejected_lines,
    detect_review_changes,
)
from nearkin.operators.weighting import term_frequencies
from nearkin.plans.site import Site
from nearkin.sources.increments import TOMBSTONE_COLUMN, IncrementalStore
from nearkin.sources.json_lines import (
    GOOD,
    OUTCOMES,
    decode_lines,
    classify_lines,
    read_lines,
)
from nearkin.sources.tables import (
    BUSINESS_FIELDS,
    REVIEW_FIELDS,
    read_table,
    repartition_small_scan,
)
from nearkin.sources.versions import VersionStore
from nearkin.sources.word_lists import read_stem_dictionary, read_stopwords
from nearkin.sources.workspace import materialize, output_folder

# Primary key columns of the incrementally stored tables.
PRIMARY_KEYS = {
    "reviews": ["review_id"],
    "businesses": ["business_id"],
    "counts": ["business_id", "term"],
}


def ingest_lines(
    lines: DataFrame, fields: Sequence[str], output: str, strict: bool = False
) -> DataFrame:
    """Publish valid lines to `records` and invalid lines to `quarantine`; return every line's outcome."""
    parsed = decode_lines(lines.select("line_id", "line"), fields, strict=strict)
    parsed = materialize(parsed.withColumn("line", when(~col("is_good"), col("line"))))
    tables = {
        "records": parsed.filter("is_good").select("line_id", *fields),
        "quarantine": get_rejected_lines(parsed),
    }
    version = VersionStore(lines.sparkSession, output).publish(tables)
    valid_rows = version.table("records").select(
        "line_id", lit(True).alias("is_good"), *fields
    )
    invalid_rows = version.table("quarantine").select(
        "line_id", lit(False).alias("is_good")
    )
    return valid_rows.unionByName(invalid_rows, allowMissingColumns=True)


def ingest_reviews(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse raw review lines into nine string fields. Invalid lines are quarantined, or fail the job if `strict`."""
    lines = repartition_small_scan(read_table(spark, data_dir, "review_lines"))
    return ingest_lines(
        lines, REVIEW_FIELDS, output_folder(spark, output, "ingested-reviews"), strict
    )


def ingest_businesses(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse raw business lines into five string fields. Invalid lines are quarantined, or fail the job if `strict`."""
    lines = repartition_small_scan(read_table(spark, data_dir, "business_lines"))
    return ingest_lines(
        lines,
        BUSINESS_FIELDS,
        output_folder(spark, output, "ingested-businesses"),
        strict,
    )


def report_bad_lines(
    spark: SparkSession,
    inputs: Mapping[str, tuple[str, Sequence[str]]],
    quarantine_path: str,
) -> DataFrame:
    """Return (source, outcome, n_lines) counts for JSON Lines `inputs`, which maps each source to (path, fields).

    Every outcome is listed for every source. Invalid lines are published to the `lines` table at `quarantine_path`,
    as a new version that supersedes the previous one.
    """
    classified_dfs = [
        classify_lines(read_lines(spark, path), fields).withColumn(
            "source", lit(source)
        )
        for source, (path, fields) in inputs.items()
    ]
    is_invalid = col("outcome") != GOOD
    lines = materialize(
        reduce(DataFrame.union, classified_dfs).withColumn(
            "line", when(is_invalid, col("line"))
        )
    )
    VersionStore(spark, quarantine_path).publish({"lines": lines.filter(is_invalid)})
    source_outcomes = spark.createDataFrame(
        list(product(inputs, OUTCOMES)), "source string, outcome string"
    )
    counts = lines.groupBy(*source_outcomes.columns).agg(count("*").alias("n_lines"))
    return source_outcomes.join(counts, source_outcomes.columns, "left").fillna(
        {"n_lines": 0}
    )


def list_words(spark: SparkSession, stopword_path: str, stem_path: str) -> DataFrame:
    """Return (kind, word, stem, n_lines): the entries parsed from a stopword file and a stem dictionary."""
    stems = read_stem_dictionary(spark, stem_path).select(
        lit("stem").alias("kind"), "word", "stem", "n_lines"
    )
    stopwords = read_stopwords(spark, stopword_path).withColumn("kind", lit("stop"))
    return stems.unionByName(stopwords, allowMissingColumns=True)


def open_incremental_store(
    spark: SparkSession, path: str, *table_names: str
) -> IncrementalStore:
    """Open the store at `path` for the given tables. Each version holds only the changes from its batch."""
    return IncrementalStore(
        VersionStore(spark, path), {name: PRIMARY_KEYS[name] for name in table_names}
    )


def filter_changed_rows(changes: DataFrame) -> DataFrame:
    """Return the incoming rows that are new or differ from the stored rows."""
    return changes.filter(col("change") != "kept").drop("change")


def upsert_reviews(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    review_lines: str = "review_lines",
) -> DataFrame:
    """Upsert incoming reviews into the review table at `output`, which is initialized from the site's reviews."""
    site = Site(spark, data_dir, review_lines)
    return _upsert(
        open_incremental_store(
            spark, output_folder(spark, output, "reviews"), "reviews"
        ),
        deduplicate_reviews(site.reviews),
        lambda existing: detect_review_changes(existing, site.delivered_reviews),
        get_rejected_lines(site.review_delivery, "review_id"),
        undelivered="kept",
    )


def upsert_businesses(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert incoming listings into the business table at `output`, flagging those that moved to another state."""
    site = Site(spark, data_dir)
    return _upsert(
        open_incremental_store(
            spark, output_folder(spark, output, "businesses"), "businesses"
        ),
        site.businesses.distinct(),
        lambda existing: detect_business_changes(existing, site.delivered_businesses),
        get_rejected_lines(site.business_delivery, "business_id"),
        undelivered="absent",
    )


def _upsert(
    tables: IncrementalStore,
    initial_rows: DataFrame,
    detect_changes: Callable[[DataFrame], DataFrame],
    rejected: DataFrame,
    undelivered: str,
) -> DataFrame:
    """Publish a batch's changes to the store's single table, then read it back with each row's `change` type."""
    [(name, [key])] = tables.keys.items()
    current_version = tables.store.latest() or tables.publish({name: initial_rows})
    changes = materialize(detect_changes(tables.read(current_version, name)))
    new_version = tables.publish(
        {
            name: filter_changed_rows(changes),
            "changes": changes.select(key, "change"),
            "quarantine": rejected,
        }
    )
    merged_rows = lookup_join(
        tables.read(new_version, name), new_version.table("changes"), [key], "left"
    )
    return merged_rows.fillna({"change": undelivered})


def incremental_term_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    review_lines: str = "review_lines",
) -> DataFrame:
    """Update stored term counts by preprocessing only new and updated reviews; return the counts that changed.

    Only the changed reviews and counts are written. They are published in the same version, which makes the job
    idempotent: reapplying a batch detects no changes.
    """
    site = Site(spark, data_dir, review_lines)
    tables = open_incremental_store(
        spark, output_folder(spark, output, "running-term-counts"), "reviews", "counts"
    )
    keys = PRIMARY_KEYS["counts"]

    def extract_terms(reviews: DataFrame) -> DataFrame:
        return preprocess_reviews(
            reviews.select("business_id", "text").dropna(), site.lexicon
        )

    current_version = tables.store.latest()
    if current_version is None:
        reviews = materialize(deduplicate_reviews(site.reviews))
        current_version = tables.publish(
            {"reviews": reviews, "counts": term_frequencies(extract_terms(reviews))}
        )
    reviews, counts = tables.read(current_version, "reviews"), tables.read(
        current_version, "counts"
    )

    changed_reviews = materialize(
        filter_changed_rows(detect_review_changes(reviews, site.delivered_reviews))
    )
    replaced_reviews = lookup_join(
        reviews, changed_reviews.select("review_id"), ["review_id"], "left_semi"
    )
    deltas = materialize(
        count_changes(extract_terms(replaced_reviews), extract_terms(changed_reviews))
    )

    old_tf = coalesce("tf", lit(0))
    changes = deltas.join(
        lookup_join(counts, deltas.select(*keys), keys, "left_semi"), keys, "left"
    )
    changes = materialize(
        changes.select(
            *keys, old_tf.alias("old_tf"), (old_tf + col("shift")).alias("new_tf")
        )
    )
    updated_counts = changes.select(
        *keys, col("new_tf").alias("tf"), (col("new_tf") == 0).alias(TOMBSTONE_COLUMN)
    )
    return tables.publish(
        {"reviews": changed_reviews, "counts": updated_counts, "changes": changes}
    ).table("changes")
