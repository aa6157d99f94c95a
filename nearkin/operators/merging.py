"""Upsert a batch of decoded lines into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    exists,
    lit,
    struct,
    when,
    xxhash64,
)

from nearkin.operators.joins import lookup_join
from nearkin.operators.ranking import top_per_group
from nearkin.sources.tables import BUSINESS_FIELDS, REVIEW_FIELDS
from nearkin.sources.workspace import materialize


def get_rejected_lines(decoded: DataFrame, key: str | None = None) -> DataFrame:
    """Return (line_id, line, reason) for malformed lines and, if `key` is given, valid lines with a null key."""
    reason = when(~col("is_good"), "bad_line")
    if key is not None:
        reason = reason.when(col(key).isNull(), f"no_{key}")
    return decoded.select("line_id", "line", reason.alias("reason")).filter(
        col("reason").isNotNull()
    )


def get_latest_lines(decoded: DataFrame, key: str) -> DataFrame:
    """Return the most recently received valid line for each key, breaking ties by highest line_id."""
    return top_per_group(
        decoded.dropna(subset=key), [key], [desc("received_at"), desc("line_id")], 1
    ).drop("rank")


def deduplicate_reviews(reviews: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate on review_id and any `extra_keys`. Rows that share a review_id are assumed to be duplicates."""
    return reviews.dropDuplicates(["review_id", *extra_keys])


def detect_review_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label each review from `get_latest_lines` with its `change` type: inserted, updated or kept."""
    return _classify_changes(
        existing, incoming, REVIEW_FIELDS, {"updated": REVIEW_FIELDS}
    )


def detect_business_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label each business from `get_latest_lines` with its `change` type: inserted, moved, updated or kept."""
    return _classify_changes(
        existing,
        incoming,
        BUSINESS_FIELDS,
        {"moved": ["state"], "updated": BUSINESS_FIELDS},
    )


def merge_reviews(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the output of `detect_review_changes` into deduplicated reviews. Rows not in the batch are `kept`."""
    return _upsert(
        existing,
        materialize(detect_review_changes(existing, incoming)),
        "review_id",
        undelivered="kept",
    )


def merge_businesses(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the output of `detect_business_changes` into deduplicated businesses. Rows not in the batch are `absent`."""
    return _upsert(
        existing,
        materialize(detect_business_changes(existing, incoming)),
        "business_id",
        undelivered="absent",
    )


def _upsert(
    existing: DataFrame, changes: DataFrame, key: str, undelivered: str
) -> DataFrame:
    """Upsert `changes`, replacing all existing rows with the same key. Avoids a shuffle if the keys can be broadcast."""
    unmatched = lookup_join(existing, changes.select(key), [key], "left_anti")
    return (
        unmatched.withColumn("change", lit(undelivered))
        .select(*changes.columns)
        .union(changes)
    )


def _classify_changes(
    existing: DataFrame,
    incoming: DataFrame,
    fields: Sequence[str],
    fields_by_label: dict[str, Sequence[str]],
) -> DataFrame:
    """Set `change` to the first label whose fields differ from a matching existing row. The join key is `fields[0]`."""
    key = fields[0]
    # All existing rows for a key equal the incoming row if and only if their min and max do.
    tracked_structs = {
        label: struct(*names) for label, names in fields_by_label.items()
    }
    min_max_aggs = [
        array(F.min(values), F.max(values)).alias(label)
        for label, values in tracked_structs.items()
    ]
    matched = lookup_join(existing, incoming.select(key), [key], "left_semi")
    existing_stats = matched.groupBy(key).agg(
        count("*").alias("n_stored"), *min_max_aggs
    )

    def has_changed(label: str) -> Column:
        return exists(label, lambda old: ~old.eqNullSafe(tracked_structs[label]))

    change = when(col("n_stored").isNull(), "inserted")
    for label in fields_by_label:
        change = change.when(has_changed(label), label)
    return incoming.join(existing_stats, key, "left").select(
        *fields, change.otherwise("kept").alias("change")
    )


def fingerprint(lines: DataFrame) -> str:
    """Return a short, order-independent fingerprint of a batch of raw lines."""
    checksum = F.sum(xxhash64("line_id", "received_at", "line").cast("decimal(20, 0)"))
    return "{}:{}".format(*lines.agg(count("*"), checksum).first())


def count_changes(removed_terms: DataFrame, added_terms: DataFrame) -> DataFrame:
    """Return the net count delta (`shift`) of each distinct row after removals and additions, omitting zeros."""
    deltas = removed_terms.withColumn("shift", lit(-1)).unionByName(
        added_terms.withColumn("shift", lit(1))
    )
    return (
        deltas.groupBy(*added_terms.columns)
        .agg(F.sum("shift").alias("shift"))
        .filter(col("shift") != 0)
    )
