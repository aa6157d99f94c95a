"""Sessionization of user requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lag,
    min_by,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

SLOT_KEYS = ["user_id", "slot"]
SESSION_KEYS = ["user_id", "first_slot"]


def with_time_slot(requests: DataFrame, gap_seconds: int) -> DataFrame:
    """Add `micros`, the request time in epoch microseconds, and `slot`, its time bucket of width `gap_seconds`."""
    micros = unix_micros("requested_at")
    return requests.withColumns(
        {"micros": micros, "slot": floor(unix_seconds("requested_at") / gap_seconds)}
    )


def session_slots(slotted_requests: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign each non-empty slot to a session, returning (user_id, slot, first_slot, first_request_id, n_requests).

    Inactivity longer than `gap_seconds` starts a new session, identified by its `first_slot`. Requests in one slot
    cannot be that far apart, so they are aggregated before the shuffle, and even the most active user's window holds
    at most one row per slot.
    """
    slots = slotted_requests.groupBy(*SLOT_KEYS).agg(
        F.min(struct("micros", "request_id")).alias("first"),
        F.max("micros").alias("last"),
        count("*").alias("n_requests"),
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = (
        col("first.micros") - lag("last").over(user_window) <= gap_seconds * 1_000_000
    )
    session_start = when(is_same_session, None).otherwise(col("slot"))
    return slots.withColumn("opening", session_start).select(
        *SLOT_KEYS,
        F.max("opening").over(user_window).alias("first_slot"),
        col("first.request_id").alias("first_request_id"),
        "n_requests",
    )


def find_affected_sessions(slots: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the `session_slots` rows of sessions containing any of `requests`, with session-level aggregates."""
    session_window = Window.partitionBy(*SESSION_KEYS)
    enriched_slots = slots.join(
        requests.groupBy(*SLOT_KEYS).count(), SLOT_KEYS, "left"
    ).select(
        *SLOT_KEYS,
        "first_slot",
        F.max("slot").over(session_window).alias("last_slot"),
        min_by("first_request_id", "slot")
        .over(session_window)
        .alias("first_request_id"),
        F.sum("n_requests").over(session_window).alias("n_requests"),
        count("count").over(session_window).alias("n_touched"),
    )
    return enriched_slots.filter("n_touched > 0").drop("n_touched")


def drop_superseded_sessions(versions: DataFrame) -> DataFrame:
    """Drop session versions contained in another version for the same user. Sessions only grow, so these are stale."""
    user_window = Window.partitionBy("user_id").orderBy(
        "first_slot", desc("n_requests")
    )
    max_previous_end = F.max("last_slot").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        versions.withColumn("covered", max_previous_end)
        .filter("covered IS NULL OR covered < first_slot")
        .drop("covered")
    )
