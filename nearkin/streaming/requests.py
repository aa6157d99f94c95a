"""Streaming jobs for recommendation requests: (request_id, requested_at, user_id, state, business_id)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from nearkin.models.latent import LatentModel
from nearkin.models.taste import blend, review_history
from nearkin.operators.joins import lookup_join
from nearkin.operators.neighbours import nearest
from nearkin.operators.scoring import top_similar
from nearkin.operators.sessions import (
    SLOT_KEYS,
    drop_superseded_sessions,
    session_slots,
    find_affected_sessions,
    with_time_slot,
)
from nearkin.operators.weighting import DOCUMENT_KEYS
from nearkin.plans.site import Site, as_businesses, as_documents
from nearkin.settings import COMPONENTS, DEFAULT_STATE, DEFAULT_TOP_N
from nearkin.sources.workspace import materialize, output_folder
from nearkin.streaming.job import DEFAULT_BATCHES, StreamJob, StreamTables, replay

SESSION_GAP_SECONDS = 30 * 60
QUESTIONS_PER_BUNDLE = 1_000


def recommend_unreviewed(
    requests: DataFrame, model: LatentModel, history: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return (request_id, rank, doc_id, score) for each request's top matches that its user has not reviewed.

    A user's queries are grouped into buckets that each share one copy of the review history. This avoids a cross
    product of queries and reviews, and limits skew by spreading very active users over several buckets.
    """
    # Use a sentinel key for guests, since null join keys never match.
    user_key = coalesce(concat(lit("user:"), "user_id"), lit("guest"))
    requests = requests.withColumn("asker", user_key)
    queries = materialize(requests.select("asker", *DOCUMENT_KEYS).distinct())
    bucket_counts = queries.groupBy("asker").agg(
        ceil(count("*") / QUESTIONS_PER_BUNDLE).alias("n_bundles")
    )

    def assign_buckets(df: DataFrame, bucket: Column) -> DataFrame:
        bucketed = lookup_join(df, bucket_counts, ["asker"]).withColumn(
            "bundle", bucket
        )
        return bucketed.withColumn("seed_id", concat_ws("/", "bundle", "asker"))

    seeds = assign_buckets(
        lookup_join(queries, model.unit_vectors, DOCUMENT_KEYS),
        pmod(xxhash64("doc_id"), "n_bundles"),
    )
    reviewed = assign_buckets(
        history.withColumn("asker", user_key),
        explode(sequence(lit(0), col("n_bundles") - 1)),
    )
    query_keys = ["asker", "asked_id"]
    candidates = nearest(
        seeds.withColumnRenamed("doc_id", "asked_id"),
        model.index,
        n + 1,
        excluded=reviewed,
        variants=query_keys,
    )
    top_matches = materialize(
        top_similar(candidates.filter("doc_id != asked_id"), n, ["corpus", *query_keys])
    )
    recommendations = lookup_join(
        requests.withColumnRenamed("doc_id", "asked_id"),
        top_matches,
        ["corpus", *query_keys],
    )
    return recommendations.select("request_id", "rank", "doc_id", "score")


def serve_requests(
    requests: DataFrame,
    model: LatentModel,
    reviews: DataFrame,
    output_dir: str,
    n: int = DEFAULT_TOP_N,
) -> StreamJob:
    """Maintain the `answers` table, deduplicating requests by `request_id` however late a retry arrives."""
    history = review_history(as_documents(reviews), model.unit_vectors)

    def process_batch(batch_df: DataFrame, _: StreamTables) -> dict[str, DataFrame]:
        return {
            "answers": as_businesses(
                recommend_unreviewed(materialize(batch_df), model, history, n)
            )
        }

    return StreamJob(
        as_documents(requests).dropDuplicates(["request_id"]), output_dir, process_batch
    )


def stream_answer_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Serve a state's streaming requests from a stored model, excluding businesses the user has already reviewed."""
    site = Site(spark, data_dir)
    output_dir = output_folder(spark, output, "streamed-answers")
    model = site.stored_model(f"{output_dir}/model", state, k)
    job = serve_requests(
        _replay_requests(site, state, output_dir, batches),
        model,
        site.reviews,
        output_dir,
        n,
    )
    return job.catch_up().read("answers")


def suggest_per_session(
    requests: DataFrame,
    model: LatentModel,
    output_dir: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamJob:
    """Maintain the `sessions` table, recommending per session the other business most similar to those requested.

    Each batch re-sessionizes its users' recent requests, so a late request can extend a session or merge two.
    Only the sessions affected by the batch are scored.
    """
    vectors, index = model.unit_vectors, model.index

    def process_batch(
        batch_df: DataFrame, tables: StreamTables
    ) -> dict[str, DataFrame]:
        new_requests = materialize(batch_df)
        recent_requests = materialize(
            _with_request_history(new_requests, tables).distinct()
        )
        affected_slots = materialize(
            find_affected_sessions(
                session_slots(recent_requests, gap_seconds), new_requests
            )
        )
        session_docs = (
            recent_requests.select(*SLOT_KEYS, *DOCUMENT_KEYS)
            .distinct()
            .join(affected_slots, SLOT_KEYS)
        )
        session_docs = materialize(
            session_docs.select(
                col("first_request_id").alias("seed_id"), *DOCUMENT_KEYS
            ).distinct()
        )
        top_matches = nearest(
            blend(session_docs, vectors), index, 1, excluded=session_docs
        )
        top_matches = top_matches.select("seed_id", "doc_id", "score").toDF(
            "first_request_id", "business_id", "score"
        )
        sessions = (
            affected_slots.filter("slot = first_slot")
            .drop("slot")
            .join(top_matches, "first_request_id", "left")
        )
        return {"requests": new_requests, "sessions": sessions}

    stream = with_time_slot(
        as_documents(requests).dropna(subset="user_id"), gap_seconds
    )
    return StreamJob(
        stream, output_dir, process_batch, {"sessions": drop_superseded_sessions}
    )


def _with_request_history(batch_df: DataFrame, tables: StreamTables) -> DataFrame:
    """Union a batch with its users' stored requests, back to the start of the earliest session it could extend."""
    min_slot = batch_df.agg(F.min("slot")).first()[0]
    if min_slot is None or not tables.store.numbers():
        return batch_df
    candidate_sessions = tables.read_unfolded("sessions").filter(
        col("last_slot") >= min_slot - 1
    )
    history = tables.read("requests").filter(
        col("slot") >= lit(candidate_sessions.agg(F.min("first_slot")).first()[0])
    )
    return batch_df.unionByName(
        lookup_join(
            history, batch_df.select("user_id").distinct(), ["user_id"], "left_semi"
        )
    )


def stream_session_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
) -> DataFrame:
    """Sessionize a state's streaming requests by user and recommend one additional business per session."""
    site = Site(spark, data_dir)
    output_dir = output_folder(spark, output, "sessions")
    model = site.stored_model(f"{output_dir}/model", state, k)
    sessions = (
        suggest_per_session(
            _replay_requests(site, state, output_dir, batches), model, output_dir
        )
        .catch_up()
        .read("sessions")
    )
    return sessions.select(
        "first_request_id", "user_id", "n_requests", "business_id", "score"
    )


def _replay_requests(
    site: Site, state: str, output_dir: str, batches: int
) -> DataFrame:
    return replay(site.table("rec_requests"), "request_id", output_dir, batches).filter(
        col("state") == state
    )
