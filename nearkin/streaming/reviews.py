"""Streaming jobs for raw review lines: (line_id, received_at, line).

Lines are tokenized map-side, before any join on business. Rows keep their `line_id` through those joins, so that
a salted join can distribute the lines of a heavily reviewed business across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    struct,
    try_divide,
)

from nearkin.functions.fields import parse_date, to_utc_date
from nearkin.functions.vectors import denoise_score, dot
from nearkin.models.corpus import Corpus
from nearkin.models.latent import LatentModel
from nearkin.operators.cleaning import (
    is_first_row_of_text,
    preprocess_reviews,
    trace_cleaning,
)
from nearkin.operators.joins import Lookup
from nearkin.operators.merging import get_rejected_lines
from nearkin.operators.ranking import top_by
from nearkin.operators.scoring import l2_normalize
from nearkin.operators.weighting import (
    TERM_KEYS,
    inverse_document_frequency,
    restrict_to_vocabulary,
)
from nearkin.plans.site import Site, as_businesses, as_documents
from nearkin.settings import COMPONENTS, DEFAULT_STATE, DEFAULT_TOP_N, NOISE_TOLERANCE
from nearkin.sources.json_lines import decode_lines
from nearkin.sources.tables import REVIEW_FIELDS
from nearkin.sources.workspace import materialize, output_folder
from nearkin.streaming.job import DEFAULT_BATCHES, StreamJob, StreamTables, replay

LINE_COLUMNS = ["line_id", "doc_id", "text"]
LATE_AFTER_DAYS = 7
WINDOW_DAYS = 7
OFF_TOPIC_THRESHOLD = 0.05


def maintain_latest_reviews(lines: DataFrame, output_dir: str) -> StreamJob:
    """Upsert the last received version of each review into `reviews` and write rejected lines to `quarantine`."""
    version_columns = ["received_at", "line_id", *REVIEW_FIELDS[1:]]

    def merge_versions(versions: DataFrame) -> DataFrame:
        latest = F.max(struct(*version_columns)).alias("last")
        merged = versions.groupBy("review_id").agg(
            latest, F.sum("n_lines").alias("n_lines")
        )
        return merged.select("review_id", "last.*", "n_lines")

    def process_batch(batch_df: DataFrame, _: StreamTables) -> dict[str, DataFrame]:
        decoded = materialize(batch_df)
        versions = decoded.dropna(subset="review_id").withColumn("n_lines", lit(1))
        return {
            "reviews": merge_versions(versions),
            "quarantine": get_rejected_lines(decoded, "review_id"),
        }

    return StreamJob(
        decode_lines(lines, REVIEW_FIELDS),
        output_dir,
        process_batch,
        {"reviews": merge_versions},
    )


def stream_review_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the review lines as a stream and return the latest version of each review."""
    output_dir = output_folder(spark, output, "current-reviews")
    reviews = (
        maintain_latest_reviews(
            _replay_review_lines(Site(spark, data_dir), output_dir, batches), output_dir
        )
        .catch_up()
        .read("reviews")
    )
    return reviews.select(
        "review_id", "line_id", "business_id", "user_id", "stars", "text", "n_lines"
    )


def count_documents(lines: DataFrame, corpus: Corpus, output_dir: str) -> StreamJob:
    """Maintain document frequencies in `counts`: (corpus, term, df). A null term marks a corpus's document total.

    Only the word lists and business-to-state mapping of `corpus` are used; its own texts are not counted.
    """
    traced = trace_cleaning(
        _decode_valid_reviews(lines).select(*LINE_COLUMNS), corpus.lexicon
    )
    terms_with_sentinel = concat(
        array_compact(array("term")),
        array_repeat(lit(None), is_first_row_of_text().cast("int")),
    )
    doc_terms = corpus.per_corpus(
        traced.select("line_id", "doc_id", explode(terms_with_sentinel).alias("term"))
    ).drop("line_id")
    return _maintain_counts(
        doc_terms.dropDuplicates().groupBy(*TERM_KEYS).agg(count("*").alias("df")),
        TERM_KEYS,
        output_dir,
    )


def stream_document_frequencies(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Compute document frequencies and IDF per state, using only the streamed reviews."""
    site = Site(spark, data_dir)
    output_dir = output_folder(spark, output, "running-frequencies")
    counts = (
        count_documents(
            _replay_review_lines(site, output_dir, batches), site.corpus(), output_dir
        )
        .catch_up()
        .read("counts")
    )
    corpus_sizes = counts.filter("term IS NULL").select(
        "corpus", col("df").alias("n_docs")
    )
    return as_businesses(
        inverse_document_frequency(counts.filter("term IS NOT NULL"), corpus_sizes)
    )


def monitor_coverage(lines: DataFrame, corpus: Corpus, output_dir: str) -> StreamJob:
    """Maintain `counts` of lines, late lines, terms and in-vocabulary terms per corpus and day."""
    received_day = to_utc_date("received_at")
    is_late = datediff(received_day, parse_date()) > LATE_AFTER_DAYS
    texts = _decode_valid_reviews(lines).select(
        *LINE_COLUMNS, received_day.alias("received_day"), is_late.alias("is_late")
    )
    traced = restrict_to_vocabulary(
        corpus.per_corpus(trace_cleaning(texts, corpus.lexicon)),
        corpus.vocabulary,
        "left",
    )
    group_keys = ["corpus", "received_day"]
    counts = traced.groupBy(*group_keys).agg(
        count_if(is_first_row_of_text()).alias("n_lines"),
        count_if(is_first_row_of_text() & col("is_late")).alias("n_late"),
        count("term").alias("n_terms"),
        count("term_id").alias("n_known"),
    )
    return _maintain_counts(counts, group_keys, output_dir)


def stream_vocabulary_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Compute vocabulary coverage and late-arrival counts for streamed reviews, per state and day."""
    site = Site(spark, data_dir)
    output_dir = output_folder(spark, output, "coverage")
    counts = (
        monitor_coverage(
            _replay_review_lines(site, output_dir, batches), site.corpus(), output_dir
        )
        .catch_up()
        .read("counts")
    )
    return as_businesses(counts).withColumn(
        "coverage", try_divide("n_known", "n_terms")
    )


def count_daily_terms(lines: DataFrame, corpus: Corpus, output_dir: str) -> StreamJob:
    """Maintain vocabulary term `counts`: (corpus, day, term, tf). Daily counts need 1/7 the state of sliding weeks."""
    texts = _decode_valid_reviews(lines).select(
        *LINE_COLUMNS, to_utc_date("received_at").alias("day")
    )
    terms = restrict_to_vocabulary(
        corpus.per_corpus(preprocess_reviews(texts, corpus.lexicon)), corpus.vocabulary
    )
    group_keys = [*TERM_KEYS, "day"]
    return _maintain_counts(
        terms.groupBy(*group_keys).agg(count("*").alias("tf")), group_keys, output_dir
    )


def top_terms_per_window(
    daily_counts: DataFrame,
    vocabulary: DataFrame,
    n: int,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the top `n` terms by TF-IDF for each window of `window_days` days, sliding by one day."""
    windows = daily_counts.withColumn(
        "window_start",
        explode(array(*(date_sub("day", offset) for offset in range(window_days)))),
    )
    counts = windows.groupBy(*TERM_KEYS, "window_start").agg(F.sum("tf").alias("tf"))
    positive_idf_terms = restrict_to_vocabulary(counts, vocabulary.filter("idf > 0"))
    weighted = positive_idf_terms.withColumn("weight", col("tf") * col("idf"))
    return top_by(weighted, ["corpus", "window_start"], "weight", "term", n, decimals=6)


def stream_weekly_top_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each state's top terms by TF-IDF over a seven-day sliding window of streamed reviews."""
    site = Site(spark, data_dir)
    corpus = site.corpus()
    output_dir = output_folder(spark, output, "daily-terms")
    daily_counts = (
        count_daily_terms(
            _replay_review_lines(site, output_dir, batches), corpus, output_dir
        )
        .catch_up()
        .read("counts")
    )
    top_terms = as_businesses(top_terms_per_window(daily_counts, corpus.vocabulary, n))
    return top_terms.select("state", "window_start", "rank", "term", "tf", "weight")


def score_review_fit(
    lines: DataFrame,
    model: LatentModel,
    output_dir: str,
    threshold: float = OFF_TOPIC_THRESHOLD,
) -> StreamJob:
    """Maintain `scores`: each line's cosine similarity to its business's stored vector, with an off-topic flag."""
    business_vectors = Lookup(
        model.unit_vectors.select("doc_id", col("vec").alias("business_vec")),
        ["doc_id"],
    )
    business_ids = Lookup(model.unit_vectors.select("doc_id"), ["doc_id"])

    def process_batch(batch_df: DataFrame, _: StreamTables) -> dict[str, DataFrame]:
        reviews = materialize(batch_df)
        embeddings = l2_normalize(
            model.embed(reviews.select(col("line_id").alias("doc_id"), "text")),
            NOISE_TOLERANCE,
        )
        review_vectors = reviews.drop("text").join(
            embeddings.select(col("doc_id").alias("line_id"), "vec"), "line_id", "left"
        )
        scored = business_vectors.join(review_vectors).select(
            "line_id", "doc_id", dot("vec", "business_vec").alias("score")
        )
        scored = as_businesses(scored).withColumn("score", denoise_score(col("score")))
        return {
            "scores": scored.withColumn(
                "off_topic", coalesce(col("score") < threshold, lit(False))
            )
        }

    return StreamJob(
        business_ids.join(
            _decode_valid_reviews(lines).select(*LINE_COLUMNS), "left_semi"
        ),
        output_dir,
        process_batch,
    )


def stream_review_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
) -> DataFrame:
    """Score each streamed review against its business's stored vector to flag those posted to the wrong business."""
    site = Site(spark, data_dir)
    output_dir = output_folder(spark, output, "review-fit")
    model = site.stored_model(f"{output_dir}/model", state, k)
    return (
        score_review_fit(
            _replay_review_lines(site, output_dir, batches), model, output_dir
        )
        .catch_up()
        .read("scores")
    )


def _replay_review_lines(site: Site, output_dir: str, batches: int) -> DataFrame:
    return replay(site.table("review_lines"), "line_id", output_dir, batches)


def _decode_valid_reviews(lines: DataFrame) -> DataFrame:
    return as_documents(decode_lines(lines, REVIEW_FIELDS).filter("is_good"))


def _maintain_counts(
    running_counts: DataFrame, group_keys: Sequence[str], output_dir: str
) -> StreamJob:
    """Store a streaming aggregation's updates. Counts never decrease, so the maximum per key is the latest value."""
    aggregations = [
        F.max(name).alias(name)
        for name in running_counts.columns
        if name not in group_keys
    ]
    merge_fns = {"counts": lambda df: df.groupBy(*group_keys).agg(*aggregations)}
    return StreamJob(
        running_counts, output_dir, lambda batch_df, _: {"counts": batch_df}, merge_fns
    )
