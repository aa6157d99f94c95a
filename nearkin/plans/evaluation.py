"""Jobs that evaluate recommendation quality and exposure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    try_divide,
)

from nearkin.models.latent import LatentModel
from nearkin.models.taste import recommend_by_taste, review_history
from nearkin.operators.joins import lookup_join
from nearkin.operators.neighbours import nearest
from nearkin.operators.scoring import lookup_vector, unit_vectors
from nearkin.plans.site import Site, as_businesses, as_documents
from nearkin.settings import COMPONENTS, DEFAULT_STATE, DEFAULT_TOP_N
from nearkin.sources.workspace import materialize

SWEPT_RANKS = (10, 25, 50, 100, 200)
CUTOFFS = (1, 5, 10)


def rank_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    ranks: Sequence[int] = SWEPT_RANKS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Measure the requested seeds' top-n overlap with the TF-IDF cosine baseline at each model rank.

    Truncating a model to its leading components gives the lower-rank model, so the sweep needs only one fit.
    """
    site = Site(spark, data_dir)
    corpus = site.corpus(state)
    model = LatentModel.fit(corpus, max(ranks))
    seeds = lookup_vector(corpus.unit_features, site.requested_seeds(state))
    baseline = materialize(
        nearest(seeds, corpus.unit_features, n, exclude_self=True).select(
            "seed_id", "doc_id"
        )
    )

    model_rank = explode(lit(list(ranks)))
    truncated = unit_vectors(
        model.vectors.withColumn("k", model_rank).withColumn(
            "vec", F.slice("vec", 1, col("k"))
        )
    )
    latent = nearest(
        lookup_vector(truncated, site.requested_seeds(state)),
        truncated,
        n,
        keys=["k"],
        exclude_self=True,
    )
    overlap_counts = (
        latent.join(baseline, ["seed_id", "doc_id"])
        .groupBy("k")
        .agg(count("*").alias("n_agreed"))
    )

    spectrum_by_rank = (
        model.spectrum.withColumn("k", model_rank).filter("component <= k").groupBy("k")
    )
    return (
        spectrum_by_rank.agg(F.max("energy_share").alias("energy_share"))
        .join(overlap_counts, "k", "left")
        .withColumn("n_seeds", lit(seeds.count()).cast("bigint"))
        .withColumn(
            "overlap", try_divide(coalesce("n_agreed", lit(0)), lit(baseline.count()))
        )
        .drop("n_agreed")
    )


def category_precision(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Compute, per category, the fraction of neighbours with the seed's label. Labels are not used in training."""
    site = Site(spark, data_dir)
    pairs = materialize(site.model(state, k).neighbours(n))
    pairs = lookup_join(pairs, site.categories.toDF("seed_id", "category"), ["seed_id"])
    pairs = lookup_join(
        pairs, site.categories.toDF("doc_id", "other_category"), ["doc_id"]
    )
    counts = pairs.groupBy("category").agg(
        count_distinct("seed_id").alias("n_businesses"),
        count("*").alias("n_pairs"),
        count_if(col("category") == col("other_category")).alias("n_same"),
    )
    return counts.withColumn("same_share", col("n_same") / col("n_pairs"))


def next_review_hit_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
    cutoffs: Sequence[int] = CUTOFFS,
) -> DataFrame:
    """Compute hit rates of personalized recommendations against the businesses users review in the next batch."""
    site = Site(spark, data_dir)
    vectors = site.model(state, k).unit_vectors
    history = review_history(as_documents(site.reviews), vectors)
    targets = review_history(as_documents(site.new_reviews), vectors).join(
        history, ["user_id", "doc_id"], "left_anti"
    )
    targets = materialize(targets)
    eval_user_history = materialize(
        lookup_join(
            history, targets.select("user_id").distinct(), ["user_id"], "left_semi"
        )
    )
    return hit_rates(
        materialize(recommend_by_taste(eval_user_history, vectors, max(cutoffs))),
        targets,
        cutoffs,
    )


def hit_rates(
    recommendations: DataFrame, targets: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Score (user_id, doc_id, rank) recommendations against distinct (user_id, doc_id) targets, for users with both."""
    ranked_targets = targets.select("user_id", "doc_id").join(
        recommendations, ["user_id", "doc_id"], "left"
    )
    user_stats = (
        ranked_targets.groupBy("user_id")
        .agg(count("*").alias("n_targets"), collect_list("rank").alias("ranks"))
        .join(recommendations.filter("rank = 1"), "user_id", "left_semi")
    )

    def compute_metrics_at(cutoff: int) -> Column:
        hits = F.filter("ranks", lambda rank: rank <= cutoff)
        return struct(
            lit(cutoff).alias("cutoff"),
            count("*").alias("n_users"),
            coalesce(F.sum("n_targets"), lit(0)).alias("n_targets"),
            coalesce(F.sum(size(hits)), lit(0)).alias("n_hits"),
            avg((size(hits) > 0).cast("double")).alias("hit_rate"),
            avg(coalesce(1 / array_min(hits), lit(0.0))).alias("mean_reciprocal_rank"),
        )

    return user_stats.agg(
        array(*map(compute_metrics_at, cutoffs)).alias("scores")
    ).select(inline("scores"))


def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    k: int = COMPONENTS,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Count each business's impressions across requests, to identify hubs and businesses never recommended."""
    site = Site(spark, data_dir)
    corpus = site.corpus(state)
    recommendations = (
        LatentModel.fit(corpus, k)
        .matches_for(site.requested_seeds(state), n)
        .filter("seed_id != doc_id")
    )
    requests = site.requests.filter(col("state") == state)
    request_counts = requests.groupBy(
        col("business_id").alias("seed_id"), "user_id"
    ).count()
    exposure = (
        lookup_join(request_counts, materialize(recommendations), ["seed_id"])
        .groupBy("doc_id")
        .agg(
            F.sum("count").alias("n_shown"),
            count_distinct("seed_id").alias("n_seeds"),
            count_distinct("user_id").alias("n_users"),
            F.min("rank").alias("best_rank"),
        )
    )
    all_documents = corpus.documents.select("doc_id").join(exposure, "doc_id", "left")
    return as_businesses(all_documents.fillna(0, ["n_shown", "n_seeds", "n_users"]))
