"""Jobs built on the LSA model match the brute-force reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from nearkin import LatentModel
from nearkin.plans import evaluation, latent, neighbours, recommend, search, steps
from nearkin.settings import BROADCAST_BYTES
from nearkin.streaming import requests, reviews
from tests.brute_force import (
    NOISE_TOLERANCE,
    LsaModel,
    VectorSpace,
    clean,
    truncated_svd,
    ranked,
    load_tables,
    l2_normalize,
)
from tests.compare import assert_rows_equal, categories, query_site

TOLERANCE = 1e-7


def expected_seed_recommendations(tables, state, k):
    return tables.model(state, k).like(tables.most_reviewed(tables.listed(state)))


def expected_user_recommendations(tables, model):
    liked = tables.reviewed_by_user({"4", "5"})
    reviewed = tables.reviewed_by_user()
    return {
        user_id: model.best(model.blend(liked_ids), without=reviewed[user_id])
        for user_id, liked_ids in liked.items()
    }


def test_similar_businesses(spark, site, tables, k):
    assert_rows_equal(
        recommend.similar_businesses(spark, site, k=k),
        expected_seed_recommendations(tables, "QV", k),
        TOLERANCE,
    )


def test_similar_businesses_with_truncated_vocabulary_and_200_components(
    spark, small_site
):
    assert_rows_equal(
        recommend.similar_businesses(spark, small_site),
        expected_seed_recommendations(load_tables(small_site), "QV", 200),
        TOLERANCE,
    )


def test_similar_businesses_every_state(spark, site, tables, k):
    expected = [
        (state, rank, tables.most_reviewed(tables.listed(state)), business_id, score)
        for state in tables.states()
        for rank, business_id, score in expected_seed_recommendations(tables, state, k)
    ]
    assert_rows_equal(
        recommend.similar_businesses_every_state(spark, site, k=k), expected, TOLERANCE
    )


def test_similar_documents(spark, site, tables, k):
    documents = {
        row["doc_id"]: Counter(clean(row["text"])) for row in tables.rows("documents")
    }
    seed_id = min(documents, key=lambda doc_id: (-documents[doc_id].total(), doc_id))
    expected = [
        (rank, seed_id, doc_id, score)
        for rank, doc_id, score in LsaModel(documents, k).like(seed_id)
    ]
    assert_rows_equal(
        recommend.similar_documents(spark, site, k=k), expected, TOLERANCE
    )


def test_similar_reviewers(spark, site, tables, k):
    names = {row["user_id"]: row["name"] for row in tables.rows("reviewers")}
    top_matches = LsaModel(tables.documents(names, "user_id"), k).like(
        tables.most_reviewed(names, "user_id")
    )
    expected = [
        (rank, user_id, names[user_id], score) for rank, user_id, score in top_matches
    ]
    assert_rows_equal(
        recommend.similar_reviewers(spark, site, k=k), expected, TOLERANCE
    )


def test_fit_latent_model_reports_spectrum_and_saves_factors(
    spark, site, model, k, tmp_path
):
    spectrum = zip(model.singular_values.tolist(), model.energy_shares.tolist())
    expected = [
        (i, *entry, *model.weights.shape) for i, entry in enumerate(spectrum, 1)
    ]
    assert_rows_equal(
        latent.fit_latent_model(spark, site, k=k, output=str(tmp_path)), expected
    )

    loaded_model = LatentModel.load(spark, str(tmp_path))
    factors = np.array(
        [row["vec"] for row in loaded_model.term_factors.orderBy("term_id").collect()]
    )
    projected = dict(zip(model.ids, model.weights @ factors))
    assert np.allclose(factors.T @ factors, np.eye(len(expected)))
    assert all(
        np.allclose(row["vec"], projected[row["doc_id"]])
        for row in loaded_model.vectors.collect()
    )
    assert [
        row["term"] for row in loaded_model.vocabulary.orderBy("term_id").collect()
    ] == model.terms
    assert (
        loaded_model.parameters["k"] == k and not loaded_model.lexicon.stems.isEmpty()
    )


def test_latent_business_vectors(spark, site, model, k):
    actual = {
        row["business_id"]: row
        for row in latent.latent_business_vectors(spark, site, k=k).collect()
    }
    norms = zip(
        model.ids,
        np.linalg.norm(model.vectors, axis=1),
        np.linalg.norm(model.weights, axis=1),
    )
    expected = [
        (
            (doc_id, latent_norm, (latent_norm / full_norm) ** 2)
            if latent_norm >= NOISE_TOLERANCE
            else (doc_id, None, None)
        )
        for doc_id, latent_norm, full_norm in norms
    ]
    assert_rows_equal([row[:3] for row in actual.values()], expected, TOLERANCE)
    unit_vectors = np.array(
        [actual.pop(doc_id)["unit_vector"] for doc_id in model.keys]
    )
    assert np.allclose(
        unit_vectors @ unit_vectors.T,
        model.matrix @ model.matrix.T,
        rtol=0,
        atol=TOLERANCE,
    )
    assert all(row["unit_vector"] is None for row in actual.values())


@pytest.mark.parametrize(
    "job", [latent.concept_top_terms, latent.concept_top_businesses]
)
def test_concept_top_terms_and_businesses(spark, site, model, k, job):
    names, matrix = (
        (model.terms, model.factors)
        if job is latent.concept_top_terms
        else (model.ids, model.vectors)
    )
    expected = [
        (component, *top_entry)
        for component, column in enumerate(matrix.T.tolist(), 1)
        for top_entry in ranked(
            entry for entry in zip(names, column) if entry[1] > NOISE_TOLERANCE
        )
    ]
    assert_rows_equal(job(spark, site, k=k), expected, TOLERANCE)


def test_related_terms(spark, site, model, k):
    term_space = VectorSpace(zip(model.terms, model.factors * model.singular_values))
    actual = latent.related_terms(spark, site, k=k).collect()
    # Many rare terms have nearly parallel vectors, so the scores are stable but the matched terms can vary.
    assert_rows_equal(
        [(*row[:2], row[3]) for row in actual],
        [(*row[:2], row[3]) for row in term_space.neighbours()],
        TOLERANCE,
    )
    assert all(
        abs(term_space.units[term] @ term_space.units[related_term] - score)
        < NOISE_TOLERANCE
        for term, _, related_term, score in actual
    )
    assert len(
        {
            (term, related_term)
            for term, _, related_term, _ in actual
            if term != related_term
        }
    ) == len(actual)


def test_reduce_embeddings(spark, site, tables):
    embeddings = {
        row["vec_id"]: np.array(row["embedding"] or [], float)
        for row in tables.rows("embeddings")
    }
    valid_embeddings = {
        vec_id: vector
        for vec_id, vector in embeddings.items()
        if len(vector) == 64 and np.isfinite(vector).all()
    }
    _, factors = truncated_svd(
        np.array(list(valid_embeddings.values())), 16, list(range(64))
    )
    reduced = {
        vec_id: valid_embeddings.get(vec_id, np.zeros(64)) @ factors
        for vec_id in embeddings
    }
    expected = [
        (
            (vec_id, None, None)
            if l2_normalize(vector) is None
            else (vec_id, np.linalg.norm(vector), l2_normalize(vector).tolist())
        )
        for vec_id, vector in reduced.items()
    ]
    assert_rows_equal(latent.reduce_embeddings(spark, site), expected, TOLERANCE)


def test_all_business_neighbours(spark, site, model, k):
    assert_rows_equal(
        neighbours.all_business_neighbours(spark, site, k=k),
        model.neighbours(),
        TOLERANCE,
    )


def test_cross_state_lookalikes(spark, site, tables, model, k):
    source_docs = tables.documents(tables.listed("ZK"))
    expected = [
        (doc_id, *entry)
        for doc_id in source_docs
        for entry in model.best(model.embed(source_docs[doc_id]), without={doc_id})
    ]
    assert_rows_equal(
        neighbours.cross_state_lookalikes(spark, site, k=k), expected, TOLERANCE
    )


def test_business_centrality(spark, site, model, k):
    node_index = {doc_id: i for i, doc_id in enumerate(model.keys)}
    n_nodes = len(model.keys)
    adjacency = np.zeros((n_nodes, n_nodes))
    for source, _, target, score in model.neighbours():
        adjacency[node_index[source], node_index[target]] = max(score, 0.0)
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(n_nodes, 1 / n_nodes)
            for row in adjacency
        ]
    )
    page_ranks = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix.T, np.full(n_nodes, 0.15 / n_nodes)
    )
    assert_rows_equal(
        neighbours.business_centrality(spark, site, k=k),
        zip(model.keys, page_ranks, (adjacency > 0).sum(axis=0)),
    )


def test_latent_search(spark, site, tables, model, k):
    expected = [
        (row["search_id"], *entry)
        for row in tables.rows("searches")
        if row["state"] == "QV"
        for entry in model.best(model.embed(tables.terms(row["phrase"])))
    ]
    assert_rows_equal(search.latent_search(spark, site, k=k), expected, TOLERANCE)


def test_rank_sweep(spark, site, tables, model, k):
    ranks, baseline = [k // 2, k], model.plain()
    seed_ids = tables.requested("QV") & set(baseline.keys)
    baseline_pairs = {
        (seed_id, doc_id)
        for seed_id in seed_ids
        for _, doc_id, score in baseline.like(seed_id, 10, {seed_id})
        if score > 0
    }
    expected = []
    for rank in ranks:
        space = VectorSpace(zip(model.ids, model.vectors[:, :rank]))
        pairs = {
            (seed_id, doc_id)
            for seed_id in seed_ids
            for _, doc_id, _ in space.like(seed_id, 10, {seed_id})
        }
        expected.append(
            (
                rank,
                model.energy_shares[:rank][-1],
                len(seed_ids),
                len(pairs & baseline_pairs) / len(baseline_pairs),
            )
        )
    assert_rows_equal(evaluation.rank_sweep(spark, site, ranks=ranks), expected)


def test_category_precision(spark, site, model, k):
    labels = categories(site)
    pairs_by_label = defaultdict(list)
    for seed_id, _, doc_id, _ in model.neighbours():
        if seed_id in labels and doc_id in labels:
            pairs_by_label[labels[seed_id]].append(
                (seed_id, labels[seed_id] == labels[doc_id])
            )
    counts = [
        (label, len(dict(rows)), len(rows), sum(is_match for _, is_match in rows))
        for label, rows in pairs_by_label.items()
    ]
    assert_rows_equal(
        evaluation.category_precision(spark, site, k=k),
        [(*row, row[3] / row[2]) for row in counts],
    )


def test_next_review_hit_rate(spark, site, tables, model, k):
    recommendations = expected_user_recommendations(tables, model)
    reviewed = tables.reviewed_by_user()
    targets = defaultdict(set)
    for row in query_site(
        site,
        "SELECT user_id, business_id FROM latest_reviews ANTI JOIN reviews USING (review_id)",
    ):
        if (
            recommendations.get(row["user_id"])
            and row["business_id"] in model.units.keys() - reviewed[row["user_id"]]
        ):
            targets[row["user_id"]].add(row["business_id"])
    expected = []
    for cutoff in (1, 5, 10):
        hits = [
            [
                rank
                for rank, doc_id, _ in recommendations[user_id][:cutoff]
                if doc_id in target_ids
            ]
            for user_id, target_ids in targets.items()
        ]
        metrics = np.mean(
            [(1.0, 1 / ranks[0]) if ranks else (0.0, 0.0) for ranks in hits], axis=0
        )
        expected.append(
            (
                cutoff,
                len(targets),
                sum(map(len, targets.values())),
                sum(map(len, hits)),
                *metrics,
            )
        )
    assert_rows_equal(evaluation.next_review_hit_rate(spark, site, k=k), expected)


def test_recommendation_exposure(spark, site, tables, model, k):
    impressions = {doc_id: [] for doc_id in model.ids}
    for request in tables.requests:
        for rank, doc_id, _ in model.like(request["business_id"]):
            if request["state"] == "QV" and doc_id != request["business_id"]:
                impressions[doc_id].append(
                    (request["business_id"], request["user_id"], rank)
                )
    expected = []
    for doc_id, rows in impressions.items():
        seed_ids, user_ids, ranks = zip(*rows) if rows else ((), (), ())
        expected.append(
            (
                doc_id,
                len(rows),
                len(set(seed_ids)),
                len(set(user_ids) - {None}),
                min(ranks, default=None),
            )
        )
    assert_rows_equal(evaluation.recommendation_exposure(spark, site, k=k), expected)


def test_stream_answer_requests(
    spark, site, tables, model, k, tmp_path, stop_before_publishing, monkeypatch
):
    monkeypatch.setattr(requests, "QUESTIONS_PER_BUNDLE", 2)
    reviewed = tables.reviewed_by_user()
    expected = [
        (row["request_id"], *entry)
        for row in tables.requests
        if row["state"] == "QV"
        for entry in model.like(
            row["business_id"], without=reviewed[row["user_id"]] | {row["business_id"]}
        )
    ]
    with stop_before_publishing(f"{tmp_path}/tables/v000001"):
        requests.stream_answer_requests(spark, site, k=k, output=str(tmp_path))
    assert_rows_equal(
        requests.stream_answer_requests(spark, site, k=k, output=str(tmp_path)),
        expected,
        TOLERANCE,
    )


@pytest.mark.parametrize(
    "broadcast_bytes",
    [BROADCAST_BYTES.default, 0],
    ids=["default limits", "no broadcast"],
)
def test_stream_review_fit(spark, site, tables, model, k, set_limit, broadcast_bytes):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    expected = []
    for row in query_site(
        site, "SELECT line_id, business_id, text FROM decoded_reviews"
    ):
        if row["business_id"] in model.units:
            unit_vector = l2_normalize(model.embed(tables.terms(row["text"])))
            score = (
                None
                if unit_vector is None
                else float(unit_vector @ model.units[row["business_id"]])
            )
            expected.append(
                (
                    row["line_id"],
                    row["business_id"],
                    score,
                    score is not None and score < 0.05,
                )
            )
    assert_rows_equal(
        reviews.stream_review_fit(spark, site, k=k), expected, NOISE_TOLERANCE
    )


def test_stream_session_recommendations(spark, site, tables, model, k):
    user_requests = [
        row
        for row in tables.requests
        if row["state"] == "QV" and row["user_id"] is not None
    ]
    sessions = []
    for row in sorted(
        user_requests,
        key=lambda row: (row["user_id"], row["requested_at"], row["request_id"]),
    ):
        previous = sessions[-1][-1] if sessions else None
        same_user = previous and previous["user_id"] == row["user_id"]
        if not same_user or row["requested_at"] - previous["requested_at"] > timedelta(
            minutes=30
        ):
            sessions.append([])
        sessions[-1].append(row)
    expected = []
    for session in sessions:
        business_ids = {row["business_id"] for row in session}
        [(_, *top_match)] = model.best(model.blend(business_ids), 1, business_ids) or [
            (1, None, None)
        ]
        expected.append(
            (session[0]["request_id"], session[0]["user_id"], len(session), *top_match)
        )
    assert_rows_equal(
        requests.stream_session_recommendations(spark, site, k=k), expected, TOLERANCE
    )


def test_factorization_steps(spark, site, model, k):
    spectrum = zip(model.singular_values, model.energy_shares)
    assert_rows_equal(
        steps.truncated_svd(spark, site, k=k),
        [("QV", i, *entry) for i, entry in enumerate(spectrum, 1)],
    )
    scaled_by_id = {
        row["business_id"]: row["vec"]
        for row in steps.scale_by_diagonal(spark, site, k=k).collect()
    }
    actual = np.array([scaled_by_id[doc_id] for doc_id in model.ids])
    assert np.allclose(actual @ actual.T, model.vectors @ model.vectors.T)


def test_vector_steps(spark, site, tables, model, k):
    normalized_by_id = {
        row["business_id"]: row["vec"]
        for row in steps.l2_normalize(spark, site, k=k).collect()
    }
    unit_vectors = np.array([normalized_by_id.pop(doc_id) for doc_id in model.keys])
    assert np.allclose(
        unit_vectors @ unit_vectors.T,
        model.matrix @ model.matrix.T,
        rtol=0,
        atol=TOLERANCE,
    )
    assert normalized_by_id == dict.fromkeys(set(model.ids) - set(model.keys))
    seed_ids = tables.requested("QV") & set(model.keys)
    assert_rows_equal(
        steps.lookup_vector(spark, site, k=k).select("seed_id"),
        [(seed_id,) for seed_id in seed_ids],
    )


def test_score_against_returns_score_or_null_for_every_document(
    spark, site, tables, model, k
):
    seed_id = tables.most_reviewed(tables.listed("QV"))
    scores = {doc_id: score for _, doc_id, score in model.like(seed_id, len(model.ids))}
    assert_rows_equal(
        steps.score_against(spark, site, k=k),
        [("QV", seed_id, doc_id, scores.get(doc_id)) for doc_id in model.ids],
        TOLERANCE,
    )


def test_left_singular_vectors(spark, site, tables, model, k):
    doc_ids, statuses, factors = zip(
        *sorted(latent.left_singular_vectors(spark, site, k=k).collect())
    )
    documents = tables.documents(tables.listed("QV"))
    left_vectors = model.vectors / model.singular_values
    assert list(doc_ids) == model.ids and np.allclose(
        np.abs(factors), np.abs(left_vectors), rtol=0, atol=TOLERANCE
    )
    assert np.allclose(np.transpose(factors) @ factors, np.eye(left_vectors.shape[1]))
    for doc_id, status, weights in zip(doc_ids, statuses, model.weights):
        checks = {
            "no_terms": documents[doc_id],
            "zero_weights": weights.any(),
            "not_captured": doc_id in model.units,
        }
        assert status == next(
            (failure_status for failure_status, passed in checks.items() if not passed),
            "ok",
        )


def test_pipeline_steps_match_main_job(spark, site, tables):
    expected = expected_seed_recommendations(tables, "QV", 200)
    assert_rows_equal(
        steps.write_recommendations(spark, site).select("rank", "business_id", "score"),
        expected,
        TOLERANCE,
    )
    assert_rows_equal(steps.recommend_similar(spark, site), expected, TOLERANCE)
