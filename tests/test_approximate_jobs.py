"""Tests that approximate jobs match exact results within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from nearkin import LatentModel
from nearkin.plans import documents, latent, neighbours, vocabulary
from tests.brute_force import NOISE_TOLERANCE, LsaModel, load_tables
from tests.compare import query_site


def test_approx_business_neighbours(spark, small_site):
    model = load_tables(small_site).model("QV", 200)
    exact = model.neighbours()
    cutoff_scores = {key: score for key, _, _, score in exact}
    approx = neighbours.approx_business_neighbours(spark, small_site).collect()

    assert Counter(row[:2] for row in approx) == Counter(row[:2] for row in exact)
    assert len(
        {(key, neighbour) for key, _, neighbour, _ in approx if key != neighbour}
    ) == len(approx)
    assert all(
        abs(model.units[key] @ model.units[neighbour] - score) < 1e-5
        for key, _, neighbour, score in approx
    )
    assert (
        np.mean(
            [
                score >= cutoff_scores[key] - NOISE_TOLERANCE
                for key, _, _, score in approx
            ]
        )
        >= 0.93
    )


def test_approx_twin_listings(spark, small_site):
    tables, exact = load_tables(small_site), {}
    for state in tables.states():
        space = tables.model(state, 0).plain()
        cosines = (
            np.triu(space.matrix @ space.matrix.T, 1)
            if space.keys
            else np.zeros((0, 0))
        )
        exact |= {
            (state, space.keys[i], space.keys[j]): cosines[i, j]
            for i, j in zip(*np.nonzero(cosines >= 0.8))
        }
    approx = neighbours.approx_twin_listings(spark, small_site).collect()
    assert all(exact[row[:3]] == pytest.approx(row["score"]) for row in approx)
    assert len(approx) == len({row[:3] for row in approx}) >= 0.95 * len(exact) > 0


def test_approx_latent_model(spark, small_site, tmp_path):
    tables = load_tables(small_site)
    exact = LsaModel(
        tables.documents(set().union(*map(tables.listed, tables.states()))), 200
    )
    approx = (
        latent.approx_latent_model(spark, small_site, output=str(tmp_path))
        .orderBy("component")
        .collect()
    )

    assert np.allclose(
        [row["singular_value"] for row in approx], exact.singular_values, rtol=0.05
    )
    assert {(row["n_docs"], row["n_terms"]) for row in approx} == {exact.weights.shape}
    factors_df = LatentModel.load(spark, str(tmp_path)).term_factors.orderBy("term_id")
    factors = np.array([row["vec"] for row in factors_df.collect()])
    assert np.allclose(factors.T @ factors, np.eye(len(approx)))
    assert np.sum((exact.weights @ factors) ** 2) >= 0.97 * np.sum(
        exact.singular_values**2
    )


@pytest.mark.parametrize(("vocab_size", "error_share"), [(10_000, 0.002), (100, 0.1)])
def test_approx_vocabulary(spark, small_site, vocab_size, error_share):
    exact_doc_freqs = defaultdict(dict)
    rows_by_state = defaultdict(list)
    for row in query_site(small_site, "SELECT * FROM frequencies"):
        exact_doc_freqs[row["state"]][row["term"]] = row["df"]
    estimates_df = vocabulary.approx_vocabulary(
        spark, small_site, vocab_size=vocab_size, error_share=error_share
    )
    for row in estimates_df.collect():
        rows_by_state[row["state"]].append(row)

    for state, n_docs in (
        row.values() for row in query_site(small_site, "SELECT * FROM sizes")
    ):
        max_error, remaining_freqs = (
            math.ceil(n_docs * error_share),
            exact_doc_freqs[state],
        )
        rows = sorted(
            rows_by_state[state], key=lambda row: (-row["df_estimate"], row["term"])
        )
        assert [row["term_id"] for row in rows] == list(
            range(min(vocab_size, len(remaining_freqs)))
        )
        selected_freqs = [remaining_freqs.pop(row["term"]) for row in rows]
        assert all(
            0 <= doc_freq - row["df_estimate"] <= max_error
            for doc_freq, row in zip(selected_freqs, rows)
        )
        assert (
            max(remaining_freqs.values(), default=0)
            <= min(selected_freqs, default=0) + 2 * max_error
        )


def test_approx_corpus_counts(spark, small_site):
    query = """
        SELECT 'state' AS scope, state, count(*) AS n_reviews,
               (SELECT count(*) FROM frequencies f WHERE f.state = docs.state) AS approx_terms,
               count(DISTINCT business_id) AS approx_docs, count(DISTINCT user_id) AS approx_users
        FROM docs JOIN reviews USING (business_id) GROUP BY state
        UNION ALL SELECT 'all', '', count(*), (SELECT count(DISTINCT term) FROM counts),
                         count(DISTINCT business_id), count(DISTINCT user_id)
        FROM reviews SEMI JOIN docs USING (business_id)"""
    exact = {(row["scope"], row["state"]): row for row in query_site(small_site, query)}
    approx = documents.approx_corpus_counts(spark, small_site).collect()
    assert sorted(row[:3] for row in approx) == sorted(
        (*key, row["n_reviews"]) for key, row in exact.items()
    )
    for row in approx:
        for column in ("approx_terms", "approx_docs", "approx_users"):
            assert row[column] == pytest.approx(exact[row[:2]][column], rel=0.03, abs=1)


def test_compact_vector_similarity(spark, small_site):
    tables, exact = load_tables(small_site), {}
    for state in tables.states():
        unit_vectors = (
            LsaModel(tables.documents(tables.listed(state)), 0, vocab_size=None)
            .plain()
            .units
        )
        if (seed := tables.most_reviewed(tables.listed(state))) in unit_vectors:
            exact |= {
                (state, key, seed): vector @ unit_vectors[seed]
                for key, vector in unit_vectors.items()
            }
    approx = {
        row[:3]: row["score"]
        for row in neighbours.compact_vector_similarity(spark, small_site).collect()
    }

    assert approx.keys() == exact.keys()
    assert all(
        score == pytest.approx(1)
        for (_, key, seed), score in approx.items()
        if key == seed
    )
    assert np.mean([abs(approx[key] - exact[key]) for key in exact]) <= 0.02
    assert (
        np.mean([abs(approx[key] - exact[key]) for key in exact if exact[key] >= 0.2])
        <= 0.03
    )


def test_approx_term_pairs(spark, small_site):
    tables, exact = load_tables(small_site), {}
    for state in tables.states():
        model = tables.model(state, 0)
        terms = sorted(
            term for term in model.terms if 5 <= model.df[term] < len(model.ids)
        )
        term_vectors = model.weights[:, [model.columns[term] for term in terms]]
        term_vectors = term_vectors / np.linalg.norm(term_vectors, axis=0)
        cosines = np.triu(term_vectors.T @ term_vectors, 1)
        exact |= {
            (state, terms[i], terms[j]): cosines[i, j]
            for i, j in zip(*np.nonzero(cosines >= 0.35))
        }
    approx = {
        row[:3]: row["score"]
        for row in neighbours.approx_term_pairs(spark, small_site).collect()
    }

    assert min(approx.values()) >= 0.5
    assert (
        np.mean([pair in approx for pair, cosine in exact.items() if cosine >= 0.6])
        >= 0.98
    )
    assert (
        np.mean(
            [abs(score - exact.get(pair, 0.0)) <= 0.1 for pair, score in approx.items()]
        )
        >= 0.98
    )
