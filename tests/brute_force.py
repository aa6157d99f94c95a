"""Reference implementation in plain Python and dense NumPy for verifying the Spark jobs, written for clarity only."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Hashable, Iterable, Mapping
from functools import cache

import numpy as np
import pyarrow.parquet as pq

NOISE_TOLERANCE = 1e-6


def tokenize(text: str | None) -> list[str]:
    tokens = (
        re.sub(r"^[^a-z]+|[^a-z]+\Z", "", token.lower())
        for token in re.split("[ \t\n\r\f]", text or "")
    )
    return [token for token in tokens if token]


def clean(
    text: str | None,
    stopwords: Collection[str] = (),
    stems: Mapping[str, str] | None = None,
) -> list[str]:
    valid_tokens = (
        token
        for token in tokenize(text)
        if token not in stopwords and token.isalpha() and max(token) <= "\uffff"
    )
    return [(stems or {}).get(token, token) for token in valid_tokens]


def l2_normalize(
    vector: np.ndarray, min_norm: float = NOISE_TOLERANCE
) -> np.ndarray | None:
    norm = np.linalg.norm(vector)
    return vector / norm if norm > 0 and norm >= min_norm else None


def ranked(scores: Iterable[tuple[Hashable, float]], n: int = 10) -> list[tuple]:
    """Return (rank, key, score) for the top `n` scores, breaking ties by key."""
    top_scores = sorted(scores, key=lambda entry: (-round(entry[1], 9), entry[0]))[:n]
    return [(rank, key, score) for rank, (key, score) in enumerate(top_scores, 1)]


def sparse_matrix(n_rows: int, n_cols: int, seed: int = 0) -> np.ndarray:
    """Generate random L2-normalized rows with decreasing column density, to mimic term weights."""
    rng = np.random.default_rng(seed)
    matrix = rng.random((n_rows, n_cols)) * (
        rng.random((n_rows, n_cols)) < 1 / (2 + np.arange(n_cols))
    )
    matrix[np.arange(n_rows), rng.integers(n_cols, size=n_rows)] = 1.0
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class VectorSpace:
    """L2-normalized vectors indexed by key, with brute-force cosine similarity search."""

    def __init__(
        self,
        vectors: Iterable[tuple[Hashable, np.ndarray]],
        min_norm: float = NOISE_TOLERANCE,
    ):
        self.units = {
            key: normalized
            for key, vector in vectors
            if (normalized := l2_normalize(vector, min_norm)) is not None
        }
        self.keys = list(self.units)
        self.matrix = np.array(list(self.units.values()))

    def best(
        self, vector: np.ndarray | None, n: int = 10, without: Collection = ()
    ) -> list[tuple]:
        if vector is None or l2_normalize(vector) is None or not self.keys:
            return []
        scores = self.matrix @ l2_normalize(vector)
        scores[np.abs(scores) < NOISE_TOLERANCE] = 0.0
        min_score = (
            np.sort(scores)[-min(n + len(without), len(scores))] - NOISE_TOLERANCE
        )
        candidates = (
            (self.keys[i], float(scores[i]))
            for i in np.flatnonzero(scores >= min_score)
        )
        return ranked((entry for entry in candidates if entry[0] not in without), n)

    def like(self, key: Hashable, n: int = 10, without: Collection = ()) -> list[tuple]:
        return self.best(self.units.get(key), n, without)

    def blend(self, keys: Iterable[Hashable]) -> np.ndarray | None:
        unit_vectors = [self.units[key] for key in set(keys) if key in self.units]
        return np.sum(unit_vectors, axis=0) if unit_vectors else None

    def neighbours(self, n: int = 10) -> list[tuple]:
        return [
            (key, *entry) for key in self.keys for entry in self.like(key, n, {key})
        ]


class LsaModel(VectorSpace):
    """Latent semantic analysis of per-document term counts, using TF-IDF and a dense SVD."""

    def __init__(
        self,
        documents: Mapping[Hashable, Counter],
        k: int,
        vocab_size: int | None = 10_000,
    ):
        self.df = Counter(term for counts in documents.values() for term in counts)
        self.terms = sorted(self.df, key=lambda term: (-self.df[term], term))[
            :vocab_size
        ]
        self.columns = {term: column for column, term in enumerate(self.terms)}
        self.ids = sorted(documents)
        self.weights = np.reshape(
            [self.weigh(documents[key]) for key in self.ids],
            (len(self.ids), len(self.terms)),
        )
        self.singular_values, self.factors = truncated_svd(self.weights, k, self.terms)
        self.energy_shares = np.cumsum(self.singular_values**2) / (
            np.sum(self.weights**2) or 1.0
        )
        self.vectors = self.weights @ self.factors
        super().__init__(zip(self.ids, self.vectors))

    def weigh(self, counts: Counter) -> np.ndarray:
        weights = np.zeros(len(self.terms))
        doc_length = counts.total()
        for term in counts.keys() & self.columns.keys():
            weights[self.columns[term]] = (
                counts[term] * math.log(len(self.ids) / self.df[term]) / doc_length
            )
        return weights

    def embed(self, counts: Counter) -> np.ndarray:
        return self.weigh(counts) @ self.factors

    def plain(self) -> VectorSpace:
        return VectorSpace(zip(self.ids, self.weights), min_norm=0.0)


def truncated_svd(
    matrix: np.ndarray, k: int, feature_names: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors, with each vector's largest-magnitude entry positive."""
    if k == 0 or not matrix.any():
        return np.empty(0), np.empty((matrix.shape[1], 0))
    if len(matrix) > 2_000:
        # A full SVD would take minutes. Projecting onto the leading left singular vectors keeps the top k components.
        matrix = np.linalg.eigh(matrix @ matrix.T)[1][:, -2 * k :].T @ matrix
    _, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    rank = min(k, np.sum(singular_values > NOISE_TOLERANCE * singular_values[0]))
    dominant_loadings = [
        min(zip(-np.abs(row).round(9), feature_names, row))[2] for row in vt[:rank]
    ]
    return singular_values[:rank], vt[:rank].T * np.sign(dominant_loadings)


class SiteTables:
    """A site's tables as lists of dictionaries."""

    def __init__(self, data_dir: str):
        self.folder = data_dir
        self.stopwords = {row["line"] for row in self.rows("stop_lines")}
        entries = (
            tokenize(row["line"])
            for row in sorted(self.rows("stem_lines"), key=lambda row: row["line_no"])
        )
        self.stems = {entry[0]: entry[1] for entry in entries if len(entry) > 1}
        self.reviews = self.rows("reviews")
        self.requests = list(
            {row["request_id"]: row for row in self.rows("rec_requests")}.values()
        )
        self.model = cache(
            lambda state, k: LsaModel(self.documents(self.listed(state)), k)
        )

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def terms(self, text: str | None) -> Counter:
        return Counter(clean(text, self.stopwords, self.stems))

    def states(self) -> set[str]:
        return {row["state"] for row in self.rows("businesses")} - {None}

    def listed(self, state: str | None) -> set[str]:
        return {
            row["business_id"]
            for row in self.rows("businesses")
            if state is not None and row["state"] == state
        }

    def documents(
        self,
        doc_ids: Collection[str],
        key: str = "business_id",
        reviews: list[dict] | None = None,
    ) -> dict:
        documents = defaultdict(Counter)
        for review in self.reviews if reviews is None else reviews:
            if review[key] in doc_ids:
                documents[review[key]].update(self.terms(review["text"]))
        return dict(documents)

    def most_reviewed(
        self, doc_ids: Collection[str], key: str = "business_id"
    ) -> str | None:
        counts = Counter(
            review[key] for review in self.reviews if review[key] in doc_ids
        )
        return min(counts, key=lambda doc_id: (-counts[doc_id], doc_id), default=None)

    def requested(self, state: str) -> set[str]:
        return {row["business_id"] for row in self.requests if row["state"] == state}

    def reviewed_by_user(self, stars: Collection[str] | None = None) -> dict[str, set]:
        reviewed = defaultdict(set)
        for review in self.reviews:
            if review["user_id"] is not None and (
                stars is None or review["stars"] in stars
            ):
                reviewed[review["user_id"]].add(review["business_id"])
        return reviewed


load_tables = cache(SiteTables)
