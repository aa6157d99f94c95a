"""Rank all documents for every benchmark item by BM25 (Robertson and Zaragoza, 2009), without a document index.

The items' terms are compiled into one automaton (Aho and Corasick, 1975), each padded with spaces so that only whole
words match. The automaton is broadcast and counts terms directly in each text, and an inverted index maps each term to
the items that contain it. One scan computes corpus statistics and a second scores the documents. No text is shuffled:
each task emits one count per term in the first scan, and its top N documents per item in the second.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearkin.kernels.sparse import SparseRows
from nearkin.llm.columns import null_to_empty
from nearkin.llm.items import BLOCK_BYTES, Item, iter_item_blocks, normalize_text
from nearkin.llm.workers import WorkerLocal, batch_texts
from nearkin.operators.ranking import top_per_group
from nearkin.sources.workspace import materialize_as_table

DEFAULT_TOP_N = 20


class CorpusStatistics(NamedTuple):
    """The number of documents with any terms, their total term count, and the IDF weights for an item block's terms."""

    n_docs: int
    n_terms: int
    weights: np.ndarray


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so ranks do not depend on summation order. `k1` is in tenths, `b` in hundredths."""

    k1: int = 12
    b: int = 25

    def contributions(
        self,
        terms: np.ndarray,
        counts: np.ndarray,
        doc_length: int,
        stats: CorpusStatistics,
    ) -> np.ndarray:
        """Return each term's contribution to the document's score, per occurrence of the term in an item."""
        length_norm = 100 - self.b + self.b * doc_length * stats.n_docs // stats.n_terms
        return stats.weights[terms] * (
            10**9 * counts // (1000 * counts + self.k1 * length_norm)
        )


def search_items(
    docs: DataFrame,
    items: DataFrame,
    n: int = DEFAULT_TOP_N,
    *,
    scoring: Bm25 = Bm25(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (item_id, rank, doc_id, score) for each item's top `n` documents with a positive score, ranked from 1.

    Terms are words with ASCII letters lowercased, weighted by their frequency in the item. Ties are broken by
    ascending document id, nulls last. Items are batched into blocks of `block_bytes`, and each block takes two scans.

    Texts are never truncated. A null or empty text has no terms: such a document is excluded from the results and
    statistics, and such an item produces no rows. Duplicate rows in `docs` count as separate documents. Distinct texts
    in `items` that share an id, including null, form one item. Other columns are ignored regardless of their names,
    and the result is empty if either input is empty.
    """
    if n < 1:
        raise ValueError("the length of the lists must be positive")
    texts = docs.select(id_column, null_to_empty(text_column)).toDF("doc_id", "text")
    schema = StructType().add(
        "item_id", items.select(item_id_column).schema[0].dataType
    )
    schema = schema.add("doc_id", texts.schema["doc_id"].dataType).add("score", "long")
    block_results = []
    for block in iter_item_blocks(items, item_id_column, item_text_column, block_bytes):
        scanners = WorkerLocal(docs.sparkSession, TermScanner, block)
        candidates = _top_n_per_partition(
            texts,
            scanners,
            _compute_corpus_statistics(texts, scanners),
            scoring,
            n,
            schema,
        )
        top_docs = top_per_group(
            candidates, ["item_id"], [desc("score"), asc_nulls_last("doc_id")], n
        )
        block_results.append(
            materialize_as_table(top_docs.select("item_id", "rank", "doc_id", "score"))
        )
    return reduce(DataFrame.union, block_results)


class TermScanner:
    """Per-worker Aho-Corasick matcher for a block of items. Term ids are assigned in order of first occurrence."""

    def __init__(self, items: list[Item]):
        postings: dict[bytes, Counter] = defaultdict(Counter)
        for item_index, (_, texts) in enumerate(items):
            for term in b" ".join(texts).split():
                postings[term][item_index] += 1
        self.item_ids = [item_id for item_id, _ in items]
        self.n_terms = len(postings)
        self._askers = SparseRows.of_lengths(
            np.fromiter(map(len, postings.values()), np.int64),
            np.fromiter(chain.from_iterable(postings.values()), np.int64),
            np.fromiter(
                chain.from_iterable(map(Counter.values, postings.values())), np.int64
            ),
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(postings):
            self._automaton.add_word(_pad_with_spaces(term), term_id)
        self._automaton.make_automaton()

    def scan(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids of the item terms found in the text, their frequencies, and the text's total term count."""
        normalized = normalize_text(text)
        matches = (
            self._automaton.iter(_pad_with_spaces(normalized)) if self.n_terms else ()
        )
        return *np.unique(
            np.fromiter(map(itemgetter(1), matches), np.int32), return_counts=True
        ), len(normalized.split())

    def item_totals(self, terms: np.ndarray, term_scores: np.ndarray) -> np.ndarray:
        """Sum the term scores for each item, weighting each term by its frequency in the item."""
        postings = self._askers.take(terms)
        totals = np.zeros(len(self.item_ids), np.int64)
        np.add.at(
            totals,
            postings.columns,
            postings.values * np.repeat(term_scores, postings.lengths),
        )
        return totals


def _pad_with_spaces(words: bytes) -> str:
    """Decode normalized words to one character per byte and add a space at each end."""
    return f" {words.decode('latin-1')} "


def _compute_corpus_statistics(
    texts: DataFrame, scanners: WorkerLocal[TermScanner]
) -> CorpusStatistics:
    """Compute corpus statistics in one scan, collecting two totals followed by one document frequency per item term."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, n_docs, n_terms = scanners.get(), 0, 0
        doc_frequencies = np.zeros(scanner.n_terms, np.int64)
        for batch in batches:
            for text in chain.from_iterable(batch_texts(batch["text"])):
                terms, _, doc_length = scanner.scan(text)
                doc_frequencies[terms] += 1
                n_docs = n_docs + (doc_length > 0)
                n_terms = n_terms + doc_length
        yield pa.record_batch(
            {
                "place": np.arange(scanner.n_terms + 2),
                "count": np.r_[n_docs, n_terms, doc_frequencies],
            }
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "place bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("place")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("place")
    )
    n_docs, n_terms, *doc_frequencies = totals["count"].to_pylist() or [0, 0]
    weights = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency + 1)))
        for frequency in doc_frequencies
    ]
    return CorpusStatistics(n_docs, n_terms, np.array(weights, np.int64))


def _top_n_per_partition(
    texts: DataFrame,
    scanners: WorkerLocal[TermScanner],
    stats: CorpusStatistics,
    scoring: Bm25,
    n: int,
    schema: StructType,
) -> DataFrame:
    """Return (item_id, doc_id, score) for the top `n` documents per item within each partition."""
    arrow_schema = to_arrow_schema(schema)

    def select_top_n(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = scanners.get()
        top_docs: list[list[tuple]] = [[] for _ in scanner.item_ids]
        min_scores = np.ones(len(top_docs), np.int64)
        for batch in batches:
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(),
                chain.from_iterable(batch_texts(batch["text"])),
            ):
                terms, counts, doc_length = scanner.scan(text)
                if len(terms) == 0:
                    continue
                scores = scanner.item_totals(
                    terms, scoring.contributions(terms, counts, doc_length, stats)
                )
                for item_index in np.flatnonzero(scores >= min_scores).tolist():
                    insort(
                        top_docs[item_index],
                        (-scores[item_index].item(), doc_id is None, doc_id),
                    )
                    del top_docs[item_index][n:]
                    if len(top_docs[item_index]) == n:
                        min_scores[item_index] = -top_docs[item_index][-1][0]
        rows = [
            {"item_id": item_id, "doc_id": doc_id, "score": -negated_score}
            for item_id, entries in zip(scanner.item_ids, top_docs)
            for negated_score, _, doc_id in entries
        ]
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return texts.mapInArrow(select_top_n, schema)
