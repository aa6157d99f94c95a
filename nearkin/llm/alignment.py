"""Align the tokens of a byte-level BPE tokenizer (A) with those of a SentencePiece model (B) by byte offset.

B prepends a space to the text, so A's input gets a leading space too. Two tokens are linked if their bytes overlap.
The first pass computes per-task partial counts of linked id pairs. A minimal perfect hash over the distinct pairs maps
those counts to dense vectors, which are summed by tree aggregation. The second pass realigns the documents and looks
up the count of each link. Documents and individual links are never materialized or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    shiftright,
    size,
    spark_partition_id,
    zip_with,
)
from pyspark.sql.types import StructType

from nearkin.llm.columns import null_to_empty, integer_divide
from nearkin.llm.passes import with_scan_results
from nearkin.llm.perfect_hash import PerfectHash, build_shards
from nearkin.llm.token_links import Aligner, Vocabularies
from nearkin.llm.workers import WorkerLocal, read_vocabulary, batch_texts
from nearkin.session import task_count
from nearkin.sources.workspace import materialize_as_table

# Maximum pairs per broadcast, at 20 bytes each. A shard is never split, and has at most |A| |B| / 256 pairs.
BLOCK_PAIRS = 8_000_000
# A task flushes partial counts whenever its key buffer reaches this size.
COUNT_BUFFER_BYTES = 16 << 20
FAN_IN = 16
METRICS_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


@dataclass(frozen=True)
class PairCounts:
    """Document frequency of each linked pair of token ids in a corpus."""

    vocabularies: Vocabularies
    shards: DataFrame
    """Materialized (shard, keys, pilots, counts). A key packs the A id in its high 32 bits and the B id in the rest."""
    block_pairs: int

    def rows(self) -> DataFrame:
        """Return one (a_id, b_id, count) row per pair."""
        pairs = self.shards.select(inline(arrays_zip("keys", "counts")))
        ids = shiftright("keys", 32).cast("int"), (col("keys") % (1 << 32)).cast("int")
        return pairs.select(*ids, "counts").toDF("a_id", "b_id", "count")


def count_pairs(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    *,
    text_column: str = "text",
    block_pairs: int = BLOCK_PAIRS,
) -> PairCounts:
    """Count documents per linked id pair, including duplicate rows. Texts are tokenized as in `align_texts`."""
    spark = docs.sparkSession
    vocabularies = Vocabularies(
        read_vocabulary(spark, a_path).decode(), read_vocabulary(spark, b_path)
    ).checked()
    texts = docs.select(null_to_empty(text_column).alias("text"))
    partial_counts = materialize_as_table(
        _tallies(texts, WorkerLocal(spark, Aligner, *vocabularies))
    )
    shards = materialize_as_table(build_shards(partial_counts))
    totals = [
        _sum_partial_counts(partial_counts, WorkerLocal(spark, PerfectHash, block))
        for block in _blocks(shards, block_pairs)
    ]
    shards_with_counts = shards.join(reduce(DataFrame.union, totals), "shard")
    return PairCounts(
        vocabularies, materialize_as_table(shards_with_counts), block_pairs
    )


def align_texts(
    docs: DataFrame, counts: PairCounts, *, text_column: str = "text"
) -> DataFrame:
    """Add token alignment and pair frequency metrics for each full text, overwriting columns with the same names.

    * `n_a` and `n_b` are token counts. No special tokens are added, and their strings are treated as plain text.
    * `groups` lists the ids as `a1,a2|b1;a3|b2,b3`, split at shared token boundaries, and `n_groups` counts the groups.
    * `n_links` counts the links, and `count_sum` sums their pair counts; pairs missing from `counts` contribute 0.
    * `n_best` counts the links that have the maximum count for their A id, including ties.

    A text gets zero counts and empty `groups` if it is null or empty, or if B's bytes do not reproduce it, e.g. when it
    contains U+2581. Rows are aligned independently, so duplicates are preserved and empty input gives empty output.
    """
    blocks = _blocks(counts.shards, counts.block_pairs)
    readers = (
        WorkerLocal(docs.sparkSession, CountReader, *counts.vocabularies, block)
        for block in blocks
    )
    return with_scan_results(
        docs,
        text_column,
        readers,
        StructType.fromDDL(METRICS_SCHEMA),
        ["count_sum", "n_best"],
    )


class CountReader:
    """Per-worker aligner and count lookup for a block of shards. All pairs with the same A id are in one shard."""

    def __init__(self, a_vocabulary: str, b_vocabulary: bytes, shards: pa.Table):
        self._aligner = Aligner(a_vocabulary, b_vocabulary)
        self._hash = PerfectHash(shards)
        counts = np.asarray(pc.list_flatten(shards["counts"]))
        a_ids = self._hash.keys[:-1] >> 32
        max_counts = np.zeros(a_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, a_ids, counts)
        self._counts = np.append(counts, 0)
        self._is_best = np.append(counts == max_counts[a_ids], False)

    def examine(
        self, texts: list[str], previous_results: list[dict | None]
    ) -> Iterator[dict]:
        for (links, groups, n_a), previous in zip(
            self._aligner.align(texts), previous_results
        ):
            previous = previous or {"n_best": 0, "count_sum": 0}
            slots = self._hash.slots(links)
            n_groups = groups.count("|")
            yield {
                "n_a": n_a,
                # A group of n tokens has n - 1 links.
                "n_b": len(links) + n_groups - n_a,
                "n_groups": n_groups,
                "n_links": len(links),
                "n_best": previous["n_best"] + np.count_nonzero(self._is_best[slots]),
                "count_sum": previous["count_sum"] + self._counts[slots].sum(),
                "groups": groups,
            }


def _tallies(texts: DataFrame, aligner: WorkerLocal[Aligner]) -> DataFrame:
    """Compute partial (key, n_docs) counts over successive chunks of each task's documents."""

    def count_keys(buffer: bytearray) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.frombuffer(buffer, np.int64), return_counts=True)),
            ["key", "n_docs"],
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()
        for batch in batches:
            for text_batch in batch_texts(batch["text"]):
                for alignment in aligner.get().align(text_batch):
                    keys = np.sort(alignment.links)
                    buffer += (
                        keys[:1].tobytes() + keys[1:][keys[1:] != keys[:-1]].tobytes()
                    )
                if len(buffer) >= COUNT_BUFFER_BYTES:
                    yield count_keys(buffer)
                    buffer = bytearray()
        yield count_keys(buffer)

    return texts.mapInArrow(count_partition, "key bigint, n_docs bigint")


def _sum_partial_counts(
    partial_counts: DataFrame, perfect_hash: WorkerLocal[PerfectHash]
) -> DataFrame:
    """Materialize a block's (shard, counts) by tree-aggregating one dense vector per task, `FAN_IN` at a time."""

    def build_count_vector(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hash_table = perfect_hash.get()
        counts = np.zeros(len(hash_table.keys), np.int64)
        shards = np.flatnonzero(hash_table.sizes)
        for batch in batches:
            np.add.at(
                counts,
                hash_table.slots(np.asarray(batch["key"])),
                np.asarray(batch["n_docs"]),
            )
        offsets = np.append(hash_table.starts[shards], len(counts) - 1).astype(np.int32)
        yield pa.record_batch(
            {"shard": shards, "counts": pa.ListArray.from_arrays(offsets, counts[:-1])}
        )

    def add_vectors(total: Column, counts: Column) -> Column:
        return zip_with(total, counts, lambda acc, count: coalesce(acc, lit(0)) + count)

    n_leaves = task_count(partial_counts.sparkSession)
    leaves_per_node = 1
    vectors = partial_counts.coalesce(n_leaves).mapInArrow(
        build_count_vector, "shard bigint, counts array<bigint>"
    )
    vectors = vectors.withColumn("node", spark_partition_id())
    total = aggregate(
        collect_list("counts"), array().cast("array<bigint>"), add_vectors
    ).alias("counts")
    while leaves_per_node < n_leaves:
        vectors = vectors.groupBy(
            "shard", integer_divide(col("node"), FAN_IN).alias("node")
        ).agg(total)
        leaves_per_node *= FAN_IN
    return materialize_as_table(vectors.drop("node"))


def _blocks(shards: DataFrame, block_pairs: int) -> Iterator[pa.Table]:
    """Pack whole shards, in order, into blocks as large as `block_pairs` allows. Always yields at least one block."""
    blocks: list[list[int]] = [[]]
    block_size = 0
    for shard, shard_size in sorted(shards.select("shard", size("pilots")).collect()):
        if block_size and block_size + shard_size > block_pairs:
            blocks.append([])
            block_size = 0
        blocks[-1].append(shard)
        block_size += shard_size
    for block in blocks:
        yield shards.filter(col("shard").isin(block)).toArrow().sort_by("shard")
