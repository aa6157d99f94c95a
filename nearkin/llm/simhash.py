"""Near-duplicate text detection with SimHash (Charikar, 2002) and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance d if and only if some 64-bit value is within d/2 of both. Each distinct
fingerprint therefore emits all variants within half the distance (2,081 for d = 4), and equal variants are matched.

The shuffle key is a variant's low-order bits, called its cell. All of a fingerprint's variants in the same cell are
shuffled as one row, called a bundle, and expanded afterwards: 37 rows instead of 2,081 with 8-bit cells. Oversized
cells are split on additional bits, down to single variants if necessary, so skew does not overload any task even
when a third of all texts are near duplicates.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    isnull,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from nearkin.llm.columns import digest
from nearkin.llm.frames import salted_join, unique_column_name
from nearkin.llm.groups import propagate_component_min
from nearkin.llm.screening import split_by_bloom_filter
from nearkin.llm.workers import map_texts
from nearkin.operators.joins import Lookup
from nearkin.sources.workspace import materialize_as_table

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Maximum variants per cell; sorting uses about 40 bytes per variant.
MAX_VARIANTS_PER_CELL = 1 << 22
# Minimum width of a cell key in bits, and the number of bits added by each split.
MIN_CELL_BITS, SPLIT_BITS = 8, 4


def find_simhash_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (id, fingerprint, component_id) per row, labeling each connected component with its smallest id.

    Fingerprints within `max_distance` are connected. All shingles are used regardless of text length, and tied bits
    are 0. Null texts and texts without words have fingerprint 0 and are matched like any other. Duplicate rows each
    get a result. Rows with a null id are matched as usual; `component_id` is null only if all ids in the group are.
    Other columns are ignored, and empty input gives empty output.
    """
    members, representatives = _group_by_fingerprint(
        docs, id_column, text_column, shingle_words, max_distance
    )
    components = representatives.select("node", col("least.id").alias("component_id"))
    grouped = salted_join(members.select("id", "node"), components, "node")
    return grouped.select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each `find_simhash_groups` group, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and text, an arbitrary
    one is kept. Only texts that are candidates for removal are shuffled.
    """
    members, representatives = _group_by_fingerprint(
        docs, id_column, text_column, shingle_words, max_distance
    )
    retained_keys = representatives.select(
        "least.key", lit(True).alias("stays")
    ).distinct()
    key_counts = members.groupBy("key").count().join(retained_keys, "key", "left")
    duplicate_keys = materialize_as_table(
        key_counts.filter("stays IS NULL OR count > 1")
    )
    key = digest(id_column, text_column)
    key_column = unique_column_name("_key", docs)
    candidates, unaffected = split_by_bloom_filter(docs, key, duplicate_keys)
    dropped_keys = duplicate_keys.filter("stays IS NULL").select(
        col("key").alias(key_column)
    )
    deduplicated = candidates.withColumn(key_column, key).dropDuplicates([key_column])
    return unaffected.union(
        deduplicated.join(dropped_keys, key_column, "left_anti").drop(key_column)
    )


def _group_by_fingerprint(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> tuple[DataFrame, DataFrame]:
    """Return row fingerprints as (id, key, node) and each fingerprint's group representative as (node, least)."""
    members = docs.select(
        id_column,
        digest(id_column, text_column),
        fingerprint(text_column, shingle_words),
    )
    members = materialize_as_table(members.toDF("id", "key", "node"))
    min_member = F.min(struct(isnull("id").alias("has_no_id"), "id", "key"))
    nodes = materialize_as_table(members.groupBy("node").agg(min_member.alias("least")))
    edges = link_fingerprints(
        nodes.select(col("node").alias("fingerprint")), max_distance
    )
    return members, propagate_component_min(nodes, edges)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the XXH64 hashes of a text's word shingles.

    Only A-Z are lowercased before hashing. A text shorter than `shingle_words` is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_text(content: str) -> int:
        words = content.encode().lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]

    return map_texts(
        lambda texts: pa.array([hash_text(content) for content in texts], pa.int64()),
        "bigint",
        text,
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_size: int = MAX_VARIANTS_PER_CELL,
) -> DataFrame:
    """Return verified edges (first_id, second_id) that connect all fingerprints within `max_distance`.

    `fingerprints` must be distinct and materialized. Fingerprints that share a variant are each linked to the one
    nearest that variant, rather than pairwise.
    """
    radius = (max_distance + 1) // 2
    if max_distance < 0 or _hamming_ball_size(BITS, radius) > max_cell_size:
        raise ValueError(
            f"cannot search at a distance of {max_distance} with cells of {max_cell_size} variants"
        )

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        members = np.asarray(cell["fingerprint"]).view(np.uint64)
        cell_key = np.asarray(cell["cell"]).view(np.uint64)[0]
        variants, sources = _expand_variants(
            members, cell_key, cell["bits"][0].as_py(), radius
        )
        first, second = _colliding_pairs(variants, sources)
        is_close = np.bitwise_count(first ^ second) <= max_distance
        return pa.table(
            {
                "first_id": first[is_close].view(np.int64),
                "second_id": second[is_close].view(np.int64),
            }
        )

    cells = _partition_variants(fingerprints, radius, max_cell_size).groupBy(
        "bits", "cell"
    )
    return cells.applyInArrow(
        find_cell_edges, "first_id bigint, second_id bigint"
    ).distinct()


def _partition_variants(
    fingerprints: DataFrame, radius: int, max_cell_size: int
) -> DataFrame:
    """Return (fingerprint, bits, cell) rows, each representing the variants whose lowest `bits` equal `cell`."""
    n_variants = fingerprints.count() * _hamming_ball_size(BITS, radius)
    bundles = fingerprints.select(
        "fingerprint", lit(0).cast("bigint").alias("cell"), lit(radius).alias("spare")
    )
    finalized = []
    for bits in range(SPLIT_BITS, BITS + 1, SPLIT_BITS):
        bundles = _split_cells(bundles, bits, radius)
        if bits < MIN_CELL_BITS or n_variants >> bits > max_cell_size:
            continue
        bundle_sizes = lit(
            [
                _hamming_ball_size(BITS - bits, flips_left)
                for flips_left in range(radius + 1)
            ]
        )
        cell_sizes = bundles.groupBy("cell").agg(
            F.sum(bundle_sizes[col("spare")]).alias("load")
        )
        skewed = Lookup(
            materialize_as_table(
                cell_sizes.filter(col("load") > max_cell_size).select("cell")
            ),
            ["cell"],
        )
        finalized.append(
            skewed.join(bundles, "left_anti").select(
                "fingerprint", lit(bits).alias("bits"), "cell"
            )
        )
        if skewed.table.isEmpty():
            break
        bundles = materialize_as_table(skewed.join(bundles, "left_semi"))
    return reduce(DataFrame.union, finalized)


def _split_cells(bundles: DataFrame, bits: int, radius: int) -> DataFrame:
    """Widen cell keys to `bits`, emitting one bundle for each way to flip at most `spare` of the added bits."""
    shift = bits - SPLIT_BITS
    masks = lit(
        [_flip_masks(range(SPLIT_BITS), flips_left) for flips_left in range(radius + 1)]
    )
    added_bits = shiftrightunsigned("fingerprint", shift).bitwiseAND(
        (1 << SPLIT_BITS) - 1
    )
    return bundles.withColumn("flips", explode(masks[col("spare")])).select(
        "fingerprint",
        col("cell")
        .bitwiseOR(shiftleft(added_bits.bitwiseXOR(col("flips")), shift))
        .alias("cell"),
        (col("spare") - bit_count("flips")).alias("spare"),
    )


def _expand_variants(
    members: np.ndarray, cell_key: np.uint64, bits: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all variants in a cell and the source fingerprint of each."""
    flipped_bits = (members ^ cell_key) & np.uint64((1 << bits) - 1)
    variants, sources = [], []
    for n_flipped in range(radius + 1):
        selected = np.bitwise_count(flipped_bits) == n_flipped
        masks = np.array(_flip_masks(range(bits, BITS), radius - n_flipped), np.uint64)
        variants.append(((members ^ flipped_bits)[selected, None] ^ masks).ravel())
        sources.append(np.repeat(members[selected], len(masks)))
    return np.concatenate(variants), np.concatenate(sources)


def _colliding_pairs(variants: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Return a 2 x N array of distinct pairs linking each source of a shared variant to its nearest source."""
    order = np.argsort(variants)
    duplicates = np.flatnonzero(np.diff(variants[order]) == 0)
    colliding = order[np.union1d(duplicates, duplicates + 1)]
    variants = variants[colliding]
    sources = sources[colliding]
    order = np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
    _, starts, counts = np.unique(
        variants[order], return_index=True, return_counts=True
    )
    pairs = np.stack([np.repeat(sources[order][starts], counts), sources[order]])
    return np.unique(np.sort(np.delete(pairs, starts, axis=1), axis=0), axis=1)


def _flip_masks(positions: range, max_flips: int) -> list[int]:
    """Return all masks with at most `max_flips` of the given bit positions set."""
    return [
        sum(1 << bit for bit in subset)
        for n in range(max_flips + 1)
        for subset in combinations(positions, n)
    ]


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, flips) for flips in range(radius + 1))
