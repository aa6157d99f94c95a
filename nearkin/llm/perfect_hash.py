"""Minimal perfect hashing of non-negative 64-bit keys using hash-and-displace (Belazzougui et al., 2009).

Each key hashes to a bucket, and the bucket's pilot value seeds a second hash that maps its keys to unique slots.
There are exactly as many slots as keys. Keys are sharded by their upper 32 bits, and shards are built independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

N_SHARDS = 256
EMPTY_SLOT = -1
# Large odd bit-mixing constants from the SplitMix64 generator.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def build_shards(keys: DataFrame) -> DataFrame:
    """Return (shard, keys, pilots) for the distinct values of `key`, with each shard's keys in slot order."""

    def build_shard(shard: pa.Table) -> pa.Table:
        slot_keys, pilots = assign_slots(np.sort(shard["key"]))
        return pa.table(
            {"shard": shard["shard"][:1], "keys": [slot_keys], "pilots": [pilots]}
        )

    sharded = (
        keys.select("key")
        .distinct()
        .withColumn("shard", shiftright("key", 32) % N_SHARDS)
    )
    return sharded.groupBy("shard").applyInArrow(
        build_shard, "shard bigint, keys array<bigint>, pilots array<int>"
    )


def assign_slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign distinct keys to slots, returning the keys in slot order and one pilot per bucket.

    A negative pilot encodes a slot directly. The largest buckets are placed first, while the most slots are free.
    All buckets of the same size try each pilot in one vectorized step.
    """
    n_slots = len(keys)
    buckets = _hash_to_range(keys, 0, n_slots)
    order = np.argsort(buckets, kind="stable")
    keys, buckets = keys[order], buckets[order]
    bucket_sizes = np.bincount(buckets)[buckets]
    slot_keys = np.full(n_slots, EMPTY_SLOT)
    pilots = np.zeros(n_slots, np.int32)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size).reshape(-1, bucket_size)
        pilot = 0
        while len(pending):
            pilot += 1
            candidate_slots = _hash_to_range(keys[pending], pilot, n_slots)
            is_first_occurrence = np.zeros(candidate_slots.shape, bool)
            is_first_occurrence.flat[
                np.unique(candidate_slots, return_index=True)[1]
            ] = True
            collision_free = (
                is_first_occurrence & (slot_keys[candidate_slots] == EMPTY_SLOT)
            ).all(axis=1)
            (
                slot_keys[candidate_slots[collision_free]],
                pilots[buckets[pending[collision_free]]],
            ) = (keys[pending[collision_free]], pilot)
            pending = pending[~collision_free]
    free_slots = np.flatnonzero(slot_keys == EMPTY_SLOT)
    slot_keys[free_slots], pilots[buckets[bucket_sizes == 1]] = (
        keys[bucket_sizes == 1],
        ~free_slots,
    )
    return slot_keys, pilots


class PerfectHash:
    """Lookup table over any subset of `build_shards` rows, in shard order. Unknown keys map to a final sentinel slot."""

    def __init__(self, shards: pa.Table):
        self.sizes = np.zeros(N_SHARDS, np.int64)
        self.sizes[np.asarray(shards["shard"])] = pc.list_value_length(shards["keys"])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.keys = np.append(pc.list_flatten(shards["keys"]), EMPTY_SLOT)
        self._pilots = np.append(pc.list_flatten(shards["pilots"]), np.int32(0))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. The stored key is checked, so unknown keys always map to the sentinel slot."""
        shards = (keys >> 32) % N_SHARDS
        starts = self.starts[shards]
        sizes = self.sizes[shards]
        pilots = self._pilots[starts + _hash_to_range(keys, 0, sizes)]
        slots = starts + np.where(
            pilots < 0, ~pilots, _hash_to_range(keys, pilots, sizes)
        )
        return np.where(self.keys[slots] == keys, slots, len(self.keys) - 1)


def _hash_to_range(
    keys: np.ndarray, pilots: np.ndarray | int, sizes: np.ndarray | int
) -> np.ndarray:
    """Hash each key into [0, size), using its pilot as the seed."""
    hashes = (
        keys.view(np.uint64)
        + np.atleast_1d(pilots).astype(np.uint64) * HASH_MULTIPLIERS[0]
    ) * HASH_MULTIPLIERS[1]
    hashes = (hashes ^ (hashes >> 32)) * HASH_MULTIPLIERS[2]
    return (hashes >> 32).view(np.int64) * sizes >> 32
