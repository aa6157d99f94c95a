"""Keyed merge-on-read tables whose versions store only changed rows.

A read applies subsequent deltas to the latest full snapshot. Periodic compaction writes a new snapshot,
which limits the number of deltas a read has to merge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from nearkin.operators.joins import Lookup
from nearkin.operators.ranking import top_per_group
from nearkin.settings import COMPACT_EVERY
from nearkin.sources.versions import Version, VersionStore

# A delta row with this column set to true deletes the rows with the same key.
TOMBSTONE_COLUMN = "is_removed"


class IncrementalStore:
    """A version store that saves each table named in `keys` as deltas, with at most one row per key."""

    def __init__(
        self,
        store: VersionStore,
        keys: Mapping[str, Sequence[str]],
        compact_every: int = COMPACT_EVERY,
    ):
        self.store = store
        self.keys = keys
        self.compact_every = compact_every

    def read(
        self, version: Version, name: str, pending_df: DataFrame | None = None
    ) -> DataFrame:
        """Read a table as of `version`, applying the materialized changes in `pending_df` if provided."""
        base_version = version.facts["last_whole"]
        base_df, *deltas = (
            self.store.open(number).table(name)
            for number in range(base_version, version.number + 1)
        )
        deltas += [] if pending_df is None else [pending_df]
        if not deltas:
            return base_df

        def add_metadata(seq_num: int, df: DataFrame) -> DataFrame:
            is_removed = (
                col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else lit(False)
            )
            return df.select(
                *base_df.columns,
                is_removed.alias(TOMBSTONE_COLUMN),
                lit(seq_num).alias("turn"),
            )

        keys = self.keys[name]
        changes_df = reduce(
            DataFrame.union, (add_metadata(*item) for item in enumerate(deltas))
        )
        upserts_df = (
            top_per_group(changes_df, keys, [desc("turn")], 1)
            .filter(~col(TOMBSTONE_COLUMN))
            .select(*base_df.columns)
        )
        return upserts_df.unionByName(
            Lookup(changes_df.select(*keys), keys).join(base_df, "left_anti")
        )

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        facts: Mapping[str, Any] | None = None,
        split_by: str | None = None,
    ) -> Version:
        """Publish the next version. Pass keyed tables as full snapshots the first time and as deltas afterwards."""
        latest = self.store.latest()
        number = latest.number + 1 if latest else 1
        base_version = latest.facts["last_whole"] if latest else number
        if number - base_version >= self.compact_every:
            snapshots = {
                name: self.read(latest, name, tables[name]) for name in self.keys
            }
            tables, base_version = {**tables, **snapshots}, number
        return self.store.publish(
            tables,
            {**(facts or {}), "last_whole": base_version},
            number=number,
            split_by=split_by,
        )
