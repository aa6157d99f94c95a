"""Tests that the shuffle matches Fisher-Yates and each row is assigned to exactly one shard."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from nearkin.llm.sharding import assign_shards, fisher_yates, write_shards
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    create_edge_case_df,
    make_edge_case_rows,
)


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    counts = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_fisher_yates_matches_sequential_swaps(spark):
    n, seed = col("n"), col("seed")
    draws = transform(sequence(lit(0), n - 1), lambda i: pmod(xxhash64(seed, i), i + 1))
    cases = [
        (size, seed_value)
        for size in [1, 2, 3, 4, 5, 8, 33]
        for seed_value in range(30)
    ] + [(20_000, 0)]
    for slots, swaps in (
        spark.createDataFrame(cases, "n int, seed int")
        .select(fisher_yates(n, seed), draws)
        .collect()
    ):
        items = list(range(len(swaps)))
        for i, j in enumerate(swaps):
            items[i], items[j] = items[j], items[i]
        assert slots == np.argsort(items).tolist()


def test_writes_edge_case_rows_exactly_once_in_slot_order(spark, tmp_path):
    docs_df = create_edge_case_df(spark, map(str, range(100)))
    path = f"{tmp_path}/shards"
    sharded_df = write_shards(docs_df, path, 7, bucket_bytes=20_000)
    assert_rows_equal(
        sharded_df.select("doc_id", "text"), make_edge_case_rows(map(str, range(100)))
    )
    assert_shards_balanced_and_contiguous(sharded_df.collect(), 7)
    assert_columns_preserved(sharded_df, docs_df, ["shard", "slot"])
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert len(slots_per_file) >= 7 and all(
        slots == sorted(slots) for slots in slots_per_file
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(documents(spark, []), path, 7)


def test_order_is_random_and_depends_only_on_seed(spark):
    docs_df = documents(spark, ["same text"] * 3_000)
    baseline, repartitioned, reseeded = (
        sorted(assign_shards(df, 1, seed=seed, bucket_bytes=100_000).collect())
        for df, seed in [(docs_df, 0), (docs_df.repartition(3), 0), (docs_df, 1)]
    )
    assert baseline == repartitioned != reseeded
    slots = np.array([row["slot"] for row in baseline])
    assert abs(np.corrcoef(slots, np.arange(3_000))[0, 1]) < 0.06
    assert np.mean(np.abs(np.diff(slots))) == pytest.approx(1_000, rel=0.06)


def test_distributes_duplicate_rows_evenly_across_shards(spark):
    docs_df = spark.range(6_000).select(
        greatest("id", lit(2_000)).alias("doc_id"), lit("x").alias("text")
    )
    rows = assign_shards(docs_df, 10, bucket_bytes=50_000).collect()
    assert_shards_balanced_and_contiguous(rows, 10)
    assert (
        np.ptp(
            np.bincount(
                [row["shard"] for row in rows if row["doc_id"] == 2_000], minlength=10
            )
        )
        < 70
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    rows = write_shards(
        documents(spark, [None] * n_rows), f"{tmp_path}/shards", 40
    ).collect()
    assert len(rows) == n_rows
    assert_shards_balanced_and_contiguous(rows, 40)
