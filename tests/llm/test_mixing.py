"""Test per-source target sizes and per-document copy counts in data mixing."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    repeat,
    sort_array,
    struct,
    when,
)

from nearkin.llm.columns import uniform
from nearkin.llm.mixing import FAN_IN, _run_pivotal_steps, assign_copies, repeat_rows
from tests.compare import assert_rows_equal
from tests.llm.brute_force import compute_target_sizes, split_words
from tests.llm.samples import (
    assert_columns_preserved,
    make_edge_case_rows,
    add_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {
    "hot": 1.0,
    "small": 5.0,
    None: 2.0,
    "wordless": 1.0,
    "odd": 0.5,
    "absent": 9.0,
}
ROWS = [
    *[(i, "w " * (1 + i % 40), "hot") for i in range(1_000)],
    *[
        (i, "w " * (1 + i % 9), source)
        for source in ("small", None, "unweighted")
        for i in range(30)
    ],
    *[(1, None, "wordless"), (2, " ", "wordless")],
    *[(*row, "odd") for row in make_edge_case_rows()],
]


def weights(spark, source_weights=WEIGHTS):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight double"
    )


@pytest.mark.parametrize(
    "volume", [0.7, 5.0], ids=["some sources full", "all sources full"]
)
def test_source_sizes_are_within_half_a_document_of_capped_targets(spark, volume):
    docs = add_clashing_columns(spark.createDataFrame(ROWS, SCHEMA))
    result_df = assign_copies(docs, weights(spark), volume=volume, max_copies=2)
    actual_rows = result_df.collect()
    sizes = Counter()
    rows_by_source = defaultdict(list)
    assert_rows_equal(
        [(*row[:3], row["size"]) for row in actual_rows],
        [(*row, len(split_words(row[1]))) for row in ROWS],
    )
    for row in actual_rows:
        sizes[row["source"]] += row["size"]
        rows_by_source[row["source"]].append(row)

    for source, target in compute_target_sizes(sizes, WEIGHTS, volume, 2).items():
        rows, expected_copies = rows_by_source[source], target / (sizes[source] or 1)
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == sizes[source]
            for row in rows
        )
        assert {row["copies"] for row in rows} <= {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
        assert (
            abs(sum(row["copies"] * row["size"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
    assert_columns_preserved(
        result_df, docs, ["size", "source_size", "target", "copies"]
    )


def test_deep_sampling_tree_preserves_total_without_length_bias(spark):
    text = repeat(lit("w "), when(col("id") % 2 == 0, 1).otherwise(30))
    docs = (
        spark.range(FAN_IN**2 + 5_000)
        .select("id", text, lit("only"))
        .toDF("doc_id", "text", "source")
    )
    result = (
        assign_copies(docs, weights(spark, {"only": 1.0}), volume=1.3)
        .select("size", "copies")
        .toArrow()
    )
    sizes = np.asarray(result["size"])
    copies = np.asarray(result["copies"])
    assert abs(sizes @ copies - 1.3 * sizes.sum()) <= 15
    assert [copies[sizes == size].mean() for size in (1, 30)] == pytest.approx(
        [1.3, 1.3], abs=0.01
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = spark.createDataFrame(ROWS[:1_000], SCHEMA)
    baseline, repartitioned, reseeded = (
        sorted(
            repeat_rows(assign_copies(df, weights(spark), volume=0.5, seed=seed))
            .select("doc_id")
            .collect()
        )
        for df, seed in [(docs, 0), (docs.repartition(3), 0), (docs, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_repeats_rows_by_copy_count(spark):
    df = spark.createDataFrame(
        [("a", 0), ("b", 1), ("c", 2)], "_copy string, copies bigint"
    )
    assert_rows_equal(repeat_rows(df), [("b", 1), ("c", 2), ("c", 2)])


def test_empty_input_returns_empty_mix(spark):
    assert assign_copies(spark.createDataFrame([], SCHEMA), weights(spark)).isEmpty()


def test_pivotal_sampling_matches_reference_implementation(spark):
    rng = random.Random(0)
    rows = [
        (key, size, size * rng.random())
        for key in range(200)
        for size in [rng.randint(1, 500)]
    ]
    candidates_df = spark.createDataFrame(rows, "key bigint, words bigint, mass double")
    draws = dict(
        candidates_df.select("key", uniform(lit("seed"), col("key"))).collect()
    )

    _, sizes, masses = map(list, zip(*rows))
    pivot, selected = 0, []
    for candidate in range(1, len(rows)):
        gain = min(sizes[pivot] - masses[pivot], masses[candidate])
        loss = min(masses[pivot], sizes[candidate] - masses[candidate])
        transfers = (pivot, candidate, gain), (candidate, pivot, loss)
        receiver, donor, amount = transfers[draws[candidate] >= loss / (gain + loss)]
        is_saturated = amount == sizes[receiver] - masses[receiver]
        masses[receiver], masses[donor] = (
            masses[receiver] + amount,
            masses[donor] - amount,
        )
        pivot, selected = (
            (donor, [*selected, receiver]) if is_saturated else (receiver, selected)
        )

    aggregated_df = candidates_df.agg(
        sort_array(collect_list(struct("key", "words", "mass"))).alias("entrants")
    )
    result = aggregated_df.select(
        _run_pivotal_steps(col("entrants"), lit("seed"))
    ).first()[0]
    assert result["won"] == selected and tuple(result["open"]) == (
        pivot,
        sizes[pivot],
        pytest.approx(masses[pivot]),
    )
