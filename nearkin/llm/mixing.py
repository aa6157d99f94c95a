"""Source mixing to target weights using pivotal sampling (Deville and Tillé, 1998), run in the JVM.

A source's target divided by its size gives the expected number of copies of each of its documents, such as 1.4.
Every document gets the integer part, and the fractional parts are resolved by dependent rounding. Each pivotal step
randomly transfers mass, measured in words, between two documents, preserving both expectations, so that one of them
is rounded up or down. The other carries the residual mass into the next step. Total mass is conserved, so a source
misses its target only by the final residual, whereas the error of independent sampling grows with the source size.

The steps run as a tree reduction. Each node processes a few hundred documents and passes one residual to its parent,
so a source of any size is distributed across all tasks.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from nearkin.llm.columns import digest, let, integer_divide, uniform, split_words
from nearkin.llm.frames import join_results, unique_column_name
from nearkin.llm.screening import join_sparse_results
from nearkin.operators.joins import lookup_join
from nearkin.sources.workspace import materialize_as_table

FAN_IN = 256


def assign_copies(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_copies: float = 4.0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Add each document's word count `size`, its source's `source_size` and `target`, and its number of `copies`.

    `weights` has columns (source, weight). A budget of `volume` times the total word count is allocated to sources by
    weight. Each target is capped at `max_copies` times the source's size, and the excess is redistributed to sources
    with spare capacity. Each source ends up within half a document of its target.

    Null is treated as a regular source. Weights are summed per source, and sources without a positive sum are
    excluded. Documents with no words or null text get only the integer part of their expected copies, and long
    documents are never split. Rows with the same id, source and text (nulls included) are counted separately but
    sampled as one document. Empty input gives empty output, and existing columns with the output names are replaced.
    """
    _, assignments = _plan_mix(
        docs, weights, volume, max_copies, id_column, source_column, text_column, seed
    )
    return join_results(
        docs, digest(id_column, source_column, text_column), assignments
    )


def mix_rows(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_copies: float = 4.0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by its `assign_copies` count, returning exactly the input columns regardless of their names.

    Most documents get their source's expected copy count rounded to the nearest integer. Only the rest are shuffled.
    """
    sources, assignments = _plan_mix(
        docs, weights, volume, max_copies, id_column, source_column, text_column, seed
    )
    source_key_column, default_column, copies_column = (
        unique_column_name(name, docs) for name in ("_source", "_usual", "_copies")
    )
    default_copies = F.round(_expected_copies(max_copies)).cast("bigint")
    overrides = assignments.filter(col("copies") != default_copies).select(
        "key", col("copies").alias(copies_column)
    )
    joined = join_sparse_results(
        docs,
        digest(id_column, source_column, text_column),
        materialize_as_table(overrides),
    )
    defaults = sources.select(
        col("source").alias(source_key_column), default_copies.alias(default_column)
    )
    joined = lookup_join(
        joined.withColumn(source_key_column, digest(source_column)),
        defaults,
        [source_key_column],
    )
    return repeat_rows(
        joined.withColumn(copies_column, coalesce(copies_column, default_column)),
        copies_column,
    ).drop(source_key_column, default_column, copies_column)


def repeat_rows(docs: DataFrame, copies_column: str = "copies") -> DataFrame:
    """Repeat each row the number of times given in `copies_column`."""
    temp_column = unique_column_name("_copy", docs)
    return docs.withColumn(
        temp_column, explode(array_repeat(lit(0), col(copies_column).cast("int")))
    ).drop(temp_column)


def _plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float,
    max_copies: float,
    id_column: str,
    source_column: str,
    text_column: str,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the sources with their targets, and (key, size, source_size, target, copies) per distinct document."""
    if volume < 0 or max_copies <= 0:
        raise ValueError(
            "the volume must not be negative, and max_copies must be positive"
        )
    key = digest(id_column, source_column, text_column)
    doc_sizes = docs.select(
        key, digest(source_column), size(split_words(text_column)).cast("bigint")
    )
    distinct_docs = materialize_as_table(
        doc_sizes.toDF("key", "source", "size")
        .groupBy("key", "source", "size")
        .agg(F.sum("size").alias("words"))
    )
    source_key = digest(col("source").cast(docs.schema[source_column].dataType)).alias(
        "source"
    )
    sources = materialize_as_table(
        distinct_docs.groupBy("source")
        .agg(
            F.sum("words").alias("source_size"),
            ceil(count("*") / FAN_IN).alias("n_leaves"),
        )
        .join(
            weights.groupBy(source_key).agg(
                F.sum("weight").cast("double").alias("weight")
            ),
            "source",
            "left",
        )
    )
    sources = _with_targets(sources, volume, max_copies)
    distinct_docs = lookup_join(distinct_docs, sources, ["source"])

    expected_copies = _expected_copies(max_copies)
    mass = ((expected_copies - floor(expected_copies)) * col("words")).alias("mass")
    leaf = pmod(xxhash64(lit(seed), "key"), "n_leaves").alias("node")
    candidates = distinct_docs.select(
        "source", leaf, struct("key", "words", mass).alias("open")
    ).filter("open.mass > 0")
    rounded_up = _pivotal_sample(
        candidates, sources.agg(F.max("n_leaves")).first()[0] or 1, seed
    )

    assignments = distinct_docs.join(
        rounded_up.withColumn("extra", lit(1)), "key", "left"
    )
    copies = floor(expected_copies) + coalesce("extra", lit(0))
    return sources, assignments.select(
        "key", "size", "source_size", "target", copies.alias("copies")
    )


def _expected_copies(max_copies: float) -> Column:
    """Return the expected, possibly fractional, number of copies of each document in a source."""
    return least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(max_copies)
    )


def _with_targets(sources: DataFrame, volume: float, max_copies: float) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until uncapped sources absorb the remainder."""
    weight = col("weight")
    capacity = col("source_size") * float(max_copies)
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (capacity <= weight * words_per_weight)
        totals = sources.agg(
            (
                F.sum("source_size") * float(volume)
                - F.sum(when(is_capped, capacity).otherwise(0.0))
            ).alias("rest"),
            F.sum(when((weight > 0) & ~is_capped, weight)).alias("open_weight"),
            count_if(is_capped).alias("n_full"),
        ).first()
        if totals["n_full"] <= n_capped or not totals["open_weight"]:
            return sources.withColumn(
                "target",
                when(weight > 0, least(capacity, weight * words_per_weight)).otherwise(
                    0.0
                ),
            )
        words_per_weight = totals["rest"] / totals["open_weight"]
        n_capped = totals["n_full"]


def _pivotal_sample(candidates: DataFrame, max_nodes: int, seed: int) -> DataFrame:
    """Sample the keys that get an extra copy from (source, node, open) rows with up to `max_nodes` nodes per source.

    `open` is a struct of a document's `key`, its word count `words`, and `mass`, its fractional allocation in words.
    """
    selected_keys = []
    for level in itertools.count():
        grouped = candidates.groupBy("source", "node").agg(
            sort_array(collect_list("open")).alias("entrants")
        )
        outcome = _run_pivotal_steps(col("entrants"), lit(f"{seed}/{level}"))
        nodes = materialize_as_table(
            grouped.select("source", "node", outcome.alias("outcome"))
        )
        selected_keys.append(nodes.select(explode("outcome.won").alias("key")))
        candidates = nodes.select(
            "source", integer_divide(col("node"), FAN_IN).alias("node"), "outcome.open"
        )
        if max_nodes == 1:
            break
        max_nodes = math.ceil(max_nodes / FAN_IN)
    # The final residual of each source cannot be paired, so round it to the nearest whole copy.
    selected_keys.append(
        candidates.filter("2 * open.mass >= open.words").select("open.key")
    )
    return reduce(DataFrame.union, selected_keys)


def _run_pivotal_steps(candidates: Column, seed: Column) -> Column:
    """Run one node's pivotal steps, returning the selected keys (`won`) and the residual candidate (`open`)."""

    def pivotal_step(state: Column, candidate: Column) -> Column:
        residual = state["open"]
        total_mass = residual["mass"] + candidate["mass"]
        max_mass = least(total_mass, residual["words"])
        min_mass = greatest(total_mass - candidate["words"], lit(0.0))
        residual_gains_mass = (
            uniform(seed, candidate["key"]) * (max_mass - min_mass)
            < residual["mass"] - min_mass
        )

        def transfer_mass(pair: Column) -> Column:
            recipient, donor = pair[0], pair[1]
            rounded_up_state = _sampling_state(
                donor,
                total_mass - recipient["words"],
                array_append(state["won"], recipient["key"]),
            )
            return when(total_mass >= recipient["words"], rounded_up_state).otherwise(
                _sampling_state(recipient, total_mass, state["won"])
            )

        return let(
            when(residual_gains_mass, array(residual, candidate)).otherwise(
                array(candidate, residual)
            ),
            transfer_mass,
        )

    initial_state = _sampling_state(
        candidates[0], candidates[0]["mass"], F.slice(candidates["key"], 1, 0)
    )
    return aggregate(
        F.slice(candidates, 2, size(candidates)), initial_state, pivotal_step
    )


def _sampling_state(candidate: Column, mass: Column, selected_keys: Column) -> Column:
    return struct(
        candidate.withField("mass", mass).alias("open"), selected_keys.alias("won")
    )
