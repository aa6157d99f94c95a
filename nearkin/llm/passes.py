"""Scanning texts against reference data that is broadcast in blocks, with one pass over the texts per block."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from nearkin.functions.planning import evaluate_once
from nearkin.llm.columns import digest, null_to_empty
from nearkin.llm.frames import join_results, unique_column_name, with_struct_fields
from nearkin.llm.workers import WorkerLocal, batch_texts
from nearkin.sources.workspace import materialize_as_table


class BlockScanner(Protocol):
    def examine(
        self, texts: list[str], previous_results: list[dict | None]
    ) -> Iterator[dict]:
        """Yield each text's result for this block, merged with its entry in `previous_results`, if any."""


def with_scan_results(
    docs: DataFrame,
    text_column: str,
    blocks: Iterator[WorkerLocal[BlockScanner]],
    schema: StructType,
    state_fields: Sequence[str],
) -> DataFrame:
    """Scan each row's text against one or more blocks and add the result columns defined by `schema`.

    The final pass adds the columns directly, so a single block needs no shuffle. Each earlier pass materializes
    `state_fields` for the next pass, deduplicated by text. The first state field must be a count, and results where
    it is 0 are not stored.
    """
    text = null_to_empty(text_column)
    state_column = unique_column_name("_findings", docs)
    docs_with_state = docs.withColumn(
        state_column, lit(None).cast(StructType([schema[state_fields[0]]]))
    )
    block = next(blocks)
    for next_block in blocks:
        results = docs_with_state.select(
            digest(text), evaluate_once(_scan_block(block, schema, text, state_column))
        ).toDF("key", state_column)
        results = results.withColumn(
            state_column,
            struct(*(col(state_column)[name].alias(name) for name in state_fields)),
        )
        results = materialize_as_table(
            results.where(col(state_column)[state_fields[0]] > 0).dropDuplicates(
                ["key"]
            )
        )
        docs_with_state = join_results(docs, digest(text), results)
        block = next_block
    return with_struct_fields(
        docs_with_state, _scan_block(block, schema, text, state_column)
    ).drop(state_column)


def _scan_block(
    block: WorkerLocal[BlockScanner],
    schema: StructType,
    text: Column,
    state_column: str,
) -> Column:
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def scan_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text_batch, state_batch in batches:
            offset = 0
            for texts in batch_texts(text_batch):
                previous_results = state_batch.slice(offset, len(texts)).to_pylist()
                yield pa.array(block.get().examine(texts, previous_results), arrow_type)
                offset += len(texts)

    return scan_batches(text, state_column)
