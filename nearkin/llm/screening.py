"""Join sparse results to a DataFrame, using a Bloom filter to avoid shuffling unmatched rows.

The result keys go into a size-bounded, blocked Bloom filter, where each key sets a few bits of one 64-bit word
(Putze, Sanders and Singler, 2007). Rows that the filter rejects are never shuffled. The filter is only an
optimization: the remaining rows are joined on the full key. At the default size limit, the false positive rate is
1% for up to 8 million keys and 20% for 40 million, and approaches 100% as the filter saturates.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
)

from nearkin.llm.frames import join_results, unique_column_name
from nearkin.settings import BROADCAST_BYTES

KEYS_PER_WORD, BITS_PER_KEY = 4, 3
# Size of one filter word in a broadcast table.
WORD_BYTES = 32


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose digest `key` may be in `keys_df` and rows whose key definitely is not.

    `keys_df` must be materialized and have a `key` column. Both outputs keep the columns of `df`, and each scans it
    once. Rows with equal keys go to the same output.
    """
    n_words = max(
        min(
            math.ceil(keys_df.count() / KEYS_PER_WORD),
            BROADCAST_BYTES.of(df) // WORD_BYTES,
        ),
        1,
    )
    word, bits, probe = (
        unique_column_name(name, df) for name in ("_word", "_bits", "_wanted")
    )
    keys_by_word = keys_df.groupBy(pmod("key.high", lit(n_words)).alias(word))
    bloom_filter = keys_by_word.agg(bit_or(_bloom_mask(col("key.low"))).alias(bits))
    keyed = df.withColumn(probe, key)
    keyed = keyed.withColumns(
        {
            word: pmod(f"{probe}.high", lit(n_words)),
            probe: _bloom_mask(col(f"{probe}.low")),
        }
    )
    joined = keyed.join(broadcast(bloom_filter), word, "left")
    may_match = col(bits).bitwiseAND(col(probe)).eqNullSafe(col(probe))
    return joined.filter(may_match).drop(word, bits, probe), joined.filter(
        ~may_match
    ).drop(word, bits, probe)


def join_sparse_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Join like `join_results`, optimized for materialized `results` that match few rows."""
    candidates, unmatched = split_by_bloom_filter(df, key, results)
    null_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in results.drop("key").schema
    }
    return (
        unmatched.drop(*null_columns)
        .withColumns(null_columns)
        .union(join_results(candidates, key, results))
    )


def _bloom_mask(key_hash: Column) -> Column:
    """Build a key's bit mask, using the lowest `BITS_PER_KEY` six-bit chunks of its hash as bit positions."""
    positions = (
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
