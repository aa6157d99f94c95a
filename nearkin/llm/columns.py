"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    isnull,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words in order, returning an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def utf8_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of a text, or 0 for null."""
    return octet_length(null_to_empty(text)).cast("bigint")


def digest(*values: Column | str) -> Column:
    """Hash the values into a 128-bit join or grouping key that is never null and distinguishes nulls from values."""
    null_flags = [isnull(value) for value in values]
    hashes = struct(
        *(xxhash64(lit(salt), *null_flags, *values) for salt in ("high", "low"))
    )
    # Match the nullable type of a stored digest. Otherwise joining to one would cast the key and add a shuffle.
    return hashes.cast("struct<high: bigint, low: bigint>")


def uniform(*values: Column) -> Column:
    """Hash the values to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than once per element inside an array function."""
    return transform(array(value), lambda bound: body(bound))[0]


def powers_of_two(length: Column) -> Column:
    """Return enough powers of two (1, 2, 4, ...) to sum to at least `length`."""
    exponents = sequence(lit(0), F.length(F.bin(length)) - 1)
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers in O(n log n); appending would take O(n²)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        numbers,
        lambda initial: aggregate(powers_of_two(size(initial)), initial, scan_step),
    )
