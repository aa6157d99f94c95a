"""Strict decoding of JSON Lines into fixed string schemas.

Spark's JSON parser normalizes numbers (`4.50` becomes `4.5`), coerces objects to strings and ignores
trailing content after the first record. Two preprocessing steps address these problems without
leaving the JVM:

* Every key and scalar is encoded as a tagged string (`"x"` as `"=x"`, `4.50` as `"4.50="`), so scalars are
  preserved verbatim and only objects and arrays can start with a bracket.
* The line is wrapped in an array and followed by a sentinel, which is the second element only if the line
  contains exactly one value. Input cannot spoof the sentinel, because all of its keys are tagged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from nearkin.functions.planning import evaluate_once
from nearkin.sources.files import is_within_folder
from nearkin.sources.sinks import write_table
from nearkin.sources.tables import (
    BUSINESS_FIELDS,
    REVIEW_FIELDS,
    repartition_small_scan,
)
from nearkin.sources.workspace import materialize

# The closing quote is optional so that a truncated line is scanned only once; it remains invalid.
JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"?'
JSON_LITERAL = r"(true|false|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\n\r]*+[,\]}])"
PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
OUTCOMES = BLANK, MALFORMED, NESTED_FIELD, GOOD = (
    "blank",
    "malformed",
    "nested_field",
    "good",
)


def decode_lines(
    lines_df: DataFrame,
    fields: Sequence[str],
    *,
    labels: Sequence[str] = (),
    flags: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Parse the JSON `line` column, adding `is_good` and one string column per field.

    A line is valid if it is exactly one standard JSON object and none of `fields` contains an object or array.
    Invalid lines produce nulls, or fail the job if `strict` is set. `labels` are extra fields that do not affect
    validity and are null unless they contain a non-empty string. `flags` work the same way for booleans.
    """
    parsed_df = _parse_lines(lines_df, fields, [*labels, *flags]).withColumn(
        "is_good", col("outcome") == GOOD
    )
    if strict:
        error_message = concat_ws(" ", lit("bad JSON line:"), "line")
        parsed_df = parsed_df.filter(
            assert_true(col("is_good"), error_message).isNull()
        )
    record = col("_record")
    return parsed_df.select(
        *lines_df.columns,
        "is_good",
        *(
            when(col("is_good"), _untag_value(record[f"={name}"])).alias(name)
            for name in fields
        ),
        *(
            when(col("is_good"), _parse_label(record[f"={name}"])).alias(name)
            for name in labels
        ),
        *(
            when(col("is_good"), _parse_flag(record[f"={name}"])).alias(name)
            for name in flags
        ),
    )


def classify_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add an `outcome` column: `good` (see `decode_lines`), `blank`, `malformed` or `nested_field`."""
    return _parse_lines(lines_df, fields).select(*lines_df.columns, "outcome")


def _parse_lines(
    lines_df: DataFrame, fields: Sequence[str], labels: Sequence[str] = ()
) -> DataFrame:
    """Parse each line, adding a `_record` struct of tagged values and the validation `outcome`."""
    record_schema = ", ".join(f"`={name}`: string" for name in (*fields, *labels))
    tagged = regexp_replace("line", f"(?s){JSON_STRING}|{JSON_LITERAL}", '"$2=$1"')
    wrapped = concat(lit('{"items":['), tagged, lit(',{"end":true}]}'))
    parsed = from_json(
        wrapped,
        f"items array<struct<{record_schema}, end: boolean>>, error string",
        PARSER_OPTIONS,
    )

    items = col("_parsed.items")
    record = get(items, 0)
    is_single_object = (
        col("_parsed.error").isNull()
        & record.isNotNull()
        & get(items, 1)["end"].isNotNull()
    )
    is_flat = reduce(and_, (_is_scalar(record[f"={name}"]) for name in fields))
    outcome = (
        when(is_single_object, when(is_flat, GOOD).otherwise(NESTED_FIELD))
        .when(col("line").rlike(r"[^ \t]"), MALFORMED)
        .otherwise(BLANK)
    )
    return (
        lines_df.withColumn("_parsed", evaluate_once(parsed))
        .withColumn("outcome", evaluate_once(outcome))
        .withColumn("_record", record)
    )


def _is_scalar(value: Column) -> Column:
    return value.isNull() | ~(value.startswith("{") | value.startswith("["))


def _untag_value(value: Column) -> Column:
    return when(value.startswith("="), substr(value, lit(2))).otherwise(
        substring_index(value, "=", 1)
    )


def _parse_label(value: Column) -> Column:
    return when(value.startswith("=") & (value != "="), substr(value, lit(2)))


def _parse_flag(value: Column) -> Column:
    return when(value.isin("true=", "false="), value == "true=")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` into a single `line` column."""
    return repartition_small_scan(spark.read.text(path).toDF("line"))


def read_records(
    spark: SparkSession, path: str, fields: Sequence[str], quarantine: str | None = None
) -> DataFrame:
    """Read JSON Lines records as string columns, without silently dropping any line.

    Invalid lines fail the job unless a `quarantine` path is given, in which case they are written there as a table.
    """
    if quarantine is None:
        return decode_lines(read_lines(spark, path), fields, strict=True).select(
            *fields
        )
    if is_within_folder(spark, path, quarantine):
        raise ValueError(
            f"{path} lies in the quarantine table, whose contents would be replaced"
        )
    decoded_df = decode_lines(read_lines(spark, path), fields)
    decoded_df = materialize(
        decoded_df.withColumn("line", when(~col("is_good"), col("line")))
    )
    write_table(decoded_df.filter("NOT is_good").select("line"), quarantine)
    return decoded_df.filter("is_good").select(*fields)


def read_reviews(
    spark: SparkSession, path: str, *, quarantine_path: str | None = None
) -> DataFrame:
    """Read reviews as nine string columns.

    Invalid lines fail the job, or are written to `<quarantine_path>/reviews` if `quarantine_path` is set.
    """
    return read_records(
        spark, path, REVIEW_FIELDS, quarantine_path and f"{quarantine_path}/reviews"
    )


def read_businesses(
    spark: SparkSession, path: str, *, quarantine_path: str | None = None
) -> DataFrame:
    """Read business listings as five string columns.

    Invalid lines fail the job, or are written to `<quarantine_path>/businesses` if `quarantine_path` is set.
    """
    return read_records(
        spark,
        path,
        BUSINESS_FIELDS,
        quarantine_path and f"{quarantine_path}/businesses",
    )
