"""Load stopwords and the stem dictionary from text files or DataFrames of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    get,
    max_by,
    monotonically_increasing_id,
    struct,
)

from nearkin.functions.text import tokens


def parse_stopwords(lines: DataFrame) -> DataFrame:
    """Parse (line) into (word, n_lines). Each non-empty line is one entry, without trimming or lowercasing."""
    return (
        lines.filter(col("line") != "")
        .groupBy(col("line").alias("word"))
        .agg(count("*").alias("n_lines"))
    )


def parse_stems(lines: DataFrame) -> DataFrame:
    """Parse (line_no, line) into (word, stem, n_lines) using the first two tokens, keeping each word's last stem."""
    line_tokens = tokens("line")
    return (
        lines.select(
            "line_no",
            get(line_tokens, 0).alias("word"),
            get(line_tokens, 1).alias("stem"),
        )
        .filter(col("stem").isNotNull())
        .groupBy("word")
        .agg(max_by("stem", "line_no").alias("stem"), count("*").alias("n_lines"))
    )


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read stopwords from a text file with any line endings."""
    return parse_stopwords(spark.read.text(path).toDF("line"))


def read_stem_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read the stem dictionary from one or more text files, ordered by file path."""
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return parse_stems(
        spark.read.text(path).select(
            position.alias("line_no"), col("value").alias("line")
        )
    )
