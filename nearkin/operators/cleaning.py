"""Text preprocessing: tokenize, remove stop words, keep alphabetic tokens and stem. None of these steps shuffles."""

from __future__ import annotations

from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    isnull,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from nearkin.functions.text import is_alphabetic, tokens
from nearkin.operators.joins import Lookup


class Lexicon:
    """A stop word list (word) and a stem dictionary (word, stem), with one row per word. Both are optional."""

    def __init__(
        self, stopwords: DataFrame | None = None, stems: DataFrame | None = None
    ):
        self.stopwords = stopwords
        self.stems = stems

    @cached_property
    def stop_lookup(self) -> Lookup | None:
        """Lookup table of (term, is_stop), or None if there is no stop word list."""
        return self._by_term(self.stopwords, lit(True).alias("is_stop"))

    @cached_property
    def stem_lookup(self) -> Lookup | None:
        """Lookup table of (term, stem), or None if there is no stem dictionary."""
        return self._by_term(self.stems, col("stem"))

    @staticmethod
    def _by_term(words: DataFrame | None, value: Column) -> Lookup | None:
        if words is None:
            return None
        return Lookup.stored(words.select(col("word").alias("term"), value), ["term"])


def english_stopwords(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words."""
    words = sorted(set(StopWordsRemover.loadDefaultStopWords("english")))
    return spark.range(1).select(explode(lit(words)).alias("word"))


def tokenize(rows: DataFrame, text: str = "text") -> DataFrame:
    """Explode each text into one row per token, replacing the text column with `term`."""
    return rows.withColumn("term", explode(tokens(text))).drop(text)


def remove_stopwords(terms: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Drop rows whose term is a stop word."""
    return (
        lexicon.stop_lookup.join(terms, "left_anti").select(*terms.columns)
        if lexicon.stop_lookup
        else terms
    )


def filter_alphabetic(terms: DataFrame) -> DataFrame:
    """Drop rows whose term contains non-alphabetic characters."""
    return terms.filter(is_alphabetic("term"))


def stem_terms(terms: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace each term found in the dictionary with its stem. The lookup is not recursive."""
    if lexicon.stem_lookup is None:
        return terms
    return (
        lexicon.stem_lookup.join(terms, "left")
        .withColumn("term", coalesce("stem", "term"))
        .select(*terms.columns)
    )


def preprocess_reviews(
    rows: DataFrame, lexicon: Lexicon, text: str = "text"
) -> DataFrame:
    """Return one row per term occurrence. Stemming runs last, so a stem is kept even if it is a stop word."""
    return stem_terms(
        filter_alphabetic(remove_stopwords(tokenize(rows, text), lexicon)), lexicon
    )


def terms_with_sentinels(
    rows: DataFrame, lexicon: Lexicon, text: str = "text"
) -> DataFrame:
    """Return the rows of `preprocess_reviews` plus one null-term sentinel per text, so texts can be counted too."""
    terms = rows.withColumn(
        "term", explode(concat(array(lit(None).cast("string")), tokens(text)))
    ).drop(text)
    return stem_terms(
        remove_stopwords(terms, lexicon).filter(isnull("term") | is_alphabetic("term")),
        lexicon,
    )


def trace_cleaning(rows: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Clean text without dropping tokens: add (position, token, is_stop, term) with one row per token.

    `term` is null where cleaning removes the token. A text without tokens keeps one row with a null position.
    """
    traced = rows.select(
        "*", posexplode_outer(tokens(text)).alias("position", "term")
    ).drop(text)
    if lexicon.stop_lookup:
        traced = lexicon.stop_lookup.join(traced, "left").fillna({"is_stop": False})
    else:
        traced = traced.withColumn("is_stop", lit(False))
    valid_term = when(~col("is_stop") & is_alphabetic("term"), col("term"))
    return stem_terms(
        traced.withColumns({"token": col("term"), "term": valid_term}), lexicon
    )


def is_first_row_of_text() -> Column:
    """Return a predicate matching exactly one row per text in the output of `trace_cleaning`."""
    return coalesce("position", lit(0)) == 0


def with_term_lists(rows: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Replace the text column with `terms`, an array of its terms in text order. Input rows must be distinct."""
    positioned_term = when(col("term").isNotNull(), struct("position", "term"))
    return (
        trace_cleaning(rows, lexicon, text)
        .filter(col("term").isNotNull() | is_first_row_of_text())
        .groupBy(*(name for name in rows.columns if name != text))
        .agg(sort_array(collect_list(positioned_term))["term"].alias("terms"))
    )
