"""Tests for tokenization, stopword and stem lists, and strict parsing of string fields."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearkin import Lexicon, read_stem_dictionary, read_stopwords
from nearkin.functions import fields
from nearkin.functions.text import tokens
from nearkin.operators.cleaning import preprocess_reviews, with_term_lists
from nearkin.plans.ingest import list_words
from tests.brute_force import clean, tokenize
from tests.compare import assert_rows_equal

# Each case is (input text, expected tokens, expected letter-only tokens).
CASES = [
    ("Great PIZZA!!!", ["great", "pizza"], ["great", "pizza"]),
    ("don't wi-fi b2b", ["don't", "wi-fi", "b2b"], []),
    ("café naïve éclair", ["caf", "naïve", "clair"], ["caf", "naïve", "clair"]),
    ("5star $20 ...", ["star"], ["star"]),
    ("good,cheap", ["good,cheap"], []),
    ("a\tb\r\nc\fd", ["a", "b", "c", "d"], ["a", "b", "c", "d"]),
    ("a\x0bb", ["a\x0bb"], []),
    ("a\xa0b", ["a\xa0b"], []),
    ("寿司 a寿b", ["a寿b"], ["a寿b"]),
    ("a\U0001d4b6b", ["a\U0001d4b6b"], []),
    ("", [], []),
    (None, [], []),
]


def test_extracts_tokens_and_letter_only_terms(spark):
    texts_df = spark.createDataFrame(
        [(i, case[0]) for i, case in enumerate(CASES)], "id int, text string"
    )
    result_df = texts_df.select("id", tokens("text")).join(
        with_term_lists(texts_df, Lexicon()), "id"
    )
    assert_rows_equal(result_df, [(i, *case[1:]) for i, case in enumerate(CASES)])


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("abZ ß\t\n\x0b'-1éİK\u2028😺"), min_size=30, max_size=30))
def test_tokens_match_reference_tokenizer(spark, texts):
    texts_df = spark.createDataFrame([(texts,)], "texts array<string>").selectExpr(
        "explode(texts) AS text"
    )
    assert [row[0] for row in texts_df.select(tokens("text")).collect()] == [
        tokenize(text) for text in texts
    ]


def test_cleans_long_text_without_truncation(spark):
    text = "word " * 200_000 + "x" * 100_000 + "!" * 100_000 + " last"
    counts_df = (
        preprocess_reviews(spark.createDataFrame([(text,)], "text string"), Lexicon())
        .groupBy("term")
        .count()
    )
    assert_rows_equal(counts_df, [("word", 200_000), ("x" * 100_000, 1), ("last", 1)])


def test_stems_are_not_filtered_or_stemmed_again(spark):
    stopwords = {"the", "Pasta"}
    stems = {
        "thee": "the",
        "wifi": "wi-fi",
        "ovens": "oven",
        "oven": "stove",
        "the": "x",
    }
    lexicon = Lexicon(
        spark.createDataFrame([(word,) for word in stopwords], "word string"),
        spark.createDataFrame(list(stems.items()), "word string, stem string"),
    )
    text = "The thee WIFI ovens Pasta"
    assert clean(text, stopwords, stems) == ["the", "wi-fi", "oven", "pasta"]
    input_df = spark.createDataFrame([(1, text)], "id int, text string")
    assert_rows_equal(
        with_term_lists(input_df, lexicon), [(1, ["the", "wi-fi", "oven", "pasta"])]
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_word_lists_from_files(spark, tmp_path, ending):
    stopword_lines = ["the", "Don't", " padded", "", "the", "last"]
    stem_lines = [
        "pizzas pie",
        "",
        "alone",
        '17 "Rolls", ROLL (plural)',
        "pizzas\tpizza",
    ]
    (tmp_path / "stop.txt").write_bytes(ending.join(stopword_lines).encode())
    (tmp_path / "stems.txt").write_bytes(ending.join(stem_lines).encode())
    expected = [
        *[
            ("stop", word, None, n)
            for word, n in [("the", 2), ("Don't", 1), (" padded", 1), ("last", 1)]
        ],
        ("stem", "pizzas", "pizza", 2),
        ("stem", "rolls", "roll", 1),
    ]
    assert_rows_equal(
        list_words(spark, f"{tmp_path}/stop.txt", f"{tmp_path}/stems.txt"), expected
    )
    assert read_stopwords(spark, f"{tmp_path}/stop.txt").columns == ["word", "n_lines"]


def test_keeps_last_stem_across_input_splits(spark, tmp_path):
    (tmp_path / "stems.txt").write_text("word early\n" * 500 + "word final\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "512")
    assert_rows_equal(
        read_stem_dictionary(session, f"{tmp_path}/stems.txt"), [("word", "final", 501)]
    )


@pytest.mark.parametrize(
    ("reading", "valid", "invalid"),
    [
        (
            fields.parse_review_stars,
            {"1": 1, "5": 5},
            ["0", "3.5", "5\n", " 5", "n/a", "٣"],
        ),
        (
            fields.parse_listing_stars,
            {"4": 4.0, "5.9": 5.9},
            ["0.5", "4.", "4.55", "NaN"],
        ),
        (
            fields.parse_count,
            {"007": 7, "999999999": 999_999_999},
            ["-1", "1000000000", "1e3"],
        ),
        (
            fields.parse_date,
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2020-2-9", "0000-01-01", "2020-02-29 "],
        ),
        (fields.normalize_city, {" New TOWN ": "new town", "\tTab": "\ttab"}, ["  "]),
    ],
)
def test_strict_field_parsing(spark, reading, valid, invalid):
    expected = valid | dict.fromkeys([*invalid, "", None])
    values_df = spark.createDataFrame([(value,) for value in expected], "value string")
    assert dict(values_df.select("value", reading("value")).collect()) == expected


def test_converts_timestamps_to_utc_dates(spark):
    input_df = spark.createDataFrame(
        [(datetime(2024, 1, 1, 23, 59, 59, 999_999, timezone.utc),)], "at timestamp"
    )
    assert input_df.select(fields.to_utc_date("at")).first()[0] == date(2024, 1, 1)
