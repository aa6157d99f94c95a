"""Test data for the corpus operators. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ka ri to mu na shi ko ya".split(),
    "bb": "sch ung keit ver ein ber ach lich".split(),
    "cc": "ли на ро ст ов ка ен то".split(),
}
# Names that collide with the operators' output and temporary columns, plus names that need quoting.
CLASHING_NAMES = (
    "_key _KEY_ _fields _bucket _rank _plan _copy _salt key row id node least size n bytes words weight count "
    "kept failed_rule n_words spans copies target shard slot score lang_pred n_tokens token_ids decoded "
    "_findings _text item_id item_ids n_hit clean_text rank groups n_a count_sum "
    "fingerprint component_id n_links host path rule verdict a.b a`b"
).split()


def generate_text(seed: int, n_words: int = 80, language: str = "aa") -> str:
    """Generate random text in a synthetic language, with ten words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 10]) for start in range(0, n_words, 10)
    )


def generate_unspaced_texts() -> list[str]:
    """Generate distinct CJK texts that contain no spaces."""
    rng = random.Random(0)
    return [
        "".join(map(chr, rng.choices(range(0x4E00, 0x5E00), k=400)))
        for _ in range(2_000)
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\tthree",
    "  leading and trailing  ",
    "ÉCOLE İstanbul ß ﬁ é 寿司 ภาษาไทย \U0001f63a\U0001d4b6",
    "no\xa0break wide\x85next \x1c!\x1f \u180e \u200b \ufeff \x00 \ufffd",
    "<s> </s> <unk> <0x41> ▁mark▁▁ <|endoftext|> a  <|endoftext|><|endoftext|>b <|endof",
    "it's I'LL don't 'd 1234567 3.14 ... --- a\r\n\r\n  b\n\n\nc",
    " " * 70 + "x" + " " * 33,
    "12 34 !?",
    "same line\nsame line\n\n \n \nsame line \nsame line",
    "a b c a b c a b d a b",
    "a" * 30_000,
    generate_text(0, 30_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def make_edge_case_rows(texts: Iterable[str | None] = ()) -> list[tuple]:
    """Return (doc_id, text) rows for the given and edge-case texts, plus duplicate rows, a duplicate id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], 1))
    return [
        *rows,
        *[(9_000, generate_text(1))] * 3,
        (9_000, generate_text(2)),
        (None, generate_text(1)),
        (None, generate_text(3)),
        (None, None),
    ]


def create_edge_case_df(
    spark: SparkSession, texts: Iterable[str | None] = ()
) -> DataFrame:
    """Create a DataFrame from `make_edge_case_rows`, with extra columns to test name collisions."""
    return add_clashing_columns(
        spark.createDataFrame(make_edge_case_rows(texts), "doc_id bigint, text string")
    )


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def assert_columns_preserved(
    result_df: DataFrame, input_df: DataFrame, added_columns: Iterable[str] = ()
) -> None:
    """Assert that input and added columns appear once each, and that pass-through clashing columns keep their values."""
    assert sorted(result_df.columns) == sorted({*input_df.columns, *added_columns})
    row = result_df.first()
    assert {row[name] for name in set(CLASHING_NAMES) - set(added_columns)} == {"mine"}
