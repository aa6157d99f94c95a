"""Tests for PII seed detection, bootstrapping and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from nearkin.llm.personal_data import (
    BootstrapConfig,
    detect_pii,
    redact_spans,
    find_trusted_patterns,
)
from tests.compare import assert_rows_equal
from tests.llm.brute_force import find_pii_spans
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    create_edge_case_df,
    make_edge_case_rows,
)

PII_EDGE_CASES = [
    "\U0001f63a é ann@mail.example, bob@mail.example+carl@b.example@c.example x@y",
    "1.2.3.4.5.6.7.8 256.1.1.1 0000255.0.00.1 1.2.3 9.1234.1.1.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 or 4111111111111111 1 and 4111  1111 1111 1111",
    "+1 (017) 555-0100. +1 555 +123456789012345678 +10.20.30.40.50 +30569309025904@fax.example",
]


def collect_spans(df):
    return [list(map(tuple, row["spans"])) for row in df.orderBy("doc_id").collect()]


def test_seed_spans_are_leftmost_valid_matches_per_format(spark):
    rng = random.Random(0)
    fragments = [
        *"0159...  -+@(a_é\U0001f63a",
        "255",
        "b.c",
        "1.2",
        "+1555",
        "4111111111111111",
    ]
    texts = PII_EDGE_CASES + [
        "".join(rng.choices(fragments, k=40)) for _ in range(1_500)
    ]
    docs_df = create_edge_case_df(spark, texts)
    pii_df = detect_pii(docs_df)
    seeds = [
        (row["doc_id"], [tuple(s) for s in row["spans"] if s["kind"] != "identifier"])
        for row in pii_df.collect()
    ]
    assert {span[0] for _, spans in seeds for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert_rows_equal(
        seeds,
        [(doc_id, find_pii_spans(text)) for doc_id, text in make_edge_case_rows(texts)],
    )
    assert_columns_preserved(pii_df, docs_df, ["spans"])


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "a" * 500_000 + " @",
        "1 " * 200_000,
        "1" * 400_000,
        "a@" + "b." * 100_000,
        "é a@b.example " * 20_000,
    ]
    email_spans = [("email", start + 2, start + 13) for start in range(0, 280_000, 14)]
    assert collect_spans(detect_pii(documents(spark, texts))) == [
        [],
        [],
        [],
        [("email", 0, 200_001)],
        email_spans,
    ]


@pytest.mark.parametrize("iterations", [1, 2])
def test_bootstrapping_finds_new_identifiers_from_seed_patterns(spark, iterations):
    texts = [
        *[f"my login user{i}@mail.example" for i in range(150)],
        *[f"my login AB-100{i}" for i in range(20)],
        *[f"our customer AB-100{i}" for i in range(20)],
        *[f"in version 10.4.{i}" for i in range(20)],
        *["in version 1.2.3.4"] * 100,
    ]
    cases = [
        "my login ZZ-9999 today",
        "our customer CD-2000.",
        "in version 11.0.77",
        "my login failed",
        "AB-1001",
    ]
    actual = collect_spans(
        detect_pii(
            documents(spark, cases + texts), bootstrap=BootstrapConfig(iterations)
        )
    )
    second_iteration_spans = [("identifier", 13, 20)] if iterations > 1 else []
    assert actual[:6] == [
        [("identifier", 9, 16)],
        second_iteration_spans,
        [],
        [],
        [],
        [("email", 9, 27)],
    ]


def test_redacts_overlapping_spans_and_preserves_other_text(spark):
    expected = {
        "\ufeff\U0001f63a ann@mail.example\ufeff or 10.0.0.1!": "\ufeff\U0001f63a [EMAIL]\ufeff or [IP]!",
        "+10.20.30.40.50 é": "[PHONE] é",
        "+1 017 555 0100@fax.example": "[PHONE][EMAIL]",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    pii_df = detect_pii(documents(spark, expected))
    assert_rows_equal(
        pii_df.select("text", redact_spans(col("text"), col("spans"))), expected.items()
    )


def test_handles_empty_input(spark):
    assert detect_pii(documents(spark, [])).isEmpty()


def test_pattern_scores_match_iterative_reference(spark):
    rng = random.Random(0)
    config = BootstrapConfig(iterations=3, min_support=3, min_confidence=0.35)
    instances = {
        pattern: set(rng.sample(range(pattern, pattern + 20), 8))
        for pattern in range(100)
    }
    seeds = dict.fromkeys(range(30), 1.0)
    confidence, trusted_counts = seeds, []
    for _ in range(config.iterations):
        scores = {
            pattern: [confidence[i] for i in ids if i in confidence]
            for pattern, ids in instances.items()
        }
        trusted = {
            pattern: sum(xs) / 9
            for pattern, xs in scores.items()
            if len(xs) >= 3 and sum(xs) / 9 >= 0.35
        }
        confidence = {
            i: trusted[p]
            for p in sorted(trusted, key=trusted.get)
            for i in instances[p]
        } | seeds
        trusted_counts.append(len(trusted))
    assert trusted_counts[0] < trusted_counts[-1] < len(instances)

    edges = [
        (instance, pattern) for pattern, ids in instances.items() for instance in ids
    ]
    edges = spark.createDataFrame(
        edges + edges[:200], "instance bigint, pattern bigint"
    )
    assert_rows_equal(
        find_trusted_patterns(edges, spark.range(30).toDF("instance"), config),
        trusted.items(),
    )
