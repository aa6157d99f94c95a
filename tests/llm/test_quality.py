"""Tests for quality metrics, filter rules and rule evaluation order."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, lit, repeat, sha2

from nearkin.llm.quality import RULES, Rule, apply_rules, order_rules
from tests.compare import assert_rows_equal
from tests.llm.brute_force import compute_base_metrics
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    create_edge_case_df,
    make_edge_case_rows,
    generate_text,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab#  \n", k=length)) for length in range(150)]
    docs_df = create_edge_case_df(spark, texts)
    result_df = apply_rules(docs_df, report=BASE_METRIC_COLUMNS)
    assert_rows_equal(
        result_df.select("doc_id", *BASE_METRIC_COLUMNS),
        [
            (doc_id, *compute_base_metrics(text))
            for doc_id, text in make_edge_case_rows(texts)
        ],
    )
    assert_columns_preserved(
        result_df, docs_df, [*BASE_METRIC_COLUMNS, "kept", "failed_rule"]
    )


def test_each_rule_rejects_low_quality_text_and_keeps_clean_text(spark):
    bad_text_by_rule = {
        "too_short": generate_text(1, 49),
        "repetitive": f"{generate_text(2, 40)} {generate_text(2, 40)}",
        "many_symbols": generate_text(3).replace(" ", "# "),
        "repeated_lines": generate_text(4) + "\nmenu" * 12,
        "shouting": generate_text(5).upper(),
        "few_letters": " ".join(str(number**3) for number in range(100, 200)),
        "short_words": " ".join(
            random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=80)
        ),
        "long_words": generate_text(6, 600).replace(" ", ""),
    }
    assert bad_text_by_rule.keys() == {rule.name for rule in RULES}
    texts = [
        *bad_text_by_rule.values(),
        None,
        generate_text(7, 50),
        generate_text(8, language="cc"),
    ]
    expected = [(name, False) for name in [*bad_text_by_rule, "too_short"]] + [
        (None, True)
    ] * 2
    result_df = apply_rules(documents(spark, texts)).select(
        "doc_id", "failed_rule", "kept"
    )
    assert_rows_equal(
        result_df, [(doc_id, *outcome) for doc_id, outcome in enumerate(expected)]
    )


def test_orders_rules_by_rejection_rate_per_cost(spark):
    def expensive_predicate(get_metric):
        return F.length(sha2(repeat(get_metric("text"), 2_000), 512)) > 0

    rules = [
        Rule("never", lambda get_metric: get_metric("n_words") < 0),
        Rule("always, but slowly", expensive_predicate),
        Rule("half, and fast", lambda get_metric: get_metric("n_words") % 2 == 0),
    ]
    estimates = order_rules(
        documents(spark, [generate_text(seed, 100 + seed) for seed in range(100)]),
        rules,
    )
    assert [(estimate.rule, estimate.rejection) for estimate in estimates] == list(
        zip(rules[::-1], [0.5, 1.0, 0.0])
    )


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        Rule("empty", lambda get_metric: get_metric("n_words") == 0),
        Rule(
            "fragile",
            lambda get_metric: assert_true(get_metric("n_words") > 0).isNotNull(),
        ),
        Rule("undecided", lambda get_metric: lit(None).cast("boolean")),
    ]
    result_df = apply_rules(documents(spark, ["", "word"]), rules, sample_size=0)
    assert_rows_equal(
        result_df.select("text", "failed_rule"), [("", "empty"), ("word", None)]
    )


def test_handles_empty_input_and_empty_rule_list(spark):
    assert apply_rules(documents(spark, [])).isEmpty()
    assert_rows_equal(
        apply_rules(documents(spark, [None]), []).select("kept"), [(True,)]
    )
