"""Heuristic quality rules, run as a short-circuit cascade in the JVM.

A document is dropped by the first rule that rejects it, and later rules are skipped. The cheapest order runs the
rules with the most rejections per unit of cost first (Hellerstein and Stonebraker, 1993), so rejection rate and cost
are measured on a sample. The sample affects only the rule order, never which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    isnull,
    java_method,
    length,
    lit,
    percentile_approx,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from nearkin.llm.columns import WORD_PATTERN, let, null_to_empty, split_words
from nearkin.llm.frames import with_struct_fields

SAMPLE_SIZE = 2_000
WINDOW_WORDS = 3

Measure = Callable[[str], Column]


def _count_characters(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate key. Items with equal keys must be adjacent when sorted."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), select_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as packed integers, with a hash in the high bits and the position in the low bits. The
    few with duplicate hashes are then sorted by their text to rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    start_words = F.slice(words, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))
    packed_ngrams = transform(
        start_words, lambda _, start: shiftleft(xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = _find_duplicates(packed_ngrams, lambda packed: shiftright(packed, 32))
    duplicates = _find_duplicates(
        transform(candidates, unpack_ngram), lambda ngram: ngram["window"]
    )
    covered_positions = transform(
        duplicates,
        lambda ngram: sequence(ngram["start"], ngram["start"] + WINDOW_WORDS - 1),
    )
    return size(array_distinct(flatten(covered_positions)))


# Document measures available to rules, as functions of the text and its words. Lines without words are ignored.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda _, words: size(words),
    "word_chars": lambda _, words: length(array_join(words, "")),
    "n_symbols": lambda text, _: _count_characters(text, "[#*$%&|<>]"),
    "n_letters": lambda text, _: _count_characters(text, r"[\p{L}\p{M}]"),
    "n_capitals": lambda text, _: _count_characters(text, r"\p{Lu}"),
    "n_lines": lambda text, _: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, _: let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    ),
    "n_repeat_words": lambda _, words: _count_repeated_words(words),
}


@dataclass(frozen=True)
class Rule:
    """A named quality check. `rejects` receives a function that looks up `text` or any of the `MEASURES` by name."""

    name: str
    rejects: Callable[[Measure], Column]


def max_ratio_rule(
    name: str, numerator: str, denominator: str, max_percent: int
) -> Rule:
    """Build a rule that rejects a document if the `numerator` measure exceeds `max_percent` percent of `denominator`."""
    return Rule(
        name,
        lambda measure: 100 * measure(numerator) > max_percent * measure(denominator),
    )


TOO_SHORT = Rule("too_short", lambda measure: measure("n_words") < 50)
REPETITIVE = max_ratio_rule("repetitive", "n_repeat_words", "n_words", 50)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    max_ratio_rule("many_symbols", "n_symbols", "n_words", 10),
    max_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 50),
    max_ratio_rule("shouting", "n_capitals", "word_chars", 40),
    max_ratio_rule("few_letters", "word_chars", "n_letters", 200),
    max_ratio_rule("short_words", "n_words", "word_chars", 50),
    max_ratio_rule("long_words", "word_chars", "n_words", 2_000),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and median time per document, measured on the sample."""

    rule: Rule
    rejection: float
    nanoseconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejection / max(self.nanoseconds, 1.0)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text_column: str = "text",
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add `kept`, true if the document passes all rules, and `failed_rule`, the first rule that rejects it.

    The `MEASURES` listed in `report` are also added for every document and are reused by the rules. If several rules
    would reject a document, which one is reported depends on the measured rule order.

    Null text is treated as empty, and a rule that evaluates to null does not reject. The cost is O(n log n) in the
    text length. Rows are evaluated independently, so duplicates are preserved and empty input gives empty output.
    Existing columns with the output names are replaced.
    """
    ordered_rules = [
        estimate.rule
        for estimate in order_rules(
            docs, rules, text_column=text_column, sample_size=sample_size
        )
    ]
    text = null_to_empty(text_column)

    def evaluate_document(words: Column) -> Column:
        compute_measure = _make_measure_lookup(text, words)

        def add_failed_rule(reported_measures: Column) -> Column:
            def get_measure(name: str) -> Column:
                return (
                    reported_measures[name] if name in report else compute_measure(name)
                )

            # coalesce short-circuits: Spark evaluates its arguments in order and stops at the first non-null value.
            failures = [
                when(rule.rejects(get_measure), rule.name) for rule in ordered_rules
            ]
            return reported_measures.withField(
                "failed_rule", coalesce(*failures, lit(None).cast("string"))
            )

        return let(
            struct(*(compute_measure(name).alias(name) for name in report)),
            add_failed_rule,
        )

    return with_struct_fields(
        docs, let(split_words(text), evaluate_document)
    ).withColumn("kept", isnull("failed_rule"))


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text_column: str = "text",
    sample_size: int = SAMPLE_SIZE,
) -> list[RuleEstimate]:
    """Profile the rules on about `sample_size` random documents and sort by descending rejection rate per unit of cost.

    Ties, such as rules that reject nothing, are broken by lowest cost. Empty input preserves the original order.
    """
    fraction = min(1.0, sample_size / (docs.count() or 1))
    sample = docs.select(null_to_empty(text_column).alias("text")).sample(
        fraction, seed=0
    )
    nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    def time_rules(doc: Column) -> Column:
        get_measure = _make_measure_lookup(doc["text"], doc["words"])
        return array(
            *(
                array(nano_time, rule.rejects(get_measure).cast("bigint"), nano_time)
                for rule in rules
            )
        )

    trials = sample.select(
        let(struct("text", split_words("text").alias("words")), time_rules).alias(
            "trials"
        )
    )
    start, rejected, end = (col("trial")[i] for i in range(3))
    rule_stats = (
        trials.select(
            posexplode(col("trials").cast("array<array<bigint>>")).alias(
                "rule", "trial"
            )
        )
        .groupBy("rule")
        .agg(avg(coalesce(rejected, lit(0))), percentile_approx(end - start, 0.5))
    )
    stats_by_index = {index: stats for index, *stats in rule_stats.collect()}
    estimates = [
        RuleEstimate(rule, *stats_by_index.get(index, (0.0, 0.0)))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        estimates,
        key=lambda estimate: (-estimate.rejection_per_cost, estimate.nanoseconds),
    )


def _make_measure_lookup(text: Column, words: Column) -> Measure:
    return lambda name: (
        text if name == "text" else MEASURES[name](text, words).cast("bigint")
    )
