"""PII detection and redaction using bootstrapped context patterns, run in the JVM.

Validated email addresses, IP addresses, card numbers and phone numbers serve as seeds. The words around them form
context patterns, such as `reach me _`. Patterns and the identifier-like strings they occur with form a bipartite
graph that is scored iteratively (Agichtein and Gravano, 2000): a pattern is trusted if most of its strings are known
identifiers, and the remaining strings of a trusted pattern then become known identifiers too. This detects
identifiers that have no fixed format, such as customer numbers or phone numbers without a country code.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    decode,
    element_at,
    encode,
    explode,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from nearkin.functions.planning import evaluate_once
from nearkin.llm.columns import digest, let, prefix_scan
from nearkin.llm.screening import join_sparse_results
from nearkin.operators.joins import lookup_join
from nearkin.sources.workspace import materialize_as_table

IDENTIFIER_KIND = "identifier"
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
# Every seed and candidate contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"
# A candidate is a run of six or more ASCII letters, digits and separators that includes a digit or @.
CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9_@.+/-])(?=[A-Za-z_.+/-]*+[0-9@])[A-Za-z0-9_@.+/-]{5,}[A-Za-z0-9]"
)
OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Size of the context window on each side of a match, in characters.
CONTEXT_CHARS = 48
# UTF-32 uses four bytes per character, so a substring can be located without scanning from the start of the text.
WIDE = "UTF-32"
WIDE_BYTES = 4
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        terms = transform(
            reversed_digits,
            lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit),
        )
        return length(digits).between(14, 19) & (
            aggregate(terms, lit(0), lambda a, b: a + b) % 10 == 0
        )

    return let(_extract_digits(value), passes_luhn)


# The (regex, validator) for each kind of seed. Using possessive quantifiers, and matching only from the start of a
# character run or the end of the previous match, keeps the search linear even on very long texts.
FORMATS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}$"),
    ),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
}
KINDS = (*FORMATS, IDENTIFIER_KIND)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern is trusted if it has at least `min_support` distinct known identifiers and a mean confidence of at least
    `min_confidence`. Each of the `iterations` can propagate confidence one step further from the seeds.
    """

    iterations: int = 3
    min_support: int = 5
    min_confidence: float = 0.75


def detect_pii(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add `spans`, the (kind, start, end) of each PII match, sorted by start and then in `KINDS` order.

    Offsets are zero-based and count code points, and ends are exclusive. Matches of the same format do not overlap,
    but matches of different formats may. Spans found by context patterns have the kind `identifier` and never overlap
    other spans.

    Null or empty texts have no spans, and long texts are searched in full. Ids may be null or duplicated; they only
    spread duplicate texts across shuffle partitions. Duplicates get the same spans and do not increase a pattern's
    support. Empty input gives empty output, and an existing `spans` column is replaced.
    """
    key = digest(id_column, text_column)
    mentions = materialize_as_table(
        _extract_mentions(docs.select(key, text_column).toDF("key", "text"))
    )
    is_seed = col("rank") < len(FORMATS)
    occurrences = mentions.withColumn("pattern", explode("patterns"))
    trusted_patterns = find_trusted_patterns(
        occurrences.select("instance", "pattern"), mentions.filter(is_seed), bootstrap
    )
    context_matches = lookup_join(
        occurrences.filter(~is_seed), trusted_patterns, ["pattern"], "left_semi"
    )

    span_columns = ["key", struct("start", "rank", "end").alias("span")]
    detections = (
        mentions.filter(is_seed)
        .select(*span_columns)
        .union(context_matches.select(*span_columns))
    )
    spans = transform(
        sort_array(collect_set("span")),
        lambda span: struct(lit(list(KINDS))[span["rank"]], span["start"], span["end"]),
    )
    spans_by_key = materialize_as_table(
        detections.groupBy("key").agg(spans.cast(SPANS_TYPE).alias("spans"))
    )
    docs_with_spans = join_sparse_results(docs, key, spans_by_key)
    return docs_with_spans.withColumn(
        "spans", coalesce("spans", array().cast(SPANS_TYPE))
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`. Null text stays null."""
    return _replace_spans(
        text, spans, lambda span, _: concat(lit("["), upper(span["kind"]), lit("]"))
    )


def find_trusted_patterns(
    occurrences: DataFrame,
    seeds: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return (pattern, confidence) for the trusted patterns, given (instance, pattern) edges and seed instances.

    Seeds have confidence 1, and other instances take the highest confidence among their trusted patterns. A pattern's
    confidence is the mean over its instances, smoothed with one extra unknown instance to avoid overconfidence on
    small samples.
    """
    if bootstrap.iterations < 1:
        raise ValueError("bootstrapping takes at least one iteration")
    edges = materialize_as_table(occurrences.distinct())
    seed_scores = seeds.select("instance", lit(1.0).alias("confidence"))
    instance_scores = seed_scores
    for _ in range(bootstrap.iterations):
        known_instances = instance_scores.groupBy("instance").agg(
            F.max("confidence").alias("confidence")
        )
        trusted_patterns = materialize_as_table(
            edges.join(known_instances, "instance", "left")
            .groupBy("pattern")
            .agg(
                count("confidence").alias("support"),
                (F.sum("confidence") / (count("*") + 1)).alias("confidence"),
            )
            .filter(
                (col("support") >= bootstrap.min_support)
                & (col("confidence") >= bootstrap.min_confidence)
            )
            .drop("support")
        )
        instance_scores = seed_scores.union(
            edges.join(trusted_patterns, "pattern").select("instance", "confidence")
        )
    return trusted_patterns


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return (key, start, rank, end, instance, patterns) for each seed and candidate. `instance` is a hashed value."""
    text = col("text")

    def find_seeds(
        rank: int, pattern: str, is_valid: Callable[[Column], Column]
    ) -> Column:
        return F.filter(
            _find_matches(text, pattern, rank), lambda match: is_valid(match["value"])
        )

    def to_mention(match: Column) -> Column:
        start, end = match["start"], match["end"]
        left_context = _fixed_width_substring(
            col("wide"), greatest(start - CONTEXT_CHARS, lit(0)), start
        )
        patterns = _context_patterns(
            left_context, _fixed_width_substring(col("wide"), end, end + CONTEXT_CHARS)
        )
        instance = xxhash64(lower(match["value"]))
        return (
            match.withField("instance", instance)
            .withField("patterns", patterns)
            .dropFields("value")
        )

    seeds = sort_array(
        concat(
            *(
                find_seeds(rank, *seed_format)
                for rank, seed_format in enumerate(FORMATS.values())
            )
        )
    )
    masked_text = _replace_spans(
        text, col("seeds"), lambda _, width: repeat(lit(" "), width)
    )
    candidates = let(
        masked_text,
        lambda masked: _find_matches(
            masked, CANDIDATE_PATTERN, KINDS.index(IDENTIFIER_KIND)
        ),
    )
    return (
        docs.filter(text.rlike(PREFILTER_PATTERN))
        .withColumn("seeds", evaluate_once(seeds))
        .withColumn("wide", evaluate_once(_encode_fixed_width(text)))
        .select("key", inline_outer(transform(concat("seeds", candidates), to_mention)))
        .filter(col("start").isNotNull())
    )


def _find_matches(text: Column, pattern: str, rank: int) -> Column:
    """Return (start, rank, end, value) for each regex match, deriving offsets from the gaps between matches."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(
            split(when(size(values) > 0, text).otherwise(""), pattern), 1, size(values)
        )
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)), add
        )
        return zip_with(ends, values, build_match)

    def build_match(end: Column, value: Column) -> Column:
        start = end - length(value)
        return struct(
            start.alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
            value.alias("value"),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _context_patterns(left_context: Column, right_context: Column) -> Column:
    """Build the patterns `b _`, `a b _` and `b _ c`, omitting any with a missing word.

    `a` and `b` are the last two words before the match, and `c` is the first word after it.
    """

    def build_patterns(context_words: Column) -> Column:
        a, b = (try_element_at(context_words[0], lit(-offset)) for offset in (2, 1))
        c = get(context_words[1], 0)
        base_pattern = concat(b, lit(" _"))
        return array_compact(
            array(
                base_pattern,
                concat(a, lit(" "), base_pattern),
                concat(base_pattern, lit(" "), c),
            )
        )

    return let(
        array(
            *(
                regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)
                for context in (left_context, right_context)
            )
        ),
        build_patterns,
    )


def _replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace spans sorted by start. `replacement` receives a span and its width excluding overlap with earlier spans."""

    def rewrite(bound: Column) -> Column:
        encoded = bound["wide"]
        running_max_ends = bound["reach"]

        def rewrite_segment(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(running_max_ends, i - 1), lit(0))
            start = greatest(span["start"], previous_end)
            segment = concat(
                _fixed_width_substring(encoded, previous_end, start),
                replacement(span, span["end"] - start),
            )
            return when(span["end"] > previous_end, segment)

        suffix = _fixed_width_substring(
            encoded, element_at(running_max_ends, -1), length(text)
        )
        return concat(array_join(transform(spans, rewrite_segment), ""), suffix)

    precomputed = struct(
        _encode_fixed_width(text).alias("wide"),
        prefix_scan(spans["end"], greatest).alias("reach"),
    )
    return when(size(spans) > 0, let(precomputed, rewrite)).otherwise(text)


def _encode_fixed_width(text: Column) -> Column:
    return encode(make_valid_utf8(text), WIDE)


def _fixed_width_substring(encoded: Column, start: Column, end: Column) -> Column:
    """Decode the characters in [start, end). A BOM is prepended so that a leading U+FEFF is not mistaken for one."""
    byte_slice = substring(encoded, start * WIDE_BYTES + 1, (end - start) * WIDE_BYTES)
    return decode(concat(lit(BYTE_ORDER_MARK), byte_slice), WIDE)
