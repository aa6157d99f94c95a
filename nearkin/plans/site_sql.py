"""Shared DuckDB common table expressions and helpers for the SQL equivalents of the jobs."""

from __future__ import annotations

from nearkin.sources.tables import BUSINESS_FIELDS, REVIEW_FIELDS

REVIEW_COLUMNS = ", ".join(REVIEW_FIELDS)
BUSINESS_COLUMNS = ", ".join(BUSINESS_FIELDS)
NON_LETTER = r"[\P{L}\x{10000}-\x{10FFFF}]"


def tokenize_sql(text_col: str) -> str:
    """Build SQL that tokenizes a column. Dotted capital I is special-cased because DuckDB's lower() drops the dot."""
    raw_tokens = rf"regexp_split_to_array(lower(replace(coalesce({text_col}, ''), 'İ', 'i' || chr(775))), '[ \t\n\r\f]+')"
    return f"list_filter([regexp_replace(p, '^[^a-z]+|[^a-z]+$', '', 'g') FOR p IN {raw_tokens}], lambda t: t <> '')"


def token_trace_sql(relation: str, text_col: str = "text") -> str:
    """Build a subquery with one row per token, including `token`, `is_stop` and `term` (null if filtered out)."""
    return f"""(
    SELECT t.*, if(is_stop OR regexp_matches(token, '{NON_LETTER}'), NULL, coalesce(stem, token)) AS term
    FROM (SELECT *, token IN (SELECT line FROM stop_lines) AS is_stop
          FROM (SELECT * EXCLUDE (list), unnest(list) AS token, generate_subscripts(list, 1) AS position
                FROM (SELECT * EXCLUDE ({text_col}), {tokenize_sql(text_col)} AS list FROM {relation}))) t
    LEFT JOIN stems ON word = token)"""


def terms_sql(relation: str, text_col: str = "text") -> str:
    """Build a subquery with one row per term occurrence in a relation's text column."""
    return (
        f"(SELECT * FROM {token_trace_sql(relation, text_col)} WHERE term IS NOT NULL)"
    )


def parse_date_sql(date: str) -> str:
    """Build SQL that parses a strict yyyy-MM-dd date, yielding null for invalid values."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({date}, '{pattern}') AND {date} >= '0001' THEN try_cast({date} AS DATE) END"


def _decode_lines_sql(table: str, fields: tuple[str, ...]) -> str:
    all_scalar = " AND ".join(
        f"coalesce(json_type(doc, '$.{field}'), '') NOT IN ('OBJECT', 'ARRAY')"
        for field in fields
    )
    field_exprs = ", ".join(
        f"CASE WHEN is_good THEN doc ->> '$.{field}' END AS {field}" for field in fields
    )
    return f"""
    SELECT line_id, received_at, doc, coalesce(json_type(doc) = 'OBJECT', false) AND {all_scalar} AS is_good, {field_exprs}
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS doc FROM {table})"""


def _corpus_ctes(prefix: str, reviews: str, businesses: str) -> str:
    return f"""
{prefix}listed AS (SELECT DISTINCT state, business_id FROM {businesses} WHERE state IS NOT NULL),
{prefix}docs AS (
    SELECT state, business_id, count(*) AS n_reviews
    FROM {prefix}listed JOIN {reviews} USING (business_id) GROUP BY ALL),
{prefix}sizes AS (SELECT state, count(*) AS n_docs FROM {prefix}docs GROUP BY ALL),
{prefix}counts AS (
    SELECT state, business_id, term, count(*) AS tf,
           (sum(count(*)) OVER (PARTITION BY state, business_id))::BIGINT AS doc_len
    FROM {prefix}listed JOIN {terms_sql(reviews)} USING (business_id) GROUP BY state, business_id, term),
{prefix}frequencies AS (
    SELECT state, term, count(*) AS df, sum(tf)::BIGINT AS total_tf,
           (row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, term) - 1)::INT AS term_id
    FROM {prefix}counts GROUP BY state, term),
{prefix}vocabulary AS (
    SELECT state, term, term_id, df, ln(n_docs / df) AS idf
    FROM {prefix}frequencies JOIN {prefix}sizes USING (state) WHERE term_id < 10000)"""


WITH_SITE = f"""
WITH RECURSIVE
stems AS (
    SELECT entry[1] AS word, arg_max(entry[2], line_no) AS stem, count(*) AS n_lines
    FROM (SELECT line_no, {tokenize_sql("line")} AS entry FROM stem_lines) WHERE len(entry) > 1 GROUP BY ALL),
{_corpus_ctes("", "reviews", "businesses")},
weights AS (
    SELECT state, business_id, term, term_id, tf * idf / doc_len AS weight
    FROM counts JOIN vocabulary USING (state, term)),
units AS (
    SELECT state, business_id, term, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY state, business_id)) AS weight
    FROM weights WHERE weight > 0),
cosines AS (
    SELECT state, a.business_id, b.business_id AS other_id, sum(a.weight * b.weight) AS score
    FROM units a JOIN units b USING (state, term) WHERE a.business_id <> b.business_id GROUP BY ALL),
places AS (
    SELECT DISTINCT state, lower(trim(city, ' ')) AS city, business_id FROM businesses
    WHERE state IS NOT NULL AND trim(city, ' ') <> ''),
decoded_reviews AS ({_decode_lines_sql("review_lines", REVIEW_FIELDS)}),
decoded_businesses AS ({_decode_lines_sql("business_lines", BUSINESS_FIELDS)}),
latest_reviews AS (
    SELECT * FROM decoded_reviews WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, line_id DESC) = 1),
latest_businesses AS (
    SELECT * FROM decoded_businesses WHERE business_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY received_at DESC, line_id DESC) = 1),
merged_reviews AS (
    SELECT {REVIEW_COLUMNS} FROM latest_reviews
    UNION SELECT * FROM reviews ANTI JOIN latest_reviews USING (review_id)),
merged_businesses AS (
    SELECT {BUSINESS_COLUMNS} FROM latest_businesses
    UNION SELECT * FROM businesses ANTI JOIN latest_businesses USING (business_id)),
{_corpus_ctes("new_", "merged_reviews", "merged_businesses")}
"""
