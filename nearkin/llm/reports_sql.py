"""DuckDB equivalents of the corpus reports that can be expressed in SQL."""

QUALITY_RULES = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT row_id, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM placed WINDOW onward AS (PARTITION BY row_id ORDER BY place)),
repeats AS (
    SELECT row_id, count(DISTINCT covered) AS n
    FROM (SELECT row_id, unnest([place, place + 1, place + 2]) AS covered
          FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_id, three) > 1))
    GROUP BY row_id)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND 100 * n_symbols <= 10 * n_words
           AND 100 * n_dup_lines <= 50 * len(lines)
           AND 100 * length(regexp_replace(body, '\P{Lu}', '', 'g')) <= 40 * word_chars
           AND 2 * length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) >= word_chars
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM split LEFT JOIN repeats USING (row_id)
"""

URL_VERDICTS = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(rule) DESC) = 1
"""
