"""DuckDB SQL equivalents of the text jobs."""

from nearkin.plans.site_sql import WITH_SITE, terms_sql, tokenize_sql, token_trace_sql

REVIEW_TOKENS = f"SELECT DISTINCT review_id, {tokenize_sql('text')} AS tokens, len(tokens) AS n_tokens FROM reviews"

REVIEW_TERMS = f"""{WITH_SITE}, once AS (SELECT DISTINCT review_id, text FROM reviews)
SELECT review_id, coalesce(list(term ORDER BY position) FILTER (term IS NOT NULL), []) AS terms, count(term) AS n_terms
FROM once LEFT JOIN {terms_sql("once")} USING (review_id) GROUP BY ALL
"""

CLEANING_FUNNEL = f"""{WITH_SITE}
SELECT state, count(token) AS n_tokens, count(*) FILTER (is_stop) AS n_stop,
       count(*) FILTER (NOT is_stop AND term IS NULL) AS n_non_letter, count(term) AS n_kept,
       count(*) FILTER (term <> token) AS n_stemmed
FROM docs LEFT JOIN {token_trace_sql("reviews")} USING (business_id) GROUP BY ALL
"""

STOP_WORD_CANDIDATES = f"""{WITH_SITE}, sizeable AS (SELECT * FROM sizes WHERE n_docs >= 10)
SELECT term, min(df / n_docs) AS min_share, max(df / n_docs) AS max_share, sum(total_tf)::BIGINT AS total_tf
FROM frequencies JOIN sizeable USING (state)
GROUP BY ALL HAVING min_share >= 0.25 AND count(*) = (SELECT count(*) FROM sizeable)
"""

STEM_USAGE = f"""{WITH_SITE}, hits AS (SELECT token AS word, count(*) AS n FROM {terms_sql("reviews")} GROUP BY ALL)
SELECT stem, list(word ORDER BY word) AS words, count(n) AS n_words_used, coalesce(sum(n), 0)::BIGINT AS n_hits,
       stem IN (SELECT line FROM stop_lines) AS is_stop_word,
       stem IN (SELECT word FROM stems WHERE word <> stem) AS is_chained
FROM stems LEFT JOIN hits USING (word) GROUP BY stem
"""
