"""DuckDB SQL equivalents of the main pipeline steps that precede factorization."""

from nearkin.plans.documents_sql import DOCUMENT_INDEX, review_chunks_sql
from nearkin.plans.site_sql import NON_LETTER, WITH_SITE, terms_sql, token_trace_sql

BUSINESSES_IN_STATE = f"{WITH_SITE} SELECT business_id, state FROM listed"

REVIEWS_OF_BUSINESSES = f"{WITH_SITE} SELECT business_id, text FROM reviews SEMI JOIN listed USING (business_id)"

GROUP_REVIEWS = review_chunks_sql("reviews")

CORPUS_SIZE = f"{WITH_SITE} SELECT * FROM sizes"

INDEX_DOCUMENTS = f"SELECT state, business_id, doc_idx FROM ({DOCUMENT_INDEX})"

RESOLVE_DOC_IDS = (
    f"SELECT state, doc_idx, n_reviews, business_id FROM ({DOCUMENT_INDEX})"
)

TOKENIZE = (
    f"{WITH_SITE} SELECT business_id, token AS term FROM {token_trace_sql('reviews')}"
)

REMOVE_STOPWORDS = f"{TOKENIZE} WHERE NOT is_stop"

KEEP_ALPHABETIC = f"{TOKENIZE} WHERE NOT regexp_matches(token, '{NON_LETTER}')"

STEM_TERMS = f"""{WITH_SITE}
SELECT business_id, coalesce(stem, token) AS term FROM {token_trace_sql("reviews")} LEFT JOIN stems ON word = token
"""

PREPROCESS_REVIEWS = f"{WITH_SITE} SELECT business_id, term FROM {terms_sql('reviews')}"

TERM_FREQUENCIES = f"SELECT *, count(*) AS tf FROM ({PREPROCESS_REVIEWS}) GROUP BY ALL"

TOP_VOCABULARY = (
    f"{WITH_SITE} SELECT state, term, df, term_id + 1 AS rank FROM vocabulary"
)

INDEX_TERMS = f"{WITH_SITE} SELECT state, term, df, term_id FROM vocabulary"

INVERSE_DOCUMENT_FREQUENCY = f"{WITH_SITE} SELECT state, term, df, idf FROM vocabulary"

RESTRICT_TO_VOCABULARY = f"""{WITH_SITE}
SELECT state, term, business_id, tf, term_id, idf FROM counts JOIN vocabulary USING (state, term)
"""

TFIDF = f"{WITH_SITE} SELECT state, business_id, term_id, weight FROM weights"
