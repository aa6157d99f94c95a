"""DuckDB SQL reference queries for the document jobs."""

from nearkin.plans.site_sql import WITH_SITE


def review_chunks_sql(relation: str) -> str:
    """Build a query that groups a relation's review texts by business, in chunks of up to 1,000."""
    return f"""
SELECT business_id, (position // 1000)::INT AS piece, list(coalesce(text, '') ORDER BY position) AS texts, n_reviews
FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY review_id) - 1 AS position,
             count(*) OVER (PARTITION BY business_id) AS n_reviews
      FROM {relation} WHERE business_id IS NOT NULL)
GROUP BY ALL
"""


REVIEWS_BY_STATE = f"""{WITH_SITE}
SELECT state, business_id, review_id, text FROM listed JOIN reviews USING (business_id)
"""

BUSINESS_DOCUMENTS = WITH_SITE + review_chunks_sql(
    "reviews SEMI JOIN listed USING (business_id)"
)

BUSINESS_TERM_COUNTS = f"{WITH_SITE} SELECT * FROM counts"

DOCUMENT_INDEX = f"""{WITH_SITE}
SELECT state, row_number() OVER (PARTITION BY state ORDER BY business_id) - 1 AS doc_idx, business_id, n_reviews
FROM docs
"""

DOCUMENT_LENGTHS = f"""{WITH_SITE}
SELECT state, business_id, n_reviews, coalesce(sum(tf), 0)::BIGINT AS doc_len, count(tf) AS n_distinct,
       coalesce(sum(tf) FILTER (term_id IS NOT NULL), 0)::BIGINT AS vocab_len
FROM docs LEFT JOIN counts USING (state, business_id) LEFT JOIN vocabulary USING (state, term) GROUP BY ALL
"""

CORPUS_SIZES = f"""{WITH_SITE},
listings AS (
    SELECT state, count(*) AS n_businesses, count(n_reviews) AS n_docs, coalesce(sum(n_reviews), 0)::BIGINT AS n_reviews
    FROM listed LEFT JOIN docs USING (state, business_id) GROUP BY ALL)
SELECT state, n_businesses, n_docs, n_docs - count(DISTINCT business_id) AS n_empty_docs, n_reviews,
       coalesce(sum(tf), 0)::BIGINT AS n_occurrences, count(DISTINCT term) AS n_distinct_terms
FROM listings LEFT JOIN counts USING (state) GROUP BY state, n_businesses, n_docs, n_reviews
"""
