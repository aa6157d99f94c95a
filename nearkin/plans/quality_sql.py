"""DuckDB SQL equivalents of the data quality checks."""

from nearkin.plans.site_sql import WITH_SITE, parse_date_sql, terms_sql

VALIDATE_REVIEWS = f"""{WITH_SITE},
checks AS (
    SELECT review_id,
           count(*) OVER (PARTITION BY review_id) > 1 AS repeated,
           business_id IS NULL AS null_business,
           business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM businesses) AS unknown_business,
           user_id IS NULL OR user_id NOT IN (SELECT user_id FROM reviewers) AS unknown_user,
           text IS NULL AS null_text,
           text IS NOT NULL AND review_id NOT IN (SELECT review_id FROM {terms_sql("reviews")}) AS no_terms,
           coalesce(stars, '') NOT IN ('1', '2', '3', '4', '5') AS bad_stars,
           {parse_date_sql("date")} IS NULL AS bad_date
    FROM reviews
    UNION ALL SELECT NULL, false, false, false, false, false, false, false, false)
SELECT problem, count(*) FILTER (applies) AS n_rows, count(DISTINCT review_id) FILTER (applies) AS n_reviews
FROM checks UNPIVOT (applies FOR problem IN (
    repeated, null_business, unknown_business, unknown_user, null_text, no_terms, bad_stars, bad_date))
GROUP BY ALL
"""

VALIDATE_REQUESTS = f"""{WITH_SITE}
SELECT DISTINCT request_id, CASE
    WHEN user_id IS NULL OR r.state IS NULL OR r.business_id IS NULL THEN 'missing_argument'
    WHEN sizes.n_docs IS NULL THEN 'empty_corpus'
    WHEN r.business_id NOT IN (SELECT business_id FROM businesses) THEN 'unknown_business'
    WHEN listed.state IS NULL THEN 'other_state'
    WHEN n_reviews IS NULL THEN 'no_reviews'
    ELSE 'ok' END AS status, coalesce(sizes.n_docs, 0) AS n_docs
FROM rec_requests r
LEFT JOIN sizes USING (state) LEFT JOIN listed USING (state, business_id) LEFT JOIN docs USING (state, business_id)
"""

RECONCILE_REVIEW_COUNTS = """
WITH subjects AS (
    SELECT 'business' AS kind, business_id AS subject_id, review_count, review_id
    FROM businesses LEFT JOIN reviews USING (business_id)
    UNION ALL SELECT 'reviewer', user_id, review_count, review_id FROM reviewers LEFT JOIN reviews USING (user_id))
SELECT kind, subject_id,
       max(CASE WHEN regexp_full_match(review_count, '[0-9]{1,9}') THEN review_count::BIGINT END) AS declared,
       count(DISTINCT review_id) AS actual
FROM subjects GROUP BY ALL HAVING declared IS DISTINCT FROM actual
"""
