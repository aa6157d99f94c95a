"""DuckDB SQL reference queries for the ingestion jobs."""

from nearkin.plans.site_sql import (
    BUSINESS_COLUMNS,
    REVIEW_COLUMNS,
    WITH_SITE,
    terms_sql,
)

INGEST_REVIEWS = (
    f"{WITH_SITE} SELECT line_id, is_good, {REVIEW_COLUMNS} FROM decoded_reviews"
)

INGEST_BUSINESSES = (
    f"{WITH_SITE} SELECT line_id, is_good, {BUSINESS_COLUMNS} FROM decoded_businesses"
)

UPSERT_REVIEWS = f"""{WITH_SITE}
SELECT m.*,
       CASE WHEN s.review_id IS NULL THEN 'inserted' WHEN m IS DISTINCT FROM s THEN 'updated' ELSE 'kept' END AS change
FROM merged_reviews m LEFT JOIN (SELECT DISTINCT * FROM reviews) s ON m.review_id = s.review_id
"""

UPSERT_BUSINESSES = f"""{WITH_SITE}
SELECT m.*, CASE
    WHEN count(s.business_id) = 0 THEN 'inserted'
    WHEN m.business_id NOT IN (SELECT business_id FROM latest_businesses) THEN 'absent'
    WHEN bool_or(m.state IS DISTINCT FROM s.state) THEN 'moved'
    WHEN bool_or(m IS DISTINCT FROM s) THEN 'updated'
    ELSE 'kept' END AS change
FROM merged_businesses m LEFT JOIN businesses s ON m.business_id = s.business_id GROUP BY 1, 2, 3, 4, 5
"""

INCREMENTAL_TERM_COUNTS = f"""{WITH_SITE},
earlier AS (SELECT business_id, term, count(*) AS tf FROM {terms_sql("(SELECT DISTINCT * FROM reviews)")} GROUP BY ALL),
later AS (SELECT business_id, term, count(*) AS tf FROM {terms_sql("merged_reviews")} GROUP BY ALL)
SELECT business_id, term, coalesce(earlier.tf, 0) AS old_tf, coalesce(later.tf, 0) AS new_tf
FROM earlier FULL JOIN later USING (business_id, term) WHERE business_id IS NOT NULL AND old_tf <> new_tf
"""
