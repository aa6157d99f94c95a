"""Batch equivalents of the review streaming jobs, as DuckDB SQL over the full table of review lines."""

from nearkin.plans.site_sql import WITH_SITE, parse_date_sql, terms_sql

WITH_ARRIVALS = f"""{WITH_SITE},
arrivals AS (
    SELECT state, business_id, line_id, date, text, make_timestamp(epoch_us(received_at))::DATE AS received_day
    FROM decoded_reviews JOIN listed USING (business_id)),
arrived_terms AS {terms_sql("arrivals")}
"""

STREAM_REVIEW_UPSERT = f"""{WITH_SITE}
SELECT review_id, line_id, business_id, user_id, stars, text, n_lines
FROM latest_reviews JOIN (SELECT review_id, count(*) AS n_lines FROM decoded_reviews GROUP BY ALL) USING (review_id)
"""

STREAM_DOCUMENT_FREQUENCIES = f"""{WITH_ARRIVALS}
SELECT state, term, count(DISTINCT business_id) AS df, ln(n_docs / df) AS idf
FROM arrived_terms JOIN (SELECT state, count(DISTINCT business_id) AS n_docs FROM arrivals GROUP BY ALL) USING (state)
GROUP BY state, term, n_docs
"""

STREAM_VOCABULARY_COVERAGE = f"""{WITH_ARRIVALS}
SELECT state, received_day, count(DISTINCT line_id) AS n_lines,
       count(DISTINCT line_id) FILTER (received_day - {parse_date_sql("date")} > 7) AS n_late,
       count(term) AS n_terms, count(term_id) AS n_known, n_known / nullif(n_terms, 0) AS coverage
FROM arrivals LEFT JOIN (SELECT state, line_id, term FROM arrived_terms) USING (state, line_id)
LEFT JOIN vocabulary USING (state, term) GROUP BY state, received_day
"""

STREAM_WEEKLY_TOP_TERMS = f"""{WITH_ARRIVALS},
weeks AS (
    SELECT state, received_day - back AS window_start, term, count(*) AS tf, count(*) * idf AS weight
    FROM (SELECT *, unnest(range(7))::INT AS back FROM arrived_terms) JOIN vocabulary USING (state, term)
    WHERE idf > 0 GROUP BY state, window_start, term, idf)
SELECT state, window_start,
       (row_number() OVER (PARTITION BY state, window_start ORDER BY round(weight, 6) DESC, term))::INT AS rank,
       term, tf, weight
FROM weeks QUALIFY rank <= 10
"""
