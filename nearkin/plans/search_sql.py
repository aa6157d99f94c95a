"""DuckDB SQL equivalent of keyword search, scoring every business that matches a query term."""

from nearkin.plans.site_sql import WITH_SITE, terms_sql

KEYWORD_SEARCH = f"""{WITH_SITE},
scores AS (
    SELECT search_id, business_id, sum(weight) AS score, count(*) AS n_matched
    FROM (SELECT DISTINCT search_id, state, term FROM {terms_sql("searches", "phrase")})
    JOIN weights USING (state, term) GROUP BY ALL HAVING score > 0)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, business_id))::INT AS rank,
       business_id, score, n_matched
FROM scores QUALIFY rank <= 10
"""
