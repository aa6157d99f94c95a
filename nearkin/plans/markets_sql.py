"""DuckDB SQL reference queries for the local competition jobs."""

from nearkin.plans.site_sql import WITH_SITE

WITH_COMPETITORS = f"""{WITH_SITE},
local_pairs AS (
    SELECT c.*, a.city FROM cosines c JOIN places a USING (state, business_id)
    JOIN places b ON b.state = c.state AND b.city = a.city AND b.business_id = other_id),
rivals AS (
    SELECT state, city, business_id,
           row_number() OVER (PARTITION BY state, city, business_id ORDER BY round(-score, 9), other_id)::INT AS rank,
           other_id AS rival_id, score
    FROM local_pairs QUALIFY rank <= 5)
"""

CITY_COMPETITORS = f"{WITH_COMPETITORS} SELECT * FROM rivals"

BETTER_RATED_ALTERNATIVES = rf"""{WITH_COMPETITORS},
ratings AS (
    SELECT business_id AS id, max(stars::DOUBLE) AS rating FROM businesses
    WHERE regexp_full_match(stars, '[1-5](\.[0-9])?') GROUP BY ALL)
SELECT state, city, business_id,
       (row_number() OVER (PARTITION BY state, city, business_id ORDER BY round(score, 9) DESC, other_id))::INT AS rank,
       other_id AS alternative_id, theirs.rating AS alternative_rating, score
FROM local_pairs JOIN ratings own ON own.id = business_id JOIN ratings theirs ON theirs.id = other_id
WHERE own.rating <= 3 AND theirs.rating >= 4 QUALIFY rank <= 3
"""

COMPETITOR_GROUPS = f"""{WITH_COMPETITORS},
links AS (
    SELECT state, city, business_id, rival_id FROM rivals
    INTERSECT SELECT state, city, rival_id, business_id FROM rivals),
reached AS (
    SELECT state, city, business_id AS origin, business_id FROM places SEMI JOIN docs USING (state, business_id)
    UNION SELECT state, city, origin, rival_id FROM reached JOIN links USING (state, city, business_id))
SELECT state, city, origin AS business_id, min(reached.business_id) AS group_id, count(*) AS group_size
FROM reached GROUP BY state, city, origin
"""
