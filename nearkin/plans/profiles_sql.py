"""DuckDB SQL equivalents of the profile jobs."""

from nearkin.plans.site_sql import WITH_SITE, parse_date_sql, terms_sql

BUSINESS_KEYWORDS = f"""{WITH_SITE},
mentions AS (SELECT business_id, term, count(DISTINCT review_id) AS n_reviews FROM {terms_sql("reviews")} GROUP BY ALL)
SELECT state, business_id,
       (row_number() OVER (PARTITION BY state, business_id ORDER BY round(weight, 9) DESC, term))::INT AS rank,
       term, weight, n_reviews
FROM weights JOIN mentions USING (business_id, term) WHERE weight > 0 QUALIFY rank <= 10
"""

CITY_KEYWORDS = f"""{WITH_SITE},
city_counts AS (
    SELECT state, city, term, count(*) AS tf FROM places JOIN {terms_sql("reviews")} USING (business_id) GROUP BY ALL),
reviewed_places AS (SELECT DISTINCT state, city FROM places JOIN reviews USING (business_id)),
city_weights AS (
    SELECT *, tf * ln((SELECT count(*) FROM reviewed_places) / count(*) OVER (PARTITION BY term))
              / sum(tf) OVER (PARTITION BY state, city) AS weight
    FROM city_counts)
SELECT state, city, (row_number() OVER (PARTITION BY state, city ORDER BY round(weight, 12) DESC, term))::INT AS rank,
       term, weight
FROM city_weights WHERE weight > 0 QUALIFY rank <= 10
"""

REPRESENTATIVE_REVIEWS = f"""{WITH_SITE},
masses AS (
    SELECT state, business_id, review_id, term, count(*) * idf AS mass
    FROM listed JOIN {terms_sql("(SELECT DISTINCT * FROM reviews)")} USING (business_id)
    JOIN vocabulary USING (state, term) GROUP BY state, business_id, review_id, term, idf),
scores AS (
    SELECT state, business_id, review_id, sum(mass * weight) / sqrt(sum(mass ** 2)) AS score
    FROM masses JOIN units USING (state, business_id, term) GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY state, business_id) AS n_candidates FROM scores
QUALIFY row_number() OVER (PARTITION BY state, business_id ORDER BY round(score, 9) DESC, review_id) = 1
"""

BUSINESS_TEXT_DRIFT = f"""{WITH_SITE},
masses AS (
    SELECT state, business_id, year({parse_date_sql("date")}) AS review_year, term, sum(idf) AS mass
    FROM listed JOIN {terms_sql("reviews")} USING (business_id) JOIN vocabulary USING (state, term)
    WHERE idf > 0 AND review_year IS NOT NULL GROUP BY ALL),
scaled AS (
    SELECT state, business_id, review_year, term,
           mass / sqrt(sum(mass ** 2) OVER (PARTITION BY state, business_id, review_year)) AS entry
    FROM masses),
steps AS (
    SELECT *, lag(review_year) OVER (PARTITION BY state, business_id ORDER BY review_year) AS previous_year
    FROM (SELECT DISTINCT state, business_id, review_year FROM masses) QUALIFY previous_year IS NOT NULL)
SELECT state, business_id, review_year::INT AS review_year, previous_year::INT AS previous_year,
       coalesce(sum(entry * previous_entry), 0) AS similarity
FROM steps JOIN scaled USING (state, business_id, review_year)
LEFT JOIN scaled earlier (state, business_id, previous_year, term, previous_entry)
    USING (state, business_id, previous_year, term)
GROUP BY ALL
"""
