"""DuckDB SQL equivalent of rating prediction from similar businesses."""

from nearkin.plans.site_sql import WITH_SITE

NEIGHBOUR_RATING_PREDICTION = f"""{WITH_SITE},
ratings AS (
    SELECT state, user_id, business_id, avg(stars::INT) AS actual
    FROM (SELECT DISTINCT * FROM reviews WHERE stars IN ('1', '2', '3', '4', '5') AND user_id IS NOT NULL)
    JOIN listed USING (business_id) GROUP BY ALL),
suggested AS (
    SELECT c.state, user_id, c.business_id, count(*) AS n, sum(score * actual) / sum(score) AS predicted
    FROM cosines c JOIN ratings r ON r.state = c.state AND r.business_id = other_id GROUP BY ALL)
SELECT ratings.*, coalesce(n, 0) AS n_neighbours, predicted
FROM ratings LEFT JOIN suggested USING (state, user_id, business_id)
"""
