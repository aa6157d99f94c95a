"""DuckDB SQL equivalents of the neighbour jobs that do not require a latent model."""

from nearkin.plans.site_sql import WITH_SITE

TWIN_LISTINGS = f"""{WITH_SITE}
SELECT state, business_id AS first_id, other_id AS second_id, score FROM cosines
WHERE business_id < other_id AND round(score, 9) >= 0.8
"""

EMBEDDING_TOP_SIMILAR = """
WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vec FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND len([x FOR x IN embedding IF x <> 0]) > 0),
entries AS (SELECT vec_id, generate_subscripts(vec, 1) AS i, unnest(vec) AS x FROM usable),
scores AS (
    SELECT a.vec_id AS seed_id, b.vec_id, sum(a.x * b.x) / sqrt(sum(a.x ** 2) * sum(b.x ** 2)) AS score
    FROM entries a JOIN entries b USING (i)
    WHERE a.vec_id IN (SELECT min(vec_id) FROM usable WHERE label IS NOT NULL GROUP BY label) GROUP BY ALL)
SELECT seed_id, row_number() OVER (PARTITION BY seed_id ORDER BY round(score, 9) DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""
