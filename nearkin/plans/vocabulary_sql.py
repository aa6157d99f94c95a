"""DuckDB SQL equivalents of the vocabulary jobs."""

from nearkin.plans.site_sql import WITH_SITE

DOCUMENT_FREQUENCIES = f"{WITH_SITE} SELECT state, term, df, total_tf FROM frequencies"

STATE_VOCABULARY = f"{WITH_SITE} SELECT * FROM vocabulary"

TFIDF_WEIGHTS = f"{WITH_SITE} SELECT state, business_id, term, weight FROM weights"

SPARSE_DOCUMENT_VECTORS = f"""{WITH_SITE},
widths AS (SELECT state, count(*)::INT AS n_terms FROM vocabulary GROUP BY ALL),
vectors AS (
    SELECT state, business_id, list(term_id ORDER BY term_id) AS ids, list(weight ORDER BY term_id) AS entries
    FROM weights GROUP BY ALL)
SELECT state, business_id, coalesce(n_terms, 0) AS width,
       coalesce(ids, []) AS term_ids, coalesce(entries, []) AS weights
FROM docs LEFT JOIN widths USING (state) LEFT JOIN vectors USING (state, business_id)
"""

VOCABULARY_SIZE_SWEEP = f"""{WITH_SITE}
SELECT state, vocab_size, count(DISTINCT term) FILTER (term_id < vocab_size) AS n_terms,
       min(df) FILTER (term_id < vocab_size) AS min_df, count(*) FILTER (term_id < vocab_size) AS n_cells,
       sum(tf) FILTER (term_id < vocab_size) / sum(tf) AS coverage,
       n_docs - count(DISTINCT business_id) FILTER (term_id < vocab_size) AS n_empty_docs
FROM (SELECT *, unnest([1000, 2000, 5000, 10000, 20000]) AS vocab_size FROM sizes)
JOIN counts USING (state) JOIN frequencies USING (state, term) GROUP BY state, vocab_size, n_docs
"""

VOCABULARY_DRIFT = f"""{WITH_SITE},
terms AS (
    SELECT state, a.idf AS old_idf, b.idf AS new_idf FROM vocabulary a FULL JOIN new_vocabulary b USING (state, term)),
states AS (
    SELECT state, coalesce(a.n_docs, 0) AS old_docs, coalesce(b.n_docs, 0) AS new_docs
    FROM sizes a FULL JOIN new_sizes b USING (state))
SELECT states.*, count(old_idf + new_idf) AS n_kept, count(new_idf) FILTER (old_idf IS NULL) AS n_added,
       count(old_idf) FILTER (new_idf IS NULL) AS n_dropped, avg(abs(old_idf - new_idf)) AS mean_idf_shift
FROM states LEFT JOIN terms USING (state) GROUP BY ALL
"""
