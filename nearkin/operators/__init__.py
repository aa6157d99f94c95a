"""DataFrame transformations.

Operators share a few column names. `doc_id` is a document's key, such as a business ID, and `corpus` names the
collection that it is weighted and compared in, such as a state, so one query plan handles any number of corpora.
Sparse vectors are stored as the parallel arrays `term_ids` and `weights`; dense vectors as the array `vec`.
"""
