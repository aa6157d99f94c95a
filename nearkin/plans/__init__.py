"""The jobs.

Each takes a session and the folder that holds the site's Parquet tables, and returns its result as a DataFrame.
Everything else is a keyword argument with a default. Jobs that store something take an `output` folder, and
use a new one in the session's checkpoint folder if none is given.

A module named `*_sql` restates the jobs of its neighbour as DuckDB SQL, which the tests compare them with.
"""
