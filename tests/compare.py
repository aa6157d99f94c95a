"""Helpers for comparing job output with expected rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from nearkin.plans.site_sql import WITH_SITE

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@cache
def create_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def query_site(folder: str, query: str) -> list[dict]:
    """Run a SELECT against the site CTEs and return the rows as dictionaries."""
    result = create_duckdb_connection(folder).sql(f"{WITH_SITE} {query}")
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def categories(folder: str) -> dict[str, str]:
    query = """SELECT business_id, doc ->> '$.category' AS category FROM latest_businesses
                WHERE json_type(doc, '$.category') = 'VARCHAR' AND category <> ''"""
    return {row["business_id"]: row["category"] for row in query_site(folder, query)}


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats with an absolute tolerance."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_row_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    expected = create_duckdb_connection(folder).sql(sql)
    expected_dtypes = [
        (name, _to_spark_type(str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_rows_equal(actual, expected.fetchall())


def _to_spark_type(name: str) -> str:
    return (
        f"array<{_to_spark_type(name[:-2])}>"
        if name.endswith("[]")
        else DUCKDB_TYPES.get(name, name.lower())
    )


def _is_floating_point(value: object) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and bool(value) and isinstance(value[0], float)
    )


def _row_sort_key(row: tuple) -> list[str]:
    return [str(value) for value in row if not _is_floating_point(value)]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if _is_floating_point(actual) and _is_floating_point(expected):
        return (
            np.shape(actual) == np.shape(expected)
            and np.max(np.abs(np.subtract(actual, expected))) <= tolerance
        )
    return actual == expected
