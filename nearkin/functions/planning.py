"""Helpers that control how Spark evaluates an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row. Spark would otherwise inline it into every filter that uses it."""
    return explode(array(expr))
