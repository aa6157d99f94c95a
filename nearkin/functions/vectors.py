"""Arithmetic on `array<double>` columns and on scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    forall,
    lit,
    rint,
    sqrt,
    transform,
    when,
    zip_with,
)

from nearkin.settings import NOISE_TOLERANCE, RANK_DECIMALS


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two equal-length vectors."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm of a vector."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def unit(vector: Column | str, min_norm: float = 0.0) -> Column:
    """L2-normalize a vector, returning null if its norm is zero or below `min_norm`."""

    def normalize(squared_norm: Column) -> Column:
        l2_norm = sqrt(squared_norm)
        return when(
            (l2_norm > 0) & (l2_norm >= min_norm),
            transform(vector, lambda x: x / l2_norm),
        )

    # Normalize in the finish function so the norm is computed once per vector instead of once per element.
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x, normalize)


def is_finite_vector(vector: Column | str, size: int) -> Column:
    """Check whether a vector has exactly `size` elements and none is null, NaN or infinite. Never returns null."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce((array_size(vector) == size) & is_finite, lit(False))


def denoise_score(score: Column) -> Column:
    """Set a score to 0 if its magnitude is below the numerical noise tolerance."""
    return when(F.abs(score) < NOISE_TOLERANCE, 0.0).otherwise(score)


def rank_key(name: str, decimals: int = RANK_DECIMALS) -> Column:
    """Build a sort key that treats values as tied if they are equal when rounded to `decimals` places."""
    return rint(col(name) * 10.0**decimals) + 0.0
