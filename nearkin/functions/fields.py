"""Strict parsers for the string fields of reviews and listings. Invalid values parse to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    substring,
    trim,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def _cast_if_matches(name: str, pattern: str, data_type: str) -> Column:
    return when(col(name).rlike(rf"^{pattern}\z"), col(name).try_cast(data_type))


def parse_review_stars(name: str = "stars") -> Column:
    """Parse a review rating: a single digit from 1 to 5."""
    return _cast_if_matches(name, "[1-5]", "int")


def parse_listing_stars(name: str = "stars") -> Column:
    """Parse a listing rating: a digit from 1 to 5, with at most one decimal place."""
    return _cast_if_matches(name, r"[1-5](\.[0-9])?", "double")


def parse_count(name: str = "review_count") -> Column:
    """Parse a site-reported count of one to nine digits."""
    return _cast_if_matches(name, "[0-9]{1,9}", "bigint")


def parse_date(name: str = "date") -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format. Year zero is rejected because it does not exist."""
    return _cast_if_matches(name, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def normalize_city(name: str = "city") -> Column:
    """Trim and lowercase a city name, returning null if the result is empty."""
    return nullif(lower(trim(name)), lit(""))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_partition_key(value: Column | str) -> Column:
    """Build a path-safe partition key that is distinct even for strings that are empty or differ only in case."""
    prefix = regexp_replace(substring(value, 1, 16), "[^A-Za-z0-9]", "_")
    return concat(prefix, lit("_x"), substring(sha2(value, 256), 1, 24))
