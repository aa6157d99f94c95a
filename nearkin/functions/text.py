"""Column expressions for word tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract_all, rlike

# A token spans the first to the last a-z in a run delimited by space, tab, newline, carriage return or form feed.
TOKEN_PATTERN = r"[a-z]+(?:[^ \t\n\r\f]*[a-z])?"
# Letters of any script, up to U+FFFF. The leading a-z run is a fast path that skips Unicode lookups for most tokens.
ALPHABETIC_PATTERN = r"^[a-z]*+[\p{L}&&[^\x{10000}-\x{10FFFF}]]*+\z"


def tokens(text: Column | str) -> Column:
    """Extract lowercase tokens in order: `Café, 5star wi-fi` gives `caf`, `star` and `wi-fi`."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)


def is_alphabetic(token: Column | str) -> Column:
    """Check whether a token contains only letters: `naïve` does, `don't` and `b2b` do not."""
    return rlike(token, lit(ALPHABETIC_PATTERN))
