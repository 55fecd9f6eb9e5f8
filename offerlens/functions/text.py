"""Search query normalization and storage key generation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    when,
)

from offerlens.functions.expressions import ColumnOrName, as_column

# Minimum search query length, in code points.
MIN_SEARCH_LENGTH = 2


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim Unicode whitespace and collapse consecutive whitespace to a single space."""
    # Fast path: most inputs are single-spaced ASCII words, and checking is three times faster than replacing.
    is_normalized_ascii = as_column(text).rlike(r"\A[!-~]++(?: [!-~]++)*+\z")
    return when(is_normalized_ascii, as_column(text)).otherwise(
        trim(regexp_replace(text, r"(?U)\s+", " "))
    )


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using Unicode's default rules, regardless of the executor locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def query_key(text: ColumnOrName) -> Column:
    """Build a normalized key so that case and whitespace variants of a query share one history and one document."""
    return lower_case(replace(normalize_whitespace(text), lit(" "), lit("_")))


def display_query(key: ColumnOrName) -> Column:
    """Convert a query key to display text. The original case and underscores are not restored."""
    return replace(key, lit("_"), lit(" "))


def is_searchable(text: ColumnOrName) -> Column:
    """Check whether a normalized query, or its key, meets the minimum length. Never returns null."""
    return coalesce(length(text) >= MIN_SEARCH_LENGTH, lit(False))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, in order. A decimal point between digits does not split a word."""
    word_pattern = r"(?:[\p{L}\p{M}\p{N}]++|(?<=[0-9])\.(?=[0-9]))++"
    return regexp_extract_all(lower_case(coalesce(text, lit(""))), lit(word_pattern), 0)
