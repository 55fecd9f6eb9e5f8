"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

from offerlens.functions.expressions import ColumnOrName

# Word delimiters: space and the ASCII characters from tab through carriage return.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def utf8(text: ColumnOrName = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def sanitize_utf8(text: ColumnOrName = "text") -> Column:
    """Replace invalid UTF-8 with U+FFFD and null with an empty string, so that Python can decode the text."""
    return make_valid_utf8(text_or_empty(text))


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the words in the text, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def fingerprint(*values: ColumnOrName) -> Column:
    """Compute a non-null 128-bit hash. A 64-bit hash would produce collisions at a trillion values."""
    return struct(
        xxhash64(lit(1), *values).alias("high"), xxhash64(lit(2), *values).alias("low")
    )


def is_sampled(row_hash: Column, sample_size: int, total_rows: int) -> Column:
    """Return true for approximately ``sample_size`` of ``total_rows`` rows, based on the 64-bit ``row_hash``."""
    return row_hash / 2.0**64 + 0.5 <= sample_size / max(total_rows, 1)


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return struct("*").alias("row")
