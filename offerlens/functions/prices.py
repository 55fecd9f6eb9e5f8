"""Price parsing, validation and clamping."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    col,
    greatest,
    least,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    translate,
    when,
)

from offerlens.functions.expressions import ColumnOrName, as_column

# Bounds of the plausible price band, as multiples of a product's base price.
BAND_LOW = 0.75
BAND_HIGH = 1.15


def parse_price(text: ColumnOrName) -> Column:
    """Parse a price string such as ``₹1,14,900.00`` into whole rupees; paise are truncated, not rounded.

    Returns null for zero and for strings with no rupee amount, such as ``$499`` or ``Ask in store``.
    """
    rupees = substring_index(translate(text, "₹, ", ""), ".", 1)
    nonzero_digits = regexp_extract(
        rupees, r"(?U)\A\s*+([+-]?0*+[1-9][0-9]*+)\s*+\z", 1
    )
    return nullif(nonzero_digits, lit("")).cast("double")


def is_priced(price: ColumnOrName = "price") -> Column:
    """Check whether a price is finite and positive, using two comparisons that support Parquet predicate pushdown."""
    return (as_column(price) > 0) & (as_column(price) < math.inf)


def valid_price_or_null(price: ColumnOrName = "price") -> Column:
    """Return the price if it is finite and positive, otherwise null so that aggregates skip it."""
    return when(is_priced(price), as_column(price))


def valid_base_price_or_null() -> Column:
    """Return the ``base_price`` column if it is positive, otherwise null."""
    return when(col("base_price") > 0, col("base_price"))


def band_side(price: Column, base_price: Column) -> Column:
    """Return ``low`` or ``high`` for a price outside the plausible band around its base price, otherwise ``none``."""
    return (
        when(price < base_price * BAND_LOW, "low")
        .when(price > base_price * BAND_HIGH, "high")
        .otherwise("none")
    )


def clamp_to_band(price: Column, base_price: Column) -> Column:
    """Clamp the price to the plausible band and round it half-even to whole rupees."""
    return bround(greatest(base_price * BAND_LOW, least(base_price * BAND_HIGH, price)))
