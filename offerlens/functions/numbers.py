"""Numeric helpers and strict number parsing. A plain cast would also accept ``NaN``, ``inf`` and ``12d``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, when

from offerlens.functions.expressions import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < math.inf


def clip(number: Column, bound: float) -> Column:
    """Clip a non-null number to the range ``[-bound, bound]``."""
    return greatest(lit(-bound), least(lit(bound), number))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, returning null if invalid."""
    number = as_column(text).try_cast("double")
    return when(as_column(text).rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def integer(text: ColumnOrName) -> Column:
    """Parse a string as an integer, returning null if invalid."""
    return when(
        as_column(text).rlike(_INTEGER_PATTERN), as_column(text).try_cast("bigint")
    )


def truncated_number(text: ColumnOrName) -> Column:
    """Parse a decimal string and truncate it to an integer, returning null if invalid."""
    return coalesce(integer(text), decimal_number(text).try_cast("bigint"))
