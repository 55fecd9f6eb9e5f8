"""Strict JSON parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from offerlens.functions.expressions import ColumnOrName, as_column, let

_END_SENTINEL = "offerlens:end-of-text"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_json(text: ColumnOrName, schema: str) -> Column:
    """Parse ``text`` as JSON, returning null unless it is exactly one value matching ``schema``.

    A field or element with a mismatched type becomes null without affecting the others. Spark's parsers
    ignore trailing content after the first value, so the text is parsed as the first element of an
    array whose second element must be a sentinel.
    """
    wrapped = concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))

    def extract_first_value(values: Column) -> Column:
        is_single_value = try_variant_get(values, "$[1]", "string") == _END_SENTINEL
        return when(is_single_value, try_variant_get(values, "$[0]", schema))

    return coalesce(
        let(try_parse_json(wrapped), extract_first_value),
        _decode_with_duplicate_keys(text, wrapped, schema),
    )


def _decode_with_duplicate_keys(
    text: ColumnOrName, wrapped: Column, schema: str
) -> Column:
    """Parse valid JSON with duplicate keys, which ``VARIANT`` rejects. This slower fallback keeps the last value."""
    opening_pattern = r"\[" if schema.upper().startswith("ARRAY") else r"\{"
    is_single_value = (
        get(from_json(wrapped, "ARRAY<STRING>", _STRICT_JSON_OPTIONS), 1)
        == _END_SENTINEL
    )
    return when(
        as_column(text).rlike(rf"\A\s*+{opening_pattern}") & is_single_value,
        from_json(text, schema),
    )


def json_number(variant: Column) -> Column:
    """Convert a ``VARIANT`` value to a double, or null if it is not a JSON number (e.g. the string ``"5"``)."""
    return to_json(variant).try_cast("double")
