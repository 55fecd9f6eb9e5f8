"""URL resolution for an offer's buy button."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    replace,
    url_encode,
    when,
)

from offerlens.functions.expressions import ColumnOrName, as_column

# Fallback search URL for missing links, and the placeholder that providers send when there is no link.
SEARCH_URL = "https://search.example/?q="
NO_LINK = "#"

# Replacements that convert Spark's form encoding to percent-encoding with slashes left unescaped.
_FORM_TO_PERCENT = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode ``text`` as UTF-8, leaving ASCII letters, digits and ``_.-~/`` unescaped."""
    encoded = url_encode(text)
    for form_encoded, percent_encoded in _FORM_TO_PERCENT.items():
        encoded = replace(encoded, lit(form_encoded), lit(percent_encoded))
    return encoded


def fallback_link(
    title: ColumnOrName, seller: ColumnOrName, search_url: str = SEARCH_URL
) -> Column:
    """Build a web search URL from the title and seller, for items that have no link."""
    terms = concat_ws(" ", title, coalesce(seller, lit("")), lit("buy"))
    return concat(lit(search_url), percent_encode(terms))


def resolve_link(
    product_link: ColumnOrName, link: ColumnOrName, fallback: Column
) -> Column:
    """Return the first non-empty link, or ``fallback`` if there is none or it is the placeholder."""
    candidate = coalesce(nullif(product_link, lit("")), link)
    return when(is_listing_link(candidate), candidate).otherwise(fallback)


def is_listing_link(link: ColumnOrName = "link") -> Column:
    """Check whether a link identifies a listing (not null, empty or the placeholder). Never returns null."""
    return as_column(link).isNotNull() & ~as_column(link).isin("", NO_LINK)
