"""Resolve the provider's seller name variants to one canonical name per seller."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    get,
    lit,
    nullif,
    regexp_extract,
    split,
    struct,
    when,
)

from offerlens.functions.links import SEARCH_URL
from offerlens.functions.text import lower_case, normalize_whitespace, words
from offerlens.operators.ingest import UNKNOWN_SELLER
from offerlens.operators.skew import join_summary
from offerlens.workspace import materialize

_SHOP_SEPARATOR = " - "

# Matches a hostname such as www.brand.co.in and captures the brand.
_HOST_PATTERN = r"(?:(?:m|shop|store|www)\.)*([\p{L}\p{N}-]+)(?:\.\p{L}{2,})+"


def _normalize_name(text: Column | str) -> Column:
    """Lowercase a name and strip whitespace and punctuation, unless stripping would leave it empty."""
    return coalesce(nullif(array_join(words(text), ""), lit("")), lower_case(text))


def _parse_names(variants: DataFrame) -> DataFrame:
    """Parse ``platform`` into ``name``, an optional marketplace ``shop``, an ``is_host`` flag and ``brand``."""
    parts = split(
        coalesce(
            nullif(normalize_whitespace("platform"), lit("")), lit(UNKNOWN_SELLER)
        ),
        _SHOP_SEPARATOR,
        2,
    )
    host_brand = nullif(regexp_extract("name", rf"(?i)\A{_HOST_PATTERN}\z", 1), lit(""))
    return variants.withColumns({"name": parts[0], "shop": get(parts, 1)}).withColumns(
        {
            "is_host": host_brand.isNotNull(),
            "brand": _normalize_name(coalesce(host_brand, "name")),
        }
    )


def merge_platform_names(
    offers: DataFrame, platforms: DataFrame, search_url: str = SEARCH_URL
) -> DataFrame:
    """Map each distinct ``platform`` in the offers to a canonical ``seller`` and the ``rule`` that matched.

    Names are merged if they differ only in case, whitespace or punctuation (``spelling``), identify a
    marketplace shop as in "Brand - Shop" (``marketplace_shop``), or are the brand's hostname (``host_name``).
    A longer name such as "Brand Electro" also matches if it links to the brand's site (``same_site``).
    Tracked sellers use their name in ``platforms``; others use their most frequent name, preferring
    names that are not hostnames.
    """
    direct_link = when(~col("link").startswith(search_url), col("link"))
    site = regexp_extract(direct_link, rf"(?i)\A[a-z]+://{_HOST_PATTERN}", 1).alias(
        "site"
    )
    observed = offers.groupBy("platform", site).agg(
        count("*").alias("offer_count"), lit(False).alias("tracked")
    )
    tracked = platforms.select(
        "platform", lit(0).alias("offer_count"), lit(True).alias("tracked")
    )
    variants = _parse_names(
        observed.unionByName(tracked, allowMissingColumns=True)
    ).withColumn("site", _normalize_name("site"))
    variants = materialize(variants, "platform-spellings")

    first_word = get(words("name"), 0)
    brand_sites = (
        variants.filter(col("site") == first_word)
        .groupBy("brand")
        .agg(F.min("site").alias("own_site"))
    )
    resolved = join_summary(variants, brand_sites, ["brand"], "left").withColumn(
        "identity", coalesce("own_site", "brand")
    )
    name_priority = struct(~col("tracked"), "is_host", -col("offer_count"), "name")
    sellers = (
        resolved.groupBy("identity", "name", "is_host")
        .agg(
            F.sum("offer_count").alias("offer_count"),
            bool_or("tracked").alias("tracked"),
        )
        .groupBy("identity")
        .agg(
            F.min(name_priority)["name"].alias("seller"),
            bool_or("tracked").alias("is_tracked"),
            F.sum("offer_count").alias("seller_offers"),
        )
    )
    rule = (
        when(col("platform") == col("seller"), "unchanged")
        .when(coalesce(normalize_whitespace("platform"), lit("")) == "", "unnamed")
        .when(col("shop").isNotNull(), "marketplace_shop")
        .when(col("is_host"), "host_name")
        .when(col("brand") == _normalize_name("seller"), "spelling")
        .otherwise("same_site")
    )
    platform_counts = (
        resolved.filter(~col("tracked"))
        .groupBy("platform", "shop", "is_host", "brand", "identity")
        .agg(F.sum("offer_count").alias("offer_count"))
    )
    return join_summary(platform_counts, sellers, ["identity"]).select(
        "platform",
        "seller",
        "shop",
        rule.alias("rule"),
        "is_tracked",
        "offer_count",
        "seller_offers",
    )


def with_seller_names(offers: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Replace each offer's ``platform`` with its canonical seller name from ``merge_platform_names``."""
    joined = join_summary(
        offers, name_mapping.select("platform", "seller"), ["platform"], "left"
    )
    return joined.withColumn("platform", coalesce("seller", "platform")).drop("seller")
