"""Parse raw shopping-search responses into typed offers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    substring,
    to_date,
    transform,
    when,
    zeroifnull,
)

from offerlens.functions.expressions import materialize_column
from offerlens.functions.json_text import decode_json
from offerlens.functions.links import SEARCH_URL, fallback_link, resolve_link
from offerlens.functions.numbers import decimal_number, truncated_number
from offerlens.functions.prices import parse_price
from offerlens.functions.text import normalize_whitespace

# Maximum items ingested per response, maximum title length, and the default seller name.
ITEMS_PER_RESPONSE = 15
TITLE_LENGTH = 60
UNKNOWN_SELLER = "Unknown"

# Response item fields used to build an offer.
ITEM_FIELDS = (
    "title",
    "source",
    "price",
    "rating",
    "reviews",
    "thumbnail",
    "product_link",
    "link",
)

# Response classifications, ordered from worst to best.
RESPONSE_KINDS = ("no_body", "undecodable", "no_results", "usable")

# Columns kept for rejected responses.
REJECTION_COLUMNS = (
    "response_id",
    "search_query",
    "fetched_at",
    "kind",
    "reason",
    "body",
)


def decode_responses(
    responses: DataFrame, members: Sequence[str] = ITEM_FIELDS
) -> DataFrame:
    """Add each response's ``kind``, its ``items`` if it is usable, and the provider's ``reason`` if not.

    A response is usable if its body is a JSON object with a ``shopping_results`` array. Only the item fields
    in ``members`` are decoded, all as strings, since providers send numbers both quoted and unquoted.
    """
    item_fields_ddl = ", ".join(f"{field}: STRING" for field in members)
    schema = (
        f"STRUCT<error: STRING, shopping_results: ARRAY<STRUCT<{item_fields_ddl}>>>"
    )
    kind = (
        when(col("body").isNull(), "no_body")
        .when(col("answer").isNull(), "undecodable")
        .when(col("answer.shopping_results").isNull(), "no_results")
        .otherwise("usable")
    )
    return (
        responses.withColumn("answer", materialize_column(decode_json("body", schema)))
        .withColumns({"kind": kind, "items": col("answer.shopping_results")})
        .withColumn(
            "reason",
            when(col("kind") == "no_results", coalesce("answer.error", lit("unknown"))),
        )
        .drop("answer")
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``kind`` and ``reason`` as ``decode_responses`` does, without decoding the items."""
    return decode_responses(responses, members=()).drop("items")


def prune_responses(responses: DataFrame, limit: int = ITEMS_PER_RESPONSE) -> DataFrame:
    """Decode and prune responses to reduce shuffle size: keep the first ``limit`` items, and ``body`` only if rejected."""
    rejected_body = when(col("kind") != "usable", col("body"))
    decoded = decode_responses(responses).withColumns(
        {"body": rejected_body, "items": F.slice("items", 1, limit)}
    )
    return decoded.select(*REJECTION_COLUMNS, "items")


def deduplicate_responses(
    responses: DataFrame, limit: int = ITEMS_PER_RESPONSE
) -> DataFrame:
    """Deduplicate the output of ``prune_responses`` and count ``deliveries``. Assumes redeliveries are identical."""
    return (
        prune_responses(responses, limit)
        .groupBy(*REJECTION_COLUMNS, "items")
        .agg(count("*").alias("deliveries"))
    )


def explode_items(
    decoded: DataFrame, limit: int | None = ITEMS_PER_RESPONSE
) -> DataFrame:
    """Explode each decoded response's first ``limit`` items (all if None) into rows of ``pos`` and item fields."""
    items = col("items") if limit is None else F.slice("items", 1, limit)
    return (
        decoded.withColumn("search_query", normalize_whitespace("search_query"))
        .select(
            "response_id",
            "search_query",
            "fetched_at",
            posexplode(items).alias("pos", "item"),
        )
        .select("response_id", "pos", "search_query", "fetched_at", "item.*")
    )


def parse_item_prices(items: DataFrame) -> DataFrame:
    """Parse ``price`` labels into amounts and drop items that fail to parse. Negative amounts are kept."""
    return items.withColumn("price", materialize_column(parse_price("price"))).filter(
        col("price").isNotNull()
    )


def normalize_offers(
    items: DataFrame,
    search_url: str = SEARCH_URL,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Map priced items to the offer schema, filling missing fields with defaults and keeping ``passthrough_columns``."""
    title = coalesce("title", "search_query")
    return items.select(
        "response_id",
        "pos",
        substring(title, 1, TITLE_LENGTH).alias("product_name"),
        "search_query",
        coalesce("source", lit(UNKNOWN_SELLER)).alias("platform"),
        "price",
        zeroifnull(decimal_number("rating")).alias("rating"),
        zeroifnull(truncated_number("reviews")).alias("reviews"),
        coalesce("thumbnail", lit("")).alias("thumbnail"),
        resolve_link(
            "product_link", "link", fallback_link(title, "source", search_url)
        ).alias("link"),
        to_date("fetched_at").alias("offer_date"),
        "fetched_at",
        *passthrough_columns,
    )


def extract_decoded_offers(
    decoded: DataFrame, search_url: str = SEARCH_URL, limit: int = ITEMS_PER_RESPONSE
) -> DataFrame:
    """Extract offers from decoded responses. ``limit`` is applied first, so unpriced items count toward it."""
    return normalize_offers(
        parse_item_prices(explode_items(decoded, limit)), search_url
    )


def extract_offers(
    responses: DataFrame, search_url: str = SEARCH_URL, limit: int = ITEMS_PER_RESPONSE
) -> DataFrame:
    """Deduplicate raw responses and extract their offers."""
    return extract_decoded_offers(
        deduplicate_responses(responses, limit), search_url, limit
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return responses that have no item list, with their rejection reason, raw ``body`` and delivery count."""
    rejected = classify_responses(responses).filter(col("kind") != "usable")
    return rejected.groupBy(*REJECTION_COLUMNS).agg(count("*").alias("deliveries"))


def extract_offers_and_rejections(
    decoded: DataFrame, search_url: str = SEARCH_URL
) -> DataFrame:
    """Build one table from ``prune_responses`` output: offers (``kind`` usable) and rejections with reason and body."""
    is_usable = col("kind") == "usable"
    items = (
        decoded.withColumn(
            "search_query",
            when(is_usable, normalize_whitespace("search_query")).otherwise(
                col("search_query")
            ),
        )
        .select(*REJECTION_COLUMNS, posexplode_outer("items").alias("pos", "item"))
        .select(*REJECTION_COLUMNS, "pos", "item.*")
        .withColumn("price", materialize_column(parse_price("price")))
        .filter(col("price").isNotNull() | ~is_usable)
    )
    normalized = normalize_offers(items, search_url, ["kind", "reason", "body"])
    return normalized.withColumns(
        {
            name: when(is_usable, col(name))
            for name in normalized.columns
            if name not in REJECTION_COLUMNS
        }
    )


def classify_item_outcomes(
    responses: DataFrame, limit: int = ITEMS_PER_RESPONSE
) -> DataFrame:
    """Label each deduplicated response item with its outcome (``fate``): ``offer``, ``unpriced`` or ``cut``."""
    decoded = (
        decode_responses(responses, members=["title", "source", "price"])
        .drop("body")
        .distinct()
    )
    outcome = (
        when(col("pos") >= limit, "cut")
        .when(col("price").isNull(), "unpriced")
        .otherwise("offer")
    )
    return (
        explode_items(decoded, limit=None)
        .withColumnRenamed("price", "price_label")
        .withColumn("price", parse_price("price_label"))
        .withColumn("fate", outcome)
    )


def profile_price_formats(responses: DataFrame) -> DataFrame:
    """Count total and parseable price labels per format (``form``), with each number masked as 9."""
    price_format = regexp_replace("price_label", "[0-9][0-9,]*", "9").alias("form")
    return (
        classify_item_outcomes(responses)
        .groupBy(price_format)
        .agg(
            count("*").alias("items"),
            count("price").alias("readable"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def ingest_funnel(responses: DataFrame, limit: int = ITEMS_PER_RESPONSE) -> DataFrame:
    """Count the deliveries, responses and items dropped at each ingestion step, per day."""
    decoded = decode_responses(responses, members=["price"])
    prices = transform(
        F.slice("items.price", 1, limit), lambda label: parse_price(label)
    )
    response_stats = (
        decoded.withColumn("prices", prices)
        .groupBy(
            "response_id",
            to_date("fetched_at").alias("fetch_date"),
            array_size("items").alias("items"),
            array_size("prices").alias("considered"),
            array_size(array_compact("prices")).alias("offers"),
            array_size(F.filter("prices", lambda price: price < 0)).alias("negative"),
        )
        .count()
    )
    metrics = {
        "item_count": col("items"),
        "cut_items": col("items") - col("considered"),
        "unpriced_items": col("considered") - col("offers"),
        "offer_count": col("offers"),
        "negative_offers": col("negative"),
    }
    return response_stats.groupBy("fetch_date").agg(
        F.sum("count").alias("deliveries"),
        count("*").alias("responses"),
        count_if(col("items").isNull()).alias("unusable"),
        count_if(col("offers") == 0).alias("empty_responses"),
        *(zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()),
    )


def daily_intake(offers: DataFrame) -> DataFrame:
    """Compute the offer count, distinct response count and price range per day and seller."""
    return offers.groupBy("offer_date", "platform").agg(
        count("*").alias("offer_count"),
        count_distinct("response_id").alias("responses"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
