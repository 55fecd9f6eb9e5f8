"""Jobs that ingest responses and maintain the offer history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from offerlens.functions.links import SEARCH_URL
from offerlens.operators import history, ingest, sellers
from offerlens.operators.history import RETAINED_OFFERS
from offerlens.operators.membership import drop_keys
from offerlens.sources.master_csv import replace_master_csv
from offerlens.sources.store import Store
from offerlens.sources.tables import read_table, write_table
from offerlens.workspace import drop_materialized, materialize


def ingest_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    responses: str | None = None,
    output: str | None = None,
    quarantine: str | None = None,
    search_url: str = SEARCH_URL,
) -> DataFrame:
    """Parse raw responses into a table of typed offers and quarantine unusable responses."""
    raw_responses = read_table(spark, data_dir, "search_responses", responses)
    decoded = materialize(
        ingest.deduplicate_responses(raw_responses), "decoded-responses"
    )
    write_table(
        decoded.filter(col("kind") != "usable").drop("items"), quarantine, "quarantine"
    )
    offers = write_table(
        ingest.extract_decoded_offers(decoded, search_url), output, "offers"
    )
    drop_materialized(decoded)
    return offers


def rejected_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    responses: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Return responses that have no item list, and write them with their bodies to a quarantine table."""
    rejected = ingest.get_rejected_responses(
        read_table(spark, data_dir, "search_responses", responses)
    )
    return write_table(rejected, quarantine, "quarantine").drop("body")


def scan_responses(
    spark: SparkSession, data_dir: str, *, responses: str | None = None
) -> DataFrame:
    """Return each distinct response with its classification and item count."""
    decoded = ingest.decode_responses(
        read_table(spark, data_dir, "search_responses", responses), members=()
    )
    return (
        decoded.withColumn("item_count", array_size("items"))
        .drop("body", "items")
        .distinct()
    )


def explode_items(
    spark: SparkSession, data_dir: str, *, responses: str | None = None
) -> DataFrame:
    """Explode responses into one row per raw item, to trace why an offer is missing."""
    return ingest.classify_item_outcomes(
        read_table(spark, data_dir, "search_responses", responses)
    )


def clean_prices(
    spark: SparkSession, data_dir: str, *, responses: str | None = None
) -> DataFrame:
    """Count price labels by format and report which can be parsed, to detect provider format changes."""
    return ingest.profile_price_formats(
        read_table(spark, data_dir, "search_responses", responses)
    )


def ingest_funnel(
    spark: SparkSession, data_dir: str, *, responses: str | None = None
) -> DataFrame:
    """Report daily counts of the responses and items that produced offers and those that did not."""
    return ingest.ingest_funnel(
        read_table(spark, data_dir, "search_responses", responses)
    )


def refresh_offer_history(
    spark: SparkSession,
    data_dir: str,
    *,
    responses: str | None = None,
    store: str | None = None,
    limit: int = RETAINED_OFFERS,
    search_url: str = SEARCH_URL,
) -> DataFrame:
    """Merge new responses into the store's history table, apply the retention limit, and rebuild the master CSV.

    Returns the histories that changed. The history is committed last, so a run that fails before the commit
    can be safely retried. Reruns never store an offer twice.
    """
    target_store = Store(spark, store, data_dir)
    existing = target_store.history.read()
    raw_responses = read_table(spark, data_dir, "search_responses", responses)
    refreshed = materialize(
        history.ingest_into_history(existing, raw_responses, limit, search_url),
        "refreshed-histories",
    )
    if not refreshed.isEmpty():
        unchanged = drop_keys(existing, refreshed.select("query_key"))
        replace_master_csv(
            refreshed.drop("is_new").unionByName(unchanged),
            target_store.location("master_csv"),
        )
        target_store.history.upsert(refreshed)
    return refreshed.select(
        "query_key", "response_id", "pos", "platform", "price", "fetched_at", "is_new"
    )


def retain_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    limit: int = RETAINED_OFFERS,
) -> DataFrame:
    """Write the latest offers per query key as a new history, and return them with each key's eviction count."""
    offers = read_table(spark, data_dir, "offers")
    retained = write_table(
        history.retain_latest(history.with_query_key(offers), limit), output, "history"
    )
    return history.with_evicted_count(retained, offers, limit).select(
        "query_key",
        "recency",
        "response_id",
        "pos",
        "search_query",
        "platform",
        "price",
        "fetched_at",
        "evicted",
    )


def dedupe_offers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a deduplicated history with one row per distinct offer per day it was seen."""
    deduplicated = write_table(
        history.dedupe_offers(read_table(spark, data_dir, "offers")),
        output,
        "compact-offers",
    )
    return deduplicated.select(
        "response_id",
        "pos",
        "search_query",
        "platform",
        "product_name",
        "link",
        "price",
        "fetched_at",
        "last_seen",
        "copies",
    )


def preview_offers(spark: SparkSession, data_dir: str, *, count: int = 2) -> DataFrame:
    """Return the first ``count`` accepted offers per stored response, to spot-check fetch results."""
    return history.preview_offers(read_table(spark, data_dir, "offers"), count)


def query_key_collisions(
    spark: SparkSession, data_dir: str, *, limit: int = RETAINED_OFFERS
) -> DataFrame:
    """Find search query variants that share a history and a result document but are scored separately."""
    return history.find_key_collisions(read_table(spark, data_dir, "offers"), limit)


def offer_quality_report(
    spark: SparkSession, data_dir: str, *, search_url: str = SEARCH_URL
) -> DataFrame:
    """Count duplicates and invalid prices, titles, ratings, links and dates per seller."""
    return sellers.quality_report(read_table(spark, data_dir, "offers"), search_url)
