"""Streaming ingestion and health metrics for landed responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from offerlens.functions.times import hour_start
from offerlens.operators.documents import (
    build_documents,
    current_answers,
    empty_documents,
    merge_documents,
)
from offerlens.operators.history import retain_latest, with_query_key
from offerlens.operators.ingest import (
    RESPONSE_KINDS,
    classify_responses,
    prune_responses,
    extract_offers,
    extract_offers_and_rejections,
)
from offerlens.sources.keyed_table import KeyedTable
from offerlens.sources.store import Store
from offerlens.streaming.deliveries import deduplicate_by_id
from offerlens.workspace import persisted

_HEALTH_SCHEMA = """
    hour_start TIMESTAMP_NTZ, responses BIGINT, no_body BIGINT, undecodable BIGINT, no_results BIGINT,
    usable BIGINT, failure_share DOUBLE
"""


def refresh_batch(
    store: Store, responses: DataFrame, limit: int, search_url: str
) -> None:
    """Upsert a batch into the offer history and rebuild the documents for the affected keys.

    This is idempotent without tracking processed responses: a redelivered offer either duplicates a
    retained one, or was already evicted and is evicted again. A key without deals gets an empty document,
    so the store's contents don't depend on batch boundaries.
    """
    with persisted(with_query_key(extract_offers(responses, search_url))) as offers:
        if offers.isEmpty():
            return
        with persisted(store.history.read(keys_of=offers)) as history:
            new_offers = offers.join(
                history.select("response_id").distinct(), "response_id", "left_anti"
            )
            updated_history = store.history.upsert(
                retain_latest(history.unionByName(new_offers), limit)
            )
    retained = retain_latest(updated_history, limit)
    store.documents.upsert(
        merge_documents(
            empty_documents(retained), build_documents(current_answers(retained))
        )
    )


def intake(responses: DataFrame, search_url: str) -> DataFrame:
    """Extract offers and rejections from deduplicated responses. Bodies are decoded before deduplication."""
    return extract_offers_and_rejections(
        deduplicate_by_id(prune_responses(responses), "response_id"), search_url
    )


def health_table(store: Store) -> KeyedTable:
    """Return the sink table for ``fetch_health``."""
    return store.table("fetch_health", _HEALTH_SCHEMA, ["hour_start"])


def fetch_health(responses: DataFrame) -> DataFrame:
    """Count responses by kind for each clock hour and compute the fraction that were unusable."""
    kinds = classify_responses(responses).select(
        "response_id", hour_start("fetched_at").alias("hour_start"), "kind"
    )
    kind_counts = [count_if(col("kind") == kind).alias(kind) for kind in RESPONSE_KINDS]
    return (
        deduplicate_by_id(kinds, "response_id")
        .groupBy("hour_start")
        .agg(count("*").alias("responses"), *kind_counts)
        .withColumn(
            "failure_share", (col("responses") - col("usable")) / col("responses")
        )
    )
