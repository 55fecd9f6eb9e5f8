"""Structured Streaming jobs that incrementally update store tables from file sources.

Each job resumes from its ``checkpoint``, which defaults to a location in the store. Without a trigger
``interval`` it processes all available files and returns the table; with one it runs indefinitely.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerlens.functions.links import SEARCH_URL
from offerlens.operators import documents, history, ingest, listings
from offerlens.operators.history import RETAINED_OFFERS
from offerlens.sources.store import Store
from offerlens.sources.tables import stream_table
from offerlens.streaming import offers as offer_streams
from offerlens.streaming import requests as request_streams
from offerlens.streaming import responses as response_streams
from offerlens.streaming.runner import (
    start_append_stream,
    start_update_stream,
    await_termination,
)


def _checkpoint_location(target: Store, checkpoint: str | None, name: str) -> str:
    return checkpoint or target.location(f"checkpoints/{name}")


def refresh_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    store: str | None = None,
    checkpoint: str | None = None,
    interval: str | None = None,
    limit: int = RETAINED_OFFERS,
    search_url: str = SEARCH_URL,
) -> DataFrame:
    """Update offer histories and documents as responses arrive, rescoring only the affected searches.

    If ``store`` is set, it builds on the offers and documents in ``data_dir``, as in the batch jobs. Run
    ``compact_store`` first, or every micro-batch scans them. Without ``store``, the stream writes to an
    empty temporary store.
    """
    target = Store(spark, store, data_dir if store else None)
    responses = stream_table(spark, data_dir, "search_responses", source)
    process_batch = partial(
        response_streams.refresh_batch, target, limit=limit, search_url=search_url
    )
    await_termination(
        start_update_stream(
            responses,
            process_batch,
            _checkpoint_location(target, checkpoint, "refresh"),
            interval,
        )
    )
    return documents.current_answers(
        history.retain_latest(target.history.read(), limit)
    ).select(
        "response_id",
        "pos",
        "query_key",
        "search_query",
        "platform",
        "price",
        "deal_score",
        "recommendation",
        "savings",
        "total_listings",
    )


def stream_ingest_offers(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    store: str | None = None,
    checkpoint: str | None = None,
    interval: str | None = None,
    search_url: str = SEARCH_URL,
) -> DataFrame:
    """Append each incoming response's offers, or its rejection reason, once to the store's ``intake_log``.

    The log is partitioned by response ``kind``. Returns the logged offers aggregated by day and seller.
    """
    target = Store(spark, store)
    intake_rows = response_streams.intake(
        stream_table(spark, data_dir, "search_responses", source), search_url
    )
    log_path = target.location("intake_log")
    await_termination(
        start_append_stream(
            intake_rows,
            log_path,
            "kind",
            _checkpoint_location(target, checkpoint, "intake"),
            interval,
        )
    )
    return ingest.daily_intake(
        spark.read.schema(intake_rows.schema)
        .parquet(log_path)
        .filter("kind = 'usable'")
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    store: str | None = None,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track hourly counts of search provider errors and malformed responses."""
    target = Store(spark, store)
    table = response_streams.health_table(target)
    health = response_streams.fetch_health(
        stream_table(spark, data_dir, "search_responses", source)
    )
    await_termination(
        start_update_stream(
            health,
            table.upsert,
            _checkpoint_location(target, checkpoint, "fetch_health"),
            interval,
        )
    )
    return table.read()


def stream_new_low_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    store: str | None = None,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert whenever a search reaches a new lowest price. Late-arriving offers may revise alerts."""
    target = Store(spark, store)
    table = offer_streams.record_low_table(target)
    offers = stream_table(spark, data_dir, "offers", source)
    process_batch = partial(offer_streams.update_record_lows, table)
    await_termination(
        start_update_stream(
            offers,
            process_batch,
            _checkpoint_location(target, checkpoint, "record_lows"),
            interval,
        )
    )
    return table.read().dropna(subset=["previous_low"])


def stream_latest_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    store: str | None = None,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest price of each listing as offers arrive."""
    target = Store(spark, store)
    table = offer_streams.listing_table(target)
    latest_listings = listings.latest_listings(
        stream_table(spark, data_dir, "offers", source)
    )
    await_termination(
        start_update_stream(
            latest_listings,
            table.upsert,
            _checkpoint_location(target, checkpoint, "listings"),
            interval,
        )
    )
    return table.read()


def stream_search_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    store: str | None = None,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count requests per search over a one-hour window that slides every 15 minutes."""
    target = Store(spark, store)
    table = request_streams.demand_table(target)
    demand = request_streams.sliding_demand(
        stream_table(spark, data_dir, "search_requests", source)
    )
    await_termination(
        start_update_stream(
            demand,
            table.upsert,
            _checkpoint_location(target, checkpoint, "search_demand"),
            interval,
        )
    )
    return table.read()


def stream_search_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    store: str | None = None,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each search's requests into bursts that a single fetch could serve."""
    target = Store(spark, store)
    table = request_streams.activity_table(target)
    activity = request_streams.slot_activity(
        stream_table(spark, data_dir, "search_requests", source)
    )
    await_termination(
        start_update_stream(
            activity,
            table.upsert,
            _checkpoint_location(target, checkpoint, "search_activity"),
            interval,
        )
    )
    return request_streams.sessionize_activity(table.read())


def stream_cache_hit_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    store: str | None = None,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the hourly cache hit rate and the age of the cached documents."""
    target = Store(spark, store, data_dir)
    lookups = request_streams.hourly_lookups(
        stream_table(spark, data_dir, "search_requests", source)
    )
    process_batch = partial(request_streams.record_lookups, target)
    await_termination(
        start_update_stream(
            lookups,
            process_batch,
            _checkpoint_location(target, checkpoint, "lookups"),
            interval,
        )
    )
    return request_streams.hit_rates(request_streams.lookup_table(target).read())


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: str | None = None,
    responses: str | None = None,
    store: str | None = None,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match search requests to their responses to track latency, failures and timeouts."""
    target = Store(spark, store)
    table = request_streams.outcome_table(target)
    outcomes = request_streams.request_outcomes(
        stream_table(spark, data_dir, "search_requests", requests),
        stream_table(spark, data_dir, "search_responses", responses),
    )
    await_termination(
        start_update_stream(
            outcomes,
            table.upsert,
            _checkpoint_location(target, checkpoint, "request_outcomes"),
            interval,
        )
    )
    return table.read()
