"""Streaming aggregations over the request log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    struct,
    when,
    window,
)

from offerlens.functions.times import (
    hour_start,
    microseconds_between,
    seconds,
    time_bucket_index,
)
from offerlens.operators.documents import first_pages
from offerlens.operators.ingest import classify_responses
from offerlens.operators.requests import (
    CACHED_ROUTE,
    FETCH_TIMEOUT_SECONDS,
    SEARCH_ROUTE,
    filter_valid_searches,
    validate_requests,
)
from offerlens.operators.skew import join_summary
from offerlens.sources.keyed_table import KeyedTable
from offerlens.sources.store import Store
from offerlens.streaming.deliveries import deduplicate_by_id
from offerlens.workspace import persisted

BURST_GAP_MINUTES = 30

_COUNTS_SCHEMA = "requests BIGINT, search_route_requests BIGINT"
_DEMAND_SCHEMA = f"window_start TIMESTAMP_NTZ, query_key STRING, window_end TIMESTAMP_NTZ, {_COUNTS_SCHEMA}"
_ACTIVITY_SCHEMA = f"query_key STRING, slot BIGINT, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, {_COUNTS_SCHEMA}"
_OUTCOMES_SCHEMA = (
    "request_id BIGINT, outcome STRING, response_id BIGINT, latency_us BIGINT"
)
_LOOKUPS_SCHEMA = (
    "hour_start TIMESTAMP_NTZ, query_key STRING, lookups BIGINT, saved_at TIMESTAMP_NTZ"
)


def _deduplicate_and_validate(requests: DataFrame) -> DataFrame:
    return validate_requests(deduplicate_by_id(requests, "request_id"))


def _request_counts() -> list[Column]:
    return [
        count("*").alias("requests"),
        count_if(col("route") == SEARCH_ROUTE).alias("search_route_requests"),
    ]


def demand_table(store: Store) -> KeyedTable:
    """Return the sink table for ``sliding_demand``."""
    return store.table("search_demand", _DEMAND_SCHEMA, ["window_start", "query_key"])


def sliding_demand(
    requests: DataFrame, window_duration: str = "60 minutes", slide: str = "15 minutes"
) -> DataFrame:
    """Count valid requests per query key over sliding windows."""
    return (
        _deduplicate_and_validate(requests)
        .filter("is_valid")
        .groupBy(window("requested_at", window_duration, slide), "query_key")
        .agg(*_request_counts())
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .drop("window")
    )


def activity_table(store: Store) -> KeyedTable:
    """Return the sink table for ``slot_activity``."""
    return store.table("search_activity", _ACTIVITY_SCHEMA, ["query_key", "slot"])


def slot_activity(
    requests: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Aggregate valid requests per query key and time slot.

    Slots are as long as the session gap, so a slot never spans two sessions. Unlike a session window,
    this needs no watermark and spreads a hot key over many tasks.
    """
    return (
        _deduplicate_and_validate(requests)
        .filter("is_valid")
        .groupBy(
            "query_key",
            time_bucket_index("requested_at", 60 * gap_minutes).alias("slot"),
        )
        .agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
            *_request_counts(),
        )
    )


def sessionize_activity(
    activity: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Merge each key's ``slot_activity`` into sessions (bursts), split on gaps longer than ``gap_minutes``."""
    key_window = Window.partitionBy("query_key").orderBy("slot")
    is_new_session = col("first_at") > lag("last_at").over(key_window) + seconds(
        60 * gap_minutes
    )
    return (
        activity.withColumn("after_silence", is_new_session)
        .withColumn("burst", count_if("after_silence").over(key_window))
        .groupBy("query_key", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("requests").alias("requests"),
            F.sum("search_route_requests").alias("search_route_requests"),
        )
        .drop("burst")
    )


def outcome_table(store: Store) -> KeyedTable:
    """Return the sink table for ``request_outcomes``."""
    return store.table("request_outcomes", _OUTCOMES_SCHEMA, ["request_id"])


def request_outcomes(
    requests: DataFrame,
    responses: DataFrame,
    timeout_seconds: int = FETCH_TIMEOUT_SECONDS,
) -> DataFrame:
    """Classify each valid search as ``answered``, ``failed`` or ``timed_out`` and compute its latency.

    A stream-stream outer join requires a watermark, so this unions and aggregates the streams instead. A
    request stays ``timed_out`` until a response fetched within the timeout arrives, however late it is
    delivered. Time is bucketed into slots as long as the timeout, and each response is grouped by request
    ID in both its own slot and the previous one. This limits a request's state to two slots of responses.
    """
    searches = filter_valid_searches(requests).select(
        "request_id",
        time_bucket_index("requested_at", timeout_seconds).alias("slot"),
        "requested_at",
    )
    slot = time_bucket_index("fetched_at", timeout_seconds)
    replies = classify_responses(responses.dropna(subset=["request_id"])).select(
        "request_id",
        explode(array(slot - 1, slot)).alias("slot"),
        struct(
            "fetched_at", "response_id", (col("kind") == "usable").alias("usable")
        ).alias("reply"),
    )

    def is_within_timeout(reply: Column) -> Column:
        return reply["fetched_at"].between(
            col("requested_at"), col("requested_at") + seconds(timeout_seconds)
        )

    outcome = (
        when(col("reply").isNull(), "timed_out")
        .when(col("reply.usable"), "answered")
        .otherwise("failed")
    )
    return (
        searches.unionByName(replies, allowMissingColumns=True)
        .groupBy("request_id", "slot")
        .agg(
            F.min("requested_at").alias("requested_at"),
            collect_set("reply").alias("replies"),
        )
        .dropna(subset=["requested_at"])
        .withColumn("reply", array_min(F.filter("replies", is_within_timeout)))
        .select(
            "request_id",
            outcome.alias("outcome"),
            "reply.response_id",
            microseconds_between("requested_at", "reply.fetched_at").alias(
                "latency_us"
            ),
        )
    )


def lookup_table(store: Store) -> KeyedTable:
    """Return the sink table for ``hourly_lookups``, which includes the served document's ``saved_at``, if any."""
    return store.table("lookups", _LOOKUPS_SCHEMA, ["hour_start", "query_key"])


def hourly_lookups(requests: DataFrame) -> DataFrame:
    """Count cache lookups per query key and clock hour."""
    return (
        _deduplicate_and_validate(requests.filter(col("route") == CACHED_ROUTE))
        .groupBy(hour_start("requested_at").alias("hour_start"), "query_key")
        .agg(count("*").alias("lookups"))
    )


def record_lookups(store: Store, lookups: DataFrame) -> None:
    """Join a batch of ``hourly_lookups`` to the documents and upsert it. Pre-aggregating avoids join skew."""
    with persisted(lookups):
        cached_docs = first_pages(store.documents.read(keys_of=lookups)).select(
            "query_key", "saved_at"
        )
        lookup_table(store).upsert(
            join_summary(lookups, cached_docs, ["query_key"], "left")
        )


def hit_rates(lookups: DataFrame) -> DataFrame:
    """Compute the hourly cache hit rate and oldest served ``saved_at`` from ``lookup_table`` rows."""
    hits = F.sum(when(col("saved_at").isNotNull(), col("lookups")).otherwise(0))
    return lookups.groupBy("hour_start").agg(
        F.sum("lookups").alias("lookups"),
        hits.alias("hits"),
        (hits / F.sum("lookups")).alias("hit_rate"),
        F.min("saved_at").alias("oldest_saved_at"),
    )
