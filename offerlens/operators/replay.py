"""Point-in-time reconstruction of the rolling history and the service's responses.

Requests are not replayed sequentially. Each key's offers are numbered in arrival order, so its history
at any point in time is a range of at most ``limit`` sequence numbers. That range is selected with a window
function or, for hot keys, an equi-join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from offerlens.functions.prices import valid_price_or_null
from offerlens.functions.times import seconds
from offerlens.operators.deals import priced, with_scores
from offerlens.operators.documents import document_summaries
from offerlens.operators.history import (
    ARRIVAL_ORDER_COLUMNS,
    FETCH_KEY_COLUMNS,
    RETAINED_OFFERS,
    distinct_offers,
    is_first_occurrence,
    retain_latest,
    with_query_key,
)
from offerlens.operators.hot_keys import split_hot_keys
from offerlens.operators.requests import (
    CACHED_ROUTE,
    FETCH_TIMEOUT_SECONDS,
    SEARCH_ROUTE,
    deduplicate_requests,
)
from offerlens.operators.skew import (
    with_running_aggregates,
    join_summary,
    max_before,
    sum_before,
    time_block,
)
from offerlens.workspace import materialize


def _join_retained_offers(
    snapshots: DataFrame, offers: DataFrame, limit: int
) -> DataFrame:
    """Join each snapshot to its search's priced offers that the history retained at that point in time.

    In ``snapshots``, ``arrived`` counts the key's rows received so far. In ``offers``, ``earlier`` counts the
    preceding rows and ``copies`` the offer's occurrences, capped at ``limit``. The output column ``held`` is
    the number of copies still retained.
    """
    arrived_count = col("arrived")
    first_seq = col("earlier") + 1
    last_seq = col("earlier") + col("copies")
    # An offer is retained while `arrived_count` is between `first_seq` and `last_seq + limit - 1`, inclusive.
    buckets = sequence(floor(first_seq / limit), floor((last_seq + limit - 1) / limit))
    return (
        snapshots.withColumn("stretch", floor(arrived_count / limit))
        .join(
            priced(offers).withColumn("stretch", explode(buckets)),
            ["search_query", "stretch"],
        )
        .withColumn(
            "held",
            least(last_seq, arrived_count)
            - greatest(col("earlier"), arrived_count - limit),
        )
        .filter(col("held") > 0)
    )


def _price_ranges_by_join(offers: DataFrame, limit: int) -> DataFrame:
    """Return each fetch's lowest retained ``price`` and its search's retained price range, for keys of any size."""
    deduplicated = with_query_key(
        distinct_offers(offers, "search_query", "fetched_at", "price")
    )
    numbered = with_running_aggregates(
        deduplicated,
        ["query_key"],
        ARRIVAL_ORDER_COLUMNS,
        time_block("fetched_at"),
        earlier=sum_before(lit(1)),
    )
    fetch_key = struct("fetched_at", "response_id").alias("fetch")
    numbered = materialize(
        numbered.select("search_query", fetch_key, "price", "earlier"),
        "numbered-offers",
    )

    fetch_snapshots = numbered.groupBy("search_query", "fetch").agg(
        (F.max("earlier") + 1).alias("arrived")
    )
    offer_history = numbered.withColumnRenamed("fetch", "offer_fetch").withColumn(
        "copies", lit(1)
    )
    return (
        _join_retained_offers(fetch_snapshots, offer_history, limit)
        .groupBy("search_query", "stretch", "fetch.fetched_at", "fetch.response_id")
        .agg(
            F.min(when(col("offer_fetch") == col("fetch"), col("price"))).alias(
                "price"
            ),
            count("*").alias("window_offers"),
            F.min("price").alias("global_min"),
            F.max("price").alias("global_max"),
        )
        .dropna(subset=["price"])
        .drop("stretch")
    )


def _price_ranges_by_window(offers: DataFrame, limit: int) -> DataFrame:
    """Compute the same result as ``_price_ranges_by_join`` using window functions, for keys that fit in one task.

    Reuses the offers' partitioning by ``query_key``.
    """
    arrival_window = Window.partitionBy("query_key").orderBy(
        *ARRIVAL_ORDER_COLUMNS, "search_query", "price"
    )
    numbered = offers.withColumns(
        {
            "place": dense_rank().over(arrival_window).cast("bigint"),
            "is_first": is_first_occurrence(arrival_window),
        }
    ).filter("is_first")

    search_window, fetch_window = (
        Window.partitionBy("query_key", *columns).orderBy("place")
        for columns in (["search_query"], FETCH_KEY_COLUMNS)
    )
    search_frame, fetch_frame = (
        window.rangeBetween(1 - limit, 0) for window in (search_window, fetch_window)
    )
    price_ranges = numbered.withColumn("usable", valid_price_or_null()).select(
        *FETCH_KEY_COLUMNS,
        F.min("usable").over(fetch_frame).alias("price"),
        count("usable").over(search_frame).alias("window_offers"),
        F.min("usable").over(search_frame).alias("global_min"),
        F.max("usable").over(search_frame).alias("global_max"),
        lead("place").over(fetch_window).isNull().alias("ends_fetch"),
    )
    return (
        price_ranges.filter("ends_fetch")
        .dropna(subset=["search_query", "price"])
        .drop("ends_fetch")
    )


def replay_deal_scores(offers: DataFrame, limit: int = RETAINED_OFFERS) -> DataFrame:
    """Score each fetch's cheapest offer against the history as it stood immediately after that fetch."""
    counts_by_query = with_query_key(offers.groupBy("search_query").count())
    regular_offers, hot_offers = split_hot_keys(
        with_query_key(offers), "query_key", counts_by_query
    )
    price_ranges = _price_ranges_by_window(regular_offers, limit).unionByName(
        _price_ranges_by_join(hot_offers, limit)
    )
    return with_scores(price_ranges).select(
        *FETCH_KEY_COLUMNS,
        "price",
        "window_offers",
        "global_min",
        "global_max",
        "deal_score",
        "recommendation",
    )


def _with_answer_time(
    requests: DataFrame, responses: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Add ``fetches``, indicating whether the request triggers a fetch, and ``answered_at``.

    Fetching requests are answered at their first response or on timeout; all others immediately.
    """
    requests = requests.withColumn(
        "fetches", (col("route") == SEARCH_ROUTE) & col("is_valid")
    )
    deadline = col("requested_at") + seconds(timeout_seconds)
    request_times = requests.select("request_id", "requested_at")
    first_responses = (
        join_summary(responses, request_times, ["request_id"])
        .filter(col("fetched_at").between(col("requested_at"), deadline))
        .groupBy("request_id")
        .agg(F.min("fetched_at").alias("responded_at"))
    )
    answered_at = when(col("fetches"), coalesce("responded_at", deadline)).otherwise(
        col("requested_at")
    )
    return requests.join(first_responses, "request_id", "left").select(
        "request_id",
        "route",
        "requested_at",
        "search_query",
        "query_key",
        "fetches",
        answered_at.alias("answered_at"),
    )


def _summarize_fresh_results(
    search_requests: DataFrame, offers: DataFrame, limit: int
) -> DataFrame:
    """Summarize each search request's deals as of ``answered_at`` in ``fresh``, omitting requests with no deals."""
    keyed_offers = with_query_key(
        offers.select("search_query", "platform", "price", *ARRIVAL_ORDER_COLUMNS)
    )
    # Of the offers that predate the first answered search, only each key's latest rows can affect a result.
    is_backlog = col("fetched_at") < search_requests.agg(F.min("answered_at")).scalar()
    visible_offers = (
        retain_latest(keyed_offers.filter(is_backlog), limit)
        .drop("recency")
        .unionByName(keyed_offers.filter(~is_backlog))
    )
    offer_events = visible_offers.groupBy(keyed_offers.columns).agg(
        least(count("*"), lit(limit)).alias("copies")
    )
    request_events = search_requests.select(
        "request_id",
        "search_query",
        "query_key",
        col("answered_at").alias("fetched_at"),
    )
    # Offers have a null request_id, so they sort before requests with the same timestamp.
    timeline = with_running_aggregates(
        offer_events.unionByName(request_events, allowMissingColumns=True),
        ["query_key"],
        ["fetched_at", "request_id", "response_id", "pos"],
        time_block("fetched_at"),
        earlier=sum_before("copies"),
    )
    timeline = materialize(
        timeline.drop("query_key", *ARRIVAL_ORDER_COLUMNS), "request-timeline"
    )

    request_snapshots = timeline.dropna(subset=["request_id"]).select(
        "request_id", "search_query", col("earlier").alias("arrived")
    )
    snapshot_keys = ["search_query", "arrived"]
    summaries = (
        _join_retained_offers(
            request_snapshots.select(*snapshot_keys).distinct(), timeline, limit
        )
        .groupBy(*snapshot_keys, "stretch", "platform", "price")
        .agg(F.sum("held").alias("held"))
        .groupBy(*snapshot_keys, "stretch", "platform")
        .agg(F.min("price").alias("price"), min_by("held", "price").alias("tied"))
        .groupBy(*snapshot_keys, "stretch")
        .agg(
            F.sum("tied").alias("total_listings"),
            F.min(
                struct("price", coalesce("platform", lit("")).alias("platform"))
            ).alias("top"),
        )
    )
    fresh_summary = struct(
        lit(True).alias("readable"),
        col("search_query").alias("stored_query"),
        col("total_listings").alias("result_rows"),
        col("top.platform").alias("top_platform"),
        col("top.price").alias("top_price"),
    )
    return join_summary(request_snapshots, summaries, snapshot_keys).select(
        "request_id", fresh_summary.alias("fresh")
    )


def replay_requests(
    requests: DataFrame,
    responses: DataFrame,
    offers: DataFrame,
    documents: DataFrame,
    limit: int = RETAINED_OFFERS,
    timeout_seconds: int = FETCH_TIMEOUT_SECONDS,
) -> DataFrame:
    """Reconstruct the result served for each logged request from the events that preceded it.

    ``offers`` are added to the history at ``fetched_at``, and ``documents`` to the store at ``saved_at``.
    A valid search waits for its response or the timeout, analyzes the history as of that time and, if it
    finds deals, upserts its key's document. Every request is then served that key's current document.
    ``origin`` identifies the document's writer: the request itself (``fresh``), an ``earlier_request``, or a
    run that predates the log (``stored``).
    """
    timed_requests = materialize(
        _with_answer_time(deduplicate_requests(requests), responses, timeout_seconds),
        "timed-requests",
    )
    request_events = timed_requests.join(
        _summarize_fresh_results(timed_requests.filter("fetches"), offers, limit),
        "request_id",
        "left",
    )
    document_events = document_summaries(documents).select(
        "query_key",
        col("saved_at").alias("answered_at"),
        struct(
            "readable", "stored_query", "result_rows", "top_platform", "top_price"
        ).alias("fresh"),
    )
    document_version = struct(
        col("answered_at").alias("saved_at"),
        col("request_id").alias("author"),
        col("fresh").alias("document"),
    )
    events = request_events.unionByName(
        document_events, allowMissingColumns=True
    ).withColumn("written", when(col("fresh").isNotNull(), document_version))
    timeline = with_running_aggregates(
        events.drop("fresh"),
        ["query_key"],
        ["answered_at", "request_id"],
        time_block("answered_at"),
        before=max_before("written"),
    ).withColumn("current", coalesce("written", "before"))

    document = col("current.document")
    is_cache_lookup = col("route") == CACHED_ROUTE
    status = (
        when(is_cache_lookup & document.isNull(), "not_cached")
        .when(is_cache_lookup, when(document["readable"], "ok").otherwise("unreadable"))
        .when(col("route") != SEARCH_ROUTE, "unknown_route")
        .when(~col("fetches"), "too_short")
        .when(document["result_rows"] > 0, "ok")
        .otherwise("no_results")
    )
    origin = (
        when(col("written").isNotNull(), "fresh")
        .when(col("current.author").isNull(), "stored")
        .otherwise("earlier_request")
    )
    result_columns = {
        "origin": origin,
        "saved_at": col("current.saved_at"),
        **{
            field: document[field]
            for field in ("stored_query", "result_rows", "top_platform", "top_price")
        },
    }
    return (
        timeline.dropna(subset=["request_id"])
        .withColumn("status", status)
        .select(
            "request_id",
            "route",
            "requested_at",
            "answered_at",
            "query_key",
            "status",
            *(
                when(col("status") == "ok", value).alias(name)
                for name, value in result_columns.items()
            ),
        )
    )
