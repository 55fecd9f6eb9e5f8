"""Request log validation and search demand metrics."""

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    to_date,
    try_divide,
    when,
)

from offerlens.functions.text import (
    display_query,
    is_searchable,
    query_key,
    normalize_whitespace,
)
from offerlens.functions.times import seconds
from offerlens.operators.history import with_query_key
from offerlens.operators.ingest import classify_responses
from offerlens.operators.skew import (
    with_running_aggregates,
    top_n_overall,
    max_before,
    time_block,
)

# The search route triggers a new fetch; the cached route only looks up a stored response.
SEARCH_ROUTE = "search"
CACHED_ROUTE = "cached"

# How long a search waits for the provider.
FETCH_TIMEOUT_SECONDS = 15


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the normalized ``search_query``, its ``query_key`` and ``display_query``, and an ``is_valid`` flag."""
    return requests.withColumns(
        {"search_query": normalize_whitespace("q"), "query_key": query_key("q")}
    ).withColumns(
        {
            "is_valid": is_searchable("search_query"),
            "display_query": display_query("query_key"),
        }
    )


def deduplicate_requests(requests: DataFrame, route: str | None = None) -> DataFrame:
    """Deduplicate and validate requests, optionally filtering by ``route``."""
    filtered = requests.filter(col("route") == route) if route else requests
    return validate_requests(filtered.distinct())


def filter_valid_searches(requests: DataFrame) -> DataFrame:
    """Return the valid search-route requests, which trigger a fetch. Duplicates are retained."""
    return validate_requests(requests.filter(col("route") == SEARCH_ROUTE)).filter(
        "is_valid"
    )


def count_valid_requests(requests: DataFrame) -> DataFrame:
    """Count valid requests per ``query_key`` across all routes."""
    counts = (
        deduplicate_requests(requests)
        .groupBy("query_key")
        .agg(count("*").alias("requests"))
    )
    return counts.filter(is_searchable("query_key"))


def count_answerable_requests(requests: DataFrame) -> DataFrame:
    """Count the requests the service answers (valid searches and all cache lookups) per ``query_key``."""
    is_answerable = (col("route") == CACHED_ROUTE) | (
        (col("route") == SEARCH_ROUTE) & col("is_valid")
    )
    answerable = deduplicate_requests(requests.filter(col("q").isNotNull())).filter(
        is_answerable
    )
    return answerable.groupBy("query_key").agg(count("*").alias("requests"))


def trending_searches(
    requests: DataFrame, as_of: dt.date, limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` query keys by week-over-week request gain in the two weeks before ``as_of``."""
    days_ago = datediff(lit(as_of), to_date("requested_at"))
    weekly_counts = (
        deduplicate_requests(requests.filter(days_ago.between(1, 14)))
        .filter("is_valid")
        .groupBy("query_key")
        .agg(
            count_if(days_ago <= 7).alias("recent_requests"),
            count_if(days_ago > 7).alias("earlier_requests"),
        )
        .withColumn("gain", col("recent_requests") - col("earlier_requests"))
        .withColumn("growth", try_divide("recent_requests", "earlier_requests"))
    )
    trending = top_n_overall(
        weekly_counts.filter(col("gain") > 0),
        [desc("gain"), "query_key"],
        limit,
        "trend_rank",
    )
    return trending.select("trend_rank", *weekly_counts.columns)


def top_searches(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the query keys that account for at least ``min_share`` of all valid requests.

    Deduplication already requires a shuffle, after which exact counts cost no more than a sketch.
    At most ``1 / min_share`` keys can qualify, so only that many are compared with the total.
    """
    counts = count_valid_requests(requests)
    candidates = counts.orderBy(desc("requests"), "query_key").limit(
        math.ceil(1 / min_share)
    )
    return candidates.select(
        "query_key",
        col("requests").alias("estimated_requests"),
        counts.agg(F.sum("requests")).scalar().alias("total_requests"),
    ).filter(col("estimated_requests") / col("total_requests") >= min_share)


def redundant_fetches(responses: DataFrame, ttl_minutes: int = 60) -> DataFrame:
    """Count fetches per query key made while a usable response was at most ``ttl_minutes`` old."""
    is_usable = (col("kind") == "usable").alias("usable")
    fetches = with_query_key(classify_responses(responses)).select(
        "query_key", "fetched_at", "response_id", is_usable
    )
    fetch_history = with_running_aggregates(
        fetches.distinct(),
        ["query_key"],
        ["fetched_at", "response_id"],
        time_block("fetched_at"),
        last_usable_at=max_before(when(col("usable"), col("fetched_at"))),
    )
    is_redundant = col("last_usable_at") >= col("fetched_at") - seconds(
        60 * ttl_minutes
    )
    return (
        fetch_history.groupBy("query_key")
        .agg(
            count("*").alias("fetches"),
            count_if("usable").alias("usable_fetches"),
            count_if(is_redundant).alias("redundant_count"),
        )
        .withColumn("redundant_share", col("redundant_count") / col("fetches"))
    )
