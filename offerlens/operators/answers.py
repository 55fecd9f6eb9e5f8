"""Answer search requests from fresh deals and cached documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct, when

from offerlens.operators.documents import (
    decode_documents,
    document_summaries,
    first_pages,
    flatten_documents,
)
from offerlens.operators.history import with_query_key
from offerlens.operators.requests import count_valid_requests
from offerlens.operators.skew import join_summary, top_n_per_key
from offerlens.workspace import materialize


def lookup_cached_answers(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Look up validated requests in the document cache, with status ``ok``, ``not_cached`` or ``unreadable``."""
    is_readable = col("readable")
    status = (
        when(is_readable.isNull(), "not_cached")
        .when(is_readable, "ok")
        .otherwise("unreadable")
    )
    summary_columns = [
        "stored_query",
        "total_listings",
        "result_rows",
        "top_platform",
        "top_price",
    ]
    masked_columns = [
        when(is_readable, col(name)).alias(name) for name in summary_columns
    ]
    joined = join_summary(
        requests, document_summaries(documents), ["query_key"], "left"
    )
    return joined.select(
        "request_id", "query_key", status.alias("status"), *masked_columns
    )


def get_requested_results(request_counts: DataFrame, documents: DataFrame) -> DataFrame:
    """Return all cached results for each ``query_key`` in ``request_counts``, with its ``requests`` count."""
    return flatten_documents(
        join_summary(documents, request_counts, ["query_key"]), "requests"
    )


def summarize_answers(deals: DataFrame) -> DataFrame:
    """Compute the deal count (``total_listings``) and ``best_price`` for each search."""
    return deals.groupBy("search_query").agg(
        count("*").alias("total_listings"), F.min("price").alias("best_price")
    )


def answer_searches(
    requests: DataFrame, deals: DataFrame, documents: DataFrame
) -> DataFrame:
    """Answer validated requests from their search's ``deals``, falling back to cached results for their key."""
    fresh_answers = summarize_answers(deals).select(
        "search_query",
        struct(lit("fresh").alias("origin"), "total_listings", "best_price").alias(
            "fresh"
        ),
    )
    fallback = struct(
        lit("stored").alias("origin"),
        col("result_rows").alias("total_listings"),
        "best_price",
    )
    cached_answers = document_summaries(documents).select(
        "query_key", when(col("result_rows") > 0, fallback).alias("stored")
    )
    status = (
        when(~col("is_valid"), "too_short")
        .when(col("answer").isNull(), "no_results")
        .otherwise("ok")
    )
    return (
        join_summary(
            join_summary(requests, fresh_answers, ["search_query"], "left"),
            cached_answers,
            ["query_key"],
            "left",
        )
        .withColumn("answer", when(col("is_valid"), coalesce("fresh", "stored")))
        .select("request_id", "search_query", status.alias("status"), "answer.*")
        .fillna({"search_query": ""})
    )


def get_last_requested_answers(requests: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the deals to publish for each key, using the most recently requested spelling that has deals."""
    latest_requests = requests.groupBy("search_query", "query_key").agg(
        F.max(struct("requested_at", "request_id")).alias("last_request")
    )
    answered_queries = latest_requests.join(summarize_answers(deals), "search_query")
    latest_queries = top_n_per_key(
        answered_queries, ["query_key"], [desc("last_request")], 1, "place"
    ).select(
        "search_query",
        "query_key",
        col("search_query").alias("query"),
        "total_listings",
    )
    return join_summary(
        deals.drop("query_key"),
        materialize(latest_queries, "last-requested"),
        ["search_query"],
    )


def find_keys_to_refresh(
    requests: DataFrame, documents: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return requested keys whose document is ``missing``, ``unreadable`` or ``stale``, with request counts."""
    document_metadata = decode_documents(first_pages(documents), members=()).select(
        "query_key", "saved_at", "is_object"
    )
    latest_offer_times = (
        with_query_key(
            offers.groupBy("search_query").agg(F.max("fetched_at").alias("fetched_at"))
        )
        .groupBy("query_key")
        .agg(F.max("fetched_at").alias("newest_offer_at"))
    )
    reason = (
        when(col("is_object").isNull(), "missing")
        .when(~col("is_object"), "unreadable")
        .when(col("saved_at") < col("newest_offer_at"), "stale")
    )
    return (
        count_valid_requests(requests)
        .join(document_metadata, "query_key", "left")
        .join(latest_offer_times, "query_key", "left")
        .select(
            "query_key",
            "requests",
            reason.alias("reason"),
            "saved_at",
            "newest_offer_at",
        )
        .filter(col("reason").isNotNull())
    )
