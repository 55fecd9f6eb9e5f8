"""Append, retention and deduplication operators for each search's rolling offer history."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    dense_rank,
    desc,
    expr,
    first,
    greatest,
    lit,
    rank,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    to_date,
)

from offerlens.functions.links import SEARCH_URL
from offerlens.functions.numbers import is_finite
from offerlens.functions.prices import valid_price_or_null
from offerlens.functions.text import query_key
from offerlens.operators.ingest import extract_offers
from offerlens.operators.membership import drop_keys, keep_keys
from offerlens.operators.skew import join_summary, top_n_per_key
from offerlens.workspace import materialize

# Maximum number of offers retained per key.
RETAINED_OFFERS = 50

# Columns that sort offers by arrival. Only duplicate rows tie on all of them.
ARRIVAL_ORDER_COLUMNS = ("fetched_at", "response_id", "pos")

# Columns that identify one fetch of a search.
FETCH_KEY_COLUMNS = ("search_query", "fetched_at", "response_id")


def with_query_key(df: DataFrame) -> DataFrame:
    """Add a ``query_key`` column derived from ``search_query``."""
    return df.withColumn("query_key", query_key("search_query"))


def distinct_offers(offers: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``response_id``, ``pos`` and ``columns``, since a response may be stored more than once."""
    return offers.select("response_id", "pos", *columns).distinct()


def is_first_occurrence(window: WindowSpec) -> Column:
    """Flag one row per group of ties in the window's ordering, to deduplicate using an existing sort."""
    return row_number().over(window) == rank().over(window)


def _newest_first() -> list[Column]:
    return [desc(column) for column in ARRIVAL_ORDER_COLUMNS]


def retain_latest(history: DataFrame, limit: int = RETAINED_OFFERS) -> DataFrame:
    """Keep the latest ``limit`` rows per ``query_key`` by arrival order, with ``recency`` 1 for the newest.

    Duplicates and invalid prices count toward the limit. Incremental retention gives the same result as one pass.
    """
    return top_n_per_key(history, ["query_key"], _newest_first(), limit, "recency")


def with_evicted_count(
    retained: DataFrame, offers: DataFrame, limit: int = RETAINED_OFFERS
) -> DataFrame:
    """Add ``evicted``, the number of the key's rows in ``offers`` in excess of ``limit``."""
    query_counts = with_query_key(offers.groupBy("search_query").count())
    evicted_counts = query_counts.groupBy("query_key").agg(
        greatest(F.sum("count") - limit, lit(0)).alias("evicted")
    )
    return retained.join(evicted_counts, "query_key")


def extract_new_offers(
    history: DataFrame, responses: DataFrame, search_url: str = SEARCH_URL
) -> DataFrame:
    """Extract deduplicated offers, with their ``query_key``, from responses not already in the history.

    Responses are decoded eagerly and only once. History IDs are semi-joined to the incoming IDs before aggregation.
    """
    incoming_offers = materialize(
        with_query_key(extract_offers(responses, search_url)), "landed-offers"
    )
    existing_ids = join_summary(
        history.select("response_id"),
        incoming_offers.select("response_id").distinct(),
        ["response_id"],
        "left_semi",
    )
    return drop_keys(
        incoming_offers, materialize(existing_ids.dropna().distinct(), "held-responses")
    )


def refresh_histories(
    history: DataFrame, new_offers: DataFrame, limit: int | None = RETAINED_OFFERS
) -> DataFrame:
    """Return the updated history of each key that has new offers, flagging those offers with ``is_new``.

    Late-arriving responses are ordered by fetch time, so they may be evicted immediately. If ``limit`` is None,
    nothing is evicted.
    """
    affected_history = keep_keys(history, new_offers.select("query_key"))
    appended = affected_history.withColumn("is_new", lit(False)).unionByName(
        new_offers.withColumn("is_new", lit(True))
    )
    return appended if limit is None else retain_latest(appended, limit).drop("recency")


def ingest_into_history(
    history: DataFrame,
    responses: DataFrame,
    limit: int | None = RETAINED_OFFERS,
    search_url: str = SEARCH_URL,
) -> DataFrame:
    """Extract new offers from raw responses and apply them with ``refresh_histories``."""
    return refresh_histories(
        history, extract_new_offers(history, responses, search_url), limit
    )


def filter_latest_spelling(retained: DataFrame) -> DataFrame:
    """Keep rows whose ``search_query`` matches their key's latest row, adding its time as ``last_arrival_at``."""
    key_window = Window.partitionBy("query_key").orderBy(_newest_first())
    latest_values = {
        "spelling": first("search_query").over(key_window),
        "last_arrival_at": first("fetched_at").over(key_window),
    }
    return (
        retained.withColumns(latest_values)
        .filter(col("search_query") == col("spelling"))
        .drop("spelling")
    )


def preview_offers(offers: DataFrame, count: int = 2) -> DataFrame:
    """Return each response's first ``count`` accepted offers and its total accepted count, ignoring duplicates.

    Both are reduced map-side before any shuffle: offers to the first ``count`` per response and input partition,
    and their positions to bitsets.
    """
    preview_columns = ["search_query", "product_name", "platform", "price", "link"]
    accepted = offers.filter(is_finite("price") & (col("price") != 0))
    accepted_counts = (
        accepted.groupBy("response_id", shiftright("pos", 6))
        .agg(bit_or(expr("shiftleft(1L, pos & 63)")).alias("positions"))
        .groupBy("response_id")
        .agg(F.sum(bit_count("positions")).alias("accepted_offers"))
    )
    rank_in_partition = dense_rank().over(
        Window.partitionBy("response_id", "partition").orderBy("pos")
    )
    candidates = (
        accepted.withColumn("partition", spark_partition_id())
        .withColumn("place", rank_in_partition)
        .filter(col("place") <= count)
    )
    return (
        top_n_per_key(
            distinct_offers(candidates, *preview_columns),
            ["response_id"],
            ["pos"],
            count,
            "preview_rank",
        )
        .join(accepted_counts, "response_id")
        .select(
            "response_id", "preview_rank", "pos", *preview_columns, "accepted_offers"
        )
    )


def dedupe_offers(offers: DataFrame) -> DataFrame:
    """Deduplicate offers per day, keeping the earliest row and adding its ``copies`` count and ``last_seen``."""
    dedup_keys = ["search_query", "platform", "product_name", "link"]
    other_columns = [
        column
        for column in offers.columns
        if column not in (*dedup_keys, *ARRIVAL_ORDER_COLUMNS)
    ]
    return (
        offers.groupBy(
            *dedup_keys, col("price").alias("same_price"), to_date("fetched_at")
        )
        .agg(
            F.min(struct(*ARRIVAL_ORDER_COLUMNS, *other_columns)).alias("first"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("copies"),
        )
        .select(*dedup_keys, "first.*", "last_seen", "copies")
        .select(*offers.columns, "last_seen", "copies")
    )


def find_key_collisions(offers: DataFrame, limit: int = RETAINED_OFFERS) -> DataFrame:
    """Find search queries that share a ``query_key``, with the number of history rows each one retains."""
    query_stats = with_query_key(
        offers.groupBy("search_query").agg(
            F.count("*").alias("offer_count"),
            F.min(valid_price_or_null()).alias("min_price"),
        )
    )
    colliding_keys = (
        query_stats.groupBy("query_key")
        .agg(F.count("*").alias("spellings"))
        .filter(col("spellings") > 1)
    )
    retained_counts = (
        retain_latest(with_query_key(offers), limit)
        .groupBy("search_query")
        .agg(
            F.count("*").alias("retained"),
            (F.min("recency") == 1).alias("owns_document"),
        )
    )
    return (
        join_summary(
            query_stats.join(retained_counts, "search_query", "left"),
            colliding_keys,
            ["query_key"],
        )
        .fillna({"retained": 0, "owns_document": False})
        .select(
            "search_query",
            "query_key",
            "spellings",
            "offer_count",
            "retained",
            "owns_document",
            "min_price",
        )
    )
