"""Track individual listings over time, keyed by link."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from offerlens.functions.links import is_listing_link
from offerlens.functions.prices import valid_price_or_null
from offerlens.operators.deals import priced
from offerlens.operators.history import ARRIVAL_ORDER_COLUMNS, FETCH_KEY_COLUMNS
from offerlens.operators.skew import (
    with_running_aggregates,
    join_summary,
    max_before,
    time_block,
)


def _merge_equal_prices(
    periods: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Fill open boundaries from adjacent periods in each partition and merge consecutive periods with the same price."""
    period_window = Window.partitionBy(*partition_columns).orderBy("valid_from")
    return (
        periods.withColumns(
            {
                "previous_price": coalesce(
                    "previous_price", lag("price").over(period_window)
                ),
                "valid_to": coalesce(
                    "valid_to", lead("valid_from").over(period_window)
                ),
            }
        )
        .withColumn(
            "period",
            count_if(col("price") != col("previous_price")).over(period_window),
        )
        .groupBy(*partition_columns, "period", "price")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.max("last_seen").alias("last_seen"),
            min_by("previous_price", "valid_from").alias("previous_price"),
            F.sum("sightings").alias("sightings"),
        )
    )


def price_periods(offers: DataFrame) -> DataFrame:
    """Build each listing's history of constant-price periods (SCD Type 2). The current one has a null ``valid_to``.

    Periods are first built within short time blocks. Only the first and last period of each block remain
    open-ended, so only those are shuffled into one partition per listing.
    """
    observations = (
        priced(offers)
        .filter(is_listing_link())
        .groupBy("link", col("fetched_at").alias("valid_from"))
        .agg(F.min("price").alias("price"))
        .withColumns(
            {
                "block": time_block("valid_from"),
                "valid_to": lit(None).cast("timestamp_ntz"),
                "last_seen": col("valid_from"),
                "previous_price": lit(None).cast("double"),
                "sightings": lit(1),
            }
        )
    )
    is_closed = col("previous_price").isNotNull() & col("valid_to").isNotNull()
    block_periods = _merge_equal_prices(observations, ["link", "block"]).withColumn(
        "lane", when(is_closed, col("block"))
    )
    return _merge_equal_prices(block_periods, ["link", "lane"]).select(
        "link",
        "valid_from",
        "valid_to",
        "last_seen",
        "price",
        "previous_price",
        "sightings",
    )


def listing_churn(offers: DataFrame) -> DataFrame:
    """Count the listings added, removed or repriced in each fetch since the previous fetch of the same search."""
    fetch_key = struct("fetched_at", "response_id")
    fetches = with_running_aggregates(
        offers.select(*FETCH_KEY_COLUMNS).distinct(),
        ["search_query"],
        ["fetched_at", "response_id"],
        time_block("fetched_at"),
        previous=max_before(fetch_key),
    )

    # Comparisons are keyed by their earlier fetch. Each offer is exploded into two rows: the later side of the
    # comparison with the previous fetch, and the earlier side of the comparison with the next fetch.
    comparison_sides = array(
        struct(col("previous").alias("earlier"), col("fetched_at"), col("response_id")),
        struct(
            fetch_key.alias("earlier"),
            lit(None).alias("fetched_at"),
            lit(None).alias("response_id"),
        ),
    )
    is_later = col("response_id").isNotNull()
    is_earlier_listing = is_listing_link() & ~is_later
    is_later_listing = is_listing_link() & is_later
    later_fetch_aggs = [
        F.max("fetched_at").alias("fetched_at"),
        F.max("response_id").alias("response_id"),
    ]
    listing_changes = (
        join_summary(offers, fetches, FETCH_KEY_COLUMNS)
        .select("search_query", "link", "price", inline(comparison_sides))
        .dropna(subset=["earlier"])
        .groupBy("search_query", "earlier", "link")
        .agg(
            *later_fetch_aggs,
            bool_or(is_earlier_listing).alias("was_there"),
            bool_or(is_later_listing).alias("is_there"),
            (
                F.min(when(is_later_listing, valid_price_or_null()))
                - F.min(when(is_earlier_listing, valid_price_or_null()))
            ).alias("change"),
        )
    )

    was_present = col("was_there")
    is_present = col("is_there")
    churn_conditions = {
        "added": is_present & ~was_present,
        "removed": was_present & ~is_present,
        "kept": was_present & is_present,
        "cheaper": col("change") < 0,
        "dearer": col("change") > 0,
    }
    return (
        listing_changes.groupBy("search_query", "earlier")
        .agg(
            *later_fetch_aggs,
            *(
                count_if(condition).alias(name)
                for name, condition in churn_conditions.items()
            ),
        )
        .dropna(subset=["response_id"])
        .select(
            *FETCH_KEY_COLUMNS,
            col("earlier.response_id").alias("previous_response_id"),
            *churn_conditions,
        )
    )


def latest_listings(offers: DataFrame) -> DataFrame:
    """Return the latest record for each listing, with its first-seen time and lowest price. Supports streaming."""
    return (
        priced(offers)
        .filter(is_listing_link())
        .groupBy("link")
        .agg(
            F.max(
                struct(*ARRIVAL_ORDER_COLUMNS, "product_name", "platform", "price")
            ).alias("last"),
            F.min("fetched_at").alias("first_seen"),
            F.min("price").alias("low_price"),
        )
        .select(
            "link",
            "last.product_name",
            "last.platform",
            "last.price",
            "last.response_id",
            col("last.fetched_at").alias("last_seen"),
            "first_seen",
            "low_price",
        )
    )
