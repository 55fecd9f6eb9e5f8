"""Tables maintained from the offer stream."""

from pyspark.sql import DataFrame

from offerlens.operators.markets import record_lows
from offerlens.sources.keyed_table import KeyedTable
from offerlens.sources.store import Store

_RECORD_LOWS_SCHEMA = """
    search_query STRING, fetched_at TIMESTAMP_NTZ, price DOUBLE, previous_low DOUBLE,
    response_id BIGINT, pos INT, platform STRING
"""
_LISTINGS_SCHEMA = """
    link STRING, product_name STRING, platform STRING, price DOUBLE, response_id BIGINT,
    last_seen TIMESTAMP_NTZ, first_seen TIMESTAMP_NTZ, low_price DOUBLE
"""


def record_low_table(store: Store) -> KeyedTable:
    """Return the table of record-low prices per search query. Rows with a non-null ``previous_low`` are alerts."""
    return store.table("record_lows", _RECORD_LOWS_SCHEMA, ["search_query"])


def update_record_lows(table: KeyedTable, offers: DataFrame) -> None:
    """Recompute and upsert the record lows for the search queries in a micro-batch.

    New offers can never turn a previously seen offer into a record low, so the stored record lows are
    the only history needed, even when a late-arriving offer invalidates some of them.
    """
    stored_lows = table.read(keys_of=offers).drop("previous_low")
    table.upsert(
        record_lows(stored_lows.unionByName(offers.select(stored_lows.columns)))
    )


def listing_table(store: Store) -> KeyedTable:
    """Return the table holding the latest state of each listing."""
    return store.table("listings", _LISTINGS_SCHEMA, ["link"])
