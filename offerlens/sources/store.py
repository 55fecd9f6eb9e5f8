"""The service's mutable tables."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from offerlens import schemas
from offerlens.functions.text import query_key
from offerlens.sources import paths
from offerlens.sources.keyed_table import KeyedTable
from offerlens.sources.tables import read_table, table_location
from offerlens.sources.versions import Versions
from offerlens.workspace import new_scratch_location


class Store:
    """Offer histories, result documents and daily prices under one ``root``.

    The store is seeded from the ``offers``, ``stored_documents`` and ``daily_prices`` tables in
    ``data_dir``, which is never modified. Tables with no seed data start empty. Without a ``root``,
    changes are written to a new scratch directory, which makes any job a dry run.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, data_dir: str | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_location(spark, "store")
        self.data_dir = data_dir

    @cached_property
    def history(self) -> KeyedTable:
        """The offer history for each query key."""
        offers = self._initial("offers")
        initial = (
            None
            if offers is None
            else offers.withColumn("query_key", query_key("search_query"))
        )
        return KeyedTable(
            self.spark,
            self.location("history"),
            schemas.HISTORY,
            ["query_key"],
            initial=initial,
        )

    @cached_property
    def documents(self) -> KeyedTable:
        """The paginated JSON document for each query key. Keys and timestamps can be read without the payload."""
        initial = self._initial("stored_documents")
        return KeyedTable(
            self.spark,
            self.location("documents"),
            schemas.DOCUMENTS,
            ["query_key"],
            initial=initial,
        )

    @cached_property
    def daily_prices(self) -> KeyedTable:
        """The tracked price for each product, platform and day."""
        keys = ["product_name", "platform", "price_date"]
        initial = self._initial("daily_prices")
        return KeyedTable(
            self.spark,
            self.location("daily_prices"),
            schemas.DAILY_PRICES,
            keys,
            initial=initial,
        )

    def table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Return an additional table under the root, with no seed data."""
        return KeyedTable(self.spark, self.location(name), schema, keys)

    def location(self, name: str) -> str:
        """Return the path of the named directory under the root."""
        return f"{self.root}/{name}"

    def superseded_folders(self) -> list[str]:
        """List the superseded version directories of all tables under the root."""
        tables = (
            Versions(self.spark, self.location(name))
            for name in paths.list_folder(self.spark, self.root)
        )
        return [folder for table in tables for folder in table.superseded_folders()]

    def _initial(self, name: str) -> DataFrame | None:
        if self.data_dir and paths.exists(
            self.spark, table_location(self.data_dir, name)
        ):
            return read_table(self.spark, self.data_dir, name)
        return None
