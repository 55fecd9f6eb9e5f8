"""Store maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from offerlens import schemas
from offerlens.sources.store import Store
from offerlens.sources.tables import table_location, write_table


def compact_store(spark: SparkSession, data_dir: str, *, store: str) -> DataFrame:
    """Compact the initial tables and all changes into new snapshots, so the store no longer depends on ``data_dir``.

    Snapshots are sorted by key, which lets streams and lookups prune files. Run this between batches, for example
    daily. No files are deleted. Returns the superseded directories.
    """
    target = Store(spark, store, data_dir)
    for table in (target.history, target.documents, target.daily_prices):
        table.compact()
    return spark.createDataFrame(
        [(folder,) for folder in target.superseded_folders()],
        "superseded_folder STRING",
    )


def export_store(
    spark: SparkSession, data_dir: str, *, store: str, output: str
) -> DataFrame:
    """Export the store's current tables as a data directory usable by any report, and return their row counts."""
    source = Store(spark, store, data_dir)
    tables = {
        "offers": source.history,
        "stored_documents": source.documents,
        "daily_prices": source.daily_prices,
    }
    row_counts = []
    for name, table in tables.items():
        df = table.read().select(schemas.column_names(schemas.TABLES[name]))
        row_counts.append(
            (name, write_table(df, table_location(output, name), name).count())
        )
    return spark.createDataFrame(row_counts, "table_name STRING, row_count BIGINT")
