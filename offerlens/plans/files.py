"""Jobs that exchange offers and daily prices with other tools as CSV and JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offerlens import schemas
from offerlens.operators import catalog, deals, history
from offerlens.operators.history import RETAINED_OFFERS
from offerlens.plans.deals import write_sorted_by_score
from offerlens.sources import master_csv
from offerlens.sources.history_files import (
    parse_history_files,
    read_history_folder,
    render_history_files,
)
from offerlens.sources.tables import export_writer, read_table, write_table
from offerlens.workspace import new_scratch_location, materialize


def _read_history_offers(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    """Read offers from the history files in ``folder``, defaulting to the archive table in ``data_dir``."""
    files = (
        read_history_folder(spark, folder)
        if folder
        else read_table(spark, data_dir, "history_files")
    )
    return parse_history_files(files)


def _load_csv_lines(spark: SparkSession, data_dir: str, csv: str | None) -> DataFrame:
    """Read raw lines from ``csv``, defaulting to the archive table in ``data_dir``. Raises if the input is missing."""
    return (
        master_csv.read_csv_lines(spark, csv)
        if csv
        else read_table(spark, data_dir, "offer_csv_lines")
    )


def rebuild_master_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the master CSV from per-search history files, skipping corrupt files."""
    offers = materialize(_read_history_offers(spark, data_dir, folder), "filed-offers")
    master_csv.write_master_csv(
        offers, output or new_scratch_location(spark, "master-csv")
    )
    return offers


def write_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    limit: int = RETAINED_OFFERS,
) -> DataFrame:
    """Export each query key's latest offers as a JSON history file, packed into one table to avoid small files."""
    retained = history.retain_latest(
        history.with_query_key(read_table(spark, data_dir, "offers")), limit
    )
    return write_table(render_history_files(retained), output, "history-files")


def scan_offers_csv(
    spark: SparkSession, data_dir: str, *, csv: str | None = None
) -> DataFrame:
    """Parse master CSV lines into typed offers, flagging malformed lines."""
    return master_csv.parse_csv_lines(_load_csv_lines(spark, data_dir, csv))


def analyze_master_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: str | None = None,
    multiline: bool = False,
    search: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Find each seller's cheapest offers directly from a master CSV and write them sorted by descending score.

    Each line is parsed as one record, and lines with invalid quoting are skipped. For well-formed ``csv``
    files, ``multiline`` also recovers offers whose titles contain line breaks.
    """
    if csv and multiline:
        records = master_csv.with_line_ids(master_csv.read_master_csv(spark, csv))
    else:
        typed_records = master_csv.with_typed_times(
            master_csv.csv_records(_load_csv_lines(spark, data_dir, csv))
        )
        records = typed_records.drop("offer_date", "timestamp_text").withColumnRenamed(
            "date_text", "offer_date"
        )
    offers = materialize(
        deals.filter_by_search(deals.priced(records), search), "csv-offers"
    )
    results = deals.result_rows(deals.best_offers(offers), "line_id")
    return results if offers.isEmpty() else write_sorted_by_score(results, output)


def export_offers_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export all offers as the master CSV and return the rows read back from it."""
    offers = read_table(spark, data_dir, "offers").drop("response_id", "pos")
    output = output or new_scratch_location(spark, "master-csv")
    return (
        master_csv.read_master_csv(spark, output)
        if master_csv.write_master_csv(offers, output)
        else offers
    )


def union_offer_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Union the offers table, legacy history files and legacy CSV exports, and write them as one table."""
    offers_by_origin = {
        "history": master_csv.with_typed_times(
            _read_history_offers(spark, data_dir, folder)
        ),
        "csv": master_csv.with_typed_times(
            master_csv.csv_records(_load_csv_lines(spark, data_dir, csv))
        ),
    }
    fields = [
        column
        for column in schemas.column_names(schemas.OFFERS)
        if column not in ("response_id", "pos")
    ]
    combined = read_table(spark, data_dir, "offers").select(
        lit("table").alias("origin"), "*"
    )
    for origin, offers in offers_by_origin.items():
        combined = combined.unionByName(
            offers.select(lit(origin).alias("origin"), *fields),
            allowMissingColumns=True,
        )
    return write_table(combined, output, "all-offers").select(
        "origin",
        "response_id",
        "product_name",
        "search_query",
        "platform",
        "price",
        "link",
        "offer_date",
    )


def export_price_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flatten the source daily price series, join catalog data, and export to ``json`` and ``csv`` directories."""
    series = read_table(spark, data_dir, "price_series")
    products = read_table(spark, data_dir, "product_catalog")
    entries = materialize(
        catalog.flatten_price_series(series, products), "price-entries"
    )
    daily_prices = entries.select(
        schemas.column_names(schemas.DAILY_PRICES)
    ).withColumnRenamed("price_date", "date")
    output = output or new_scratch_location(spark, "price-history")
    export_writer(daily_prices, f"{output}/json", "json").save(ignoreNullFields=False)
    export_writer(daily_prices, f"{output}/csv", "csv").save(**master_csv.DIALECT)
    return entries
