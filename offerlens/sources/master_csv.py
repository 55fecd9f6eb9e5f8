"""The master CSV: all offers in ten columns, with a header and RFC 4180 quoting.

There are two readers. ``read_master_csv`` assumes valid quoting and supports multiline titles;
use it on files written by this module. ``parse_csv_lines`` parses each physical line independently, so an
unclosed quote in a corrupt export invalidates only that line rather than the rest of the file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
)

from offerlens.functions.expressions import materialize_column
from offerlens.functions.numbers import decimal_number, integer
from offerlens.functions.times import ISO_MICROSECONDS, iso_date
from offerlens.operators.skew import with_row_numbers
from offerlens.schemas import column_names
from offerlens.sources.tables import export_writer

SCHEMA = """
    product_name STRING, search_query STRING, platform STRING, price DOUBLE, rating DOUBLE,
    reviews BIGINT, thumbnail STRING, link STRING, date DATE, timestamp TIMESTAMP_NTZ
"""
FIELDS = column_names(SCHEMA)

# DataFrame column names for the date and timestamp fields, as raw strings and after parsing.
TEXT_TIME_NAMES = {"date": "date_text", "timestamp": "timestamp_text"}
TYPED_TIME_NAMES = {"date": "offer_date", "timestamp": "fetched_at"}

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so limit the size of each file.
_RECORDS_PER_FILE = 1_000_000

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'


def replace_master_csv(offers: DataFrame, location: str) -> None:
    """Overwrite the CSV at ``location``. The date and timestamp may be typed, or raw strings from legacy stores."""
    renames = {
        column: field
        for mapping in (TEXT_TIME_NAMES, TYPED_TIME_NAMES)
        for field, column in mapping.items()
    }
    writer = export_writer(
        offers.withColumnsRenamed(renames).select(FIELDS), location, "csv"
    ).options(**DIALECT)
    writer.save(
        emptyValue="",
        timestampNTZFormat=ISO_MICROSECONDS,
        maxRecordsPerFile=_RECORDS_PER_FILE,
    )


def write_master_csv(offers: DataFrame, location: str) -> bool:
    """Call ``replace_master_csv`` unless ``offers`` is empty. Return whether the CSV was written."""
    if offers.isEmpty():
        return False
    replace_master_csv(offers, location)
    return True


def read_master_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read typed offers from files written by ``write_master_csv``. Empty strings are read as null."""
    records = spark.read.schema(SCHEMA).options(**DIALECT, multiLine=True).csv(location)
    return records.withColumnsRenamed(TYPED_TIME_NAMES)


def with_line_ids(df: DataFrame) -> DataFrame:
    """Add a zero-based ``line_id`` across files in name order. ``df`` must come directly from a file scan."""
    file_split = struct("_metadata.file_path", "_metadata.file_block_start")
    return with_row_numbers(df, [], "line_id", file_split).select(
        "line_id", *df.columns
    )


def read_csv_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read each physical line of the CSV files as a row of ``line_id`` and ``csv_line``."""
    return with_line_ids(spark.read.schema("csv_line STRING").text(location))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into the fields of ``SCHEMA`` and add a validation ``status``.

    All fields are null for ``blank``, ``header`` and ``bad_quoting`` lines; ``short``, ``long`` and ``ok`` lines
    keep the fields that are present. Empty fields and unparseable numbers become null; the date and timestamp
    remain strings. ``from_csv`` can't be used: it accepts malformed quoting, drops some control characters and
    fails on lines with thousands of fields.
    """
    line, fields = col("csv_line"), col("fields")
    is_header = line == ",".join(FIELDS)
    is_record = (
        (line != "")
        & ~is_header
        & line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    )
    tokens = transform(
        regexp_extract_all(concat(lit(","), line), lit(f",{_FIELD_PATTERN}")), _unquote
    )
    status = (
        when(line == "", "blank")
        .when(is_header, "header")
        .when(fields.isNull(), "bad_quoting")
        .when(size(fields) < len(FIELDS), "short")
        .when(size(fields) > len(FIELDS), "long")
        .otherwise("ok")
    )
    string_cols = [get(fields, index).alias(name) for index, name in enumerate(FIELDS)]
    numeric_cols = {
        "price": decimal_number("price"),
        "rating": decimal_number("rating"),
        "reviews": integer("reviews"),
    }
    return (
        lines.withColumn("fields", materialize_column(when(is_record, tokens)))
        .select("line_id", status.alias("status"), *string_cols)
        .withColumns(numeric_cols)
        .withColumnsRenamed(TEXT_TIME_NAMES)
    )


def csv_records(lines: DataFrame) -> DataFrame:
    """Parse CSV lines and keep only the offer records."""
    return (
        parse_csv_lines(lines)
        .filter(col("status").isin("ok", "short", "long"))
        .drop("status")
    )


def with_typed_times(records: DataFrame) -> DataFrame:
    """Add ``offer_date`` and ``fetched_at`` by parsing their raw strings. Invalid values become null."""
    return records.withColumns(
        {
            "offer_date": iso_date("date_text"),
            "fetched_at": col("timestamp_text").try_cast("timestamp_ntz"),
        }
    )
