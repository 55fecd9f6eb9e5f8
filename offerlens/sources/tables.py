"""Readers for input tables and writers for job output.

A data directory contains ``<name>.parquet``, either a file or a directory, for the tables in ``schemas.TABLES``.
A table can also be read from an explicit location; paths ending in ``.json`` or ``.jsonl`` are read as JSON Lines.
"""

import re
from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

from offerlens import schemas
from offerlens.sources import paths
from offerlens.workspace import new_scratch_location

# Limit the input per micro-batch so that a stream processes a backlog in resumable increments.
MAX_BYTES_PER_BATCH = 64 * 2**30

# By default, a file stream ignores files whose modification time is more than a week older than the latest file's.
_MAX_FILE_AGE = "36500d"

Reader = TypeVar("Reader", DataFrameReader, DataStreamReader)


def table_location(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _configure_reader(reader: Reader, name: str, location: str) -> Reader:
    """Set the table's schema and format. JSON records that violate the schema fail instead of yielding nulls."""
    file_format = (
        "json" if location.rstrip("/").endswith((".json", ".jsonl")) else "parquet"
    )
    return (
        reader.schema(schemas.TABLES[name])
        .format(file_format)
        .option("mode", "FAILFAST")
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, location: str | None = None
) -> DataFrame:
    """Read the named table with its declared schema, from ``location`` if given, otherwise from ``data_dir``."""
    location = location or table_location(data_dir, name)
    return _configure_reader(spark.read, name, location).load(location)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, location: str | None = None
) -> DataFrame:
    """Like ``read_table``, but return a streaming DataFrame that processes each file once as it arrives."""
    location = location or table_location(data_dir, name)
    reader = _configure_reader(spark.readStream, name, location)
    if paths.is_file(spark, location):
        # The file stream source requires a directory or glob, so express a single file as a glob pattern.
        folder, separator, file_name = location.rpartition("/")
        location = f"{folder}{separator}{{{file_name}}}"
    return reader.load(
        location, maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge=_MAX_FILE_AGE
    )


def write_table(df: DataFrame, location: str | None, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the written rows. Fails if the location already exists.

    If no location is given, the table is written to a scratch directory labelled ``name``.
    """
    spark = df.sparkSession
    location = location or new_scratch_location(spark, name)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def export_writer(df: DataFrame, location: str, file_format: str) -> DataFrameWriter:
    """Return a writer that overwrites the export at ``location``. Fails if the location contains unrelated files."""
    export_pattern = re.compile(
        rf"_SUCCESS|_temporary|\..*\.crc|part-.*\.{file_format}"
    )
    unexpected = [
        name
        for name in paths.list_folder(df.sparkSession, location)
        if not export_pattern.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{location} holds {unexpected[0]!r}, which is no part of a {file_format} export."
        )
    return df.write.mode("overwrite").format(file_format).option("path", location)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer can eliminate from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
