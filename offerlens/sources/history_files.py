"""The legacy offer store: a directory with one JSON array of offers per search, named ``<key>.json``."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    posexplode,
    replace,
    sort_array,
    struct,
    to_json,
    url_decode,
)

from offerlens.functions.json_text import decode_json
from offerlens.functions.numbers import decimal_number, truncated_number
from offerlens.functions.times import ISO_MICROSECONDS
from offerlens.sources import paths
from offerlens.sources.master_csv import FIELDS, TEXT_TIME_NAMES, TYPED_TIME_NAMES

_SUFFIX = ".json"
_FILE_SCHEMA = f"ARRAY<STRUCT<{', '.join(f'{field}: STRING' for field in FIELDS)}>>"


def read_history_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each history file in a directory as a row of ``file_name`` and ``file_text``.

    File names come from user search queries, so some start with a dot or an underscore or contain a colon.
    Spark's readers skip or cannot open these files, so executors read them through PyArrow file systems.
    """
    files = spark.read.schema("file_text STRING").text(
        folder, wholetext=True, pathGlobFilter=f"[!._]*{_SUFFIX}"
    )
    # File names are percent-encoded, but plus signs are literal and must not be decoded as spaces.
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    readable_df = files.filter(~encoded_name.contains(":"))
    regular_df = readable_df.select(
        url_decode(encoded_name).alias("file_name"), "file_text"
    )
    names = (
        name for name in paths.list_folder(spark, folder) if name.endswith(_SUFFIX)
    )
    special_names = [
        name for name in names if name.startswith((".", "_")) or ":" in name
    ]
    return (
        regular_df.unionByName(_read_named_files(spark, folder, special_names))
        if special_names
        else regular_df
    )


def _read_named_files(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    file_system, path = paths.resolve_path(spark, folder)
    folder_uri = (
        file_system.resolvePath(path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                with arrow_fs.open_input_stream(
                    f"{root}/{name}", compression=None
                ) as file:
                    yield pa.record_batch(
                        {
                            "file_name": [name],
                            "file_text": [file.read().decode(errors="replace")],
                        }
                    )

    return spark.createDataFrame(pa.table({"file_name": names})).mapInArrow(
        read, "file_name STRING, file_text STRING"
    )


def parse_history_files(files: DataFrame) -> DataFrame:
    """Parse history files into one row per offer, with its ``query_key`` and array index ``pos``.

    Files that are not a single complete JSON array are skipped. Fields are matched by name; missing fields
    and unparseable numbers become null.
    """
    exploded = files.filter(col("file_name").endswith(_SUFFIX)).select(
        left("file_name", length("file_name") - len(_SUFFIX)).alias("query_key"),
        posexplode(decode_json("file_text", _FILE_SCHEMA)).alias("pos", "offer"),
    )
    return (
        exploded.filter(col("offer").isNotNull())
        .select("query_key", "pos", "offer.*")
        .withColumns(
            {
                "price": decimal_number("price"),
                "rating": decimal_number("rating"),
                "reviews": truncated_number("reviews"),
            }
        )
        .withColumnsRenamed(TEXT_TIME_NAMES)
    )


def render_history_files(retained_history: DataFrame) -> DataFrame:
    """Serialize the retained history as one ``file_name`` and ``file_text`` row per query key, oldest offer first."""
    offer = struct(
        *(col(TYPED_TIME_NAMES.get(field, field)).alias(field) for field in FIELDS)
    )
    sorted_offers = sort_array(
        collect_list(struct("recency", offer.alias("offer"))), asc=False
    )["offer"]
    json_text = to_json(
        sorted_offers,
        {"ignoreNullFields": "false", "timestampNTZFormat": ISO_MICROSECONDS},
    )
    files = retained_history.groupBy("query_key").agg(json_text.alias("file_text"))
    return files.select(
        concat("query_key", lit(_SUFFIX)).alias("file_name"), "file_text"
    )
