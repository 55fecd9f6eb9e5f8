"""Write pages to WARC archives and read archives back, reassembling segmented records.

Reads and writes both use Spark's text data source, which passes bytes through unchanged. As a result, archives can
live on any file system Spark supports, failed tasks leave no partial files, and archives of any size are streamed.
"""

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    md5,
    nullif,
    regexp_extract,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offerlens.functions.expressions import ColumnOrName, materialize_column
from offerlens.llm import warc_records
from offerlens.llm.columns import utf8
from offerlens.llm.layout import deduplicate_by_key
from offerlens.llm.workers import BATCH_BYTES, ship_library
from offerlens.operators.skew import join_summary
from offerlens.sources import paths
from offerlens.workspace import materialize

MIN_REVISIT_BYTES = 100
SEGMENT_BYTES = 16 * 2**10
CHUNK_BYTES = 4 * 2**10
RECORDS_PER_ARCHIVE = 2**16

_MAX_SEGMENT_BYTES = 8 * 2**20
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")

# Maps column names to the WARC header fields they are read from.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "page-id",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_FIELDS = ("content-length", "warc-segment-number", "warc-segment-total-length")
_STORED_RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in ("archive", *_TEXT_FIELDS)),
        ("segment", pa.int64()),
        ("total_length", pa.int64()),
        ("cut_off", pa.bool_()),
        ("content", pa.binary()),
    ]
)
_METADATA_COLUMNS = [
    "archive",
    "record_type",
    "url",
    "date",
    "page_id",
    "content_type",
    "payload_digest",
    "refers_to",
]

RECORD_COLUMNS = ("record_id", *_METADATA_COLUMNS, "n_segments", "status", "payload")


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``.warc.gz`` files to ``folder``, which must not exist.

    Each page is written as a chunked HTTP response, split into continuation records every ``segment_bytes``.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id stores the payload
    and the others become revisit records. Each record is compressed as a separate gzip member.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Spaces and control
    characters in URLs are percent-encoded. Null ids sort last and are omitted from the header. Duplicate rows are
    written once, other columns are ignored, and empty input produces a folder with no records.
    """
    if not 0 < segment_bytes <= _MAX_SEGMENT_BYTES or chunk_bytes < 1:
        raise ValueError(
            f"Chunks and segments can't be empty, and a segment has {_MAX_SEGMENT_BYTES} bytes at most."
        )
    spark = pages.sparkSession
    ship_library(spark)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = (
        pages.select(
            "page_id",
            make_valid_utf8("url").alias("url"),
            utf8("html").alias("payload"),
        )
        .withColumn("digest", sha2("payload", 256))
        .withColumn("capture", md5(to_json(struct("page_id", "url", "digest"))))
    )
    revisits = _find_revisits(captures.where(F.length("payload") >= min_revisit_bytes))

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        records = (
            record
            for row in rows
            for record in _serialize_capture(row, date, segment_bytes, chunk_bytes)
        )
        return _iter_record_batches(
            ([_to_gzip_line(record)] for record in records),
            pa.schema([("line", pa.binary())]),
        )

    lines = deduplicate_by_key(
        captures.join(revisits, "capture", "left"), "capture"
    ).mapInArrow(compress_batches, "line binary")
    writer = lines.select(col("line").cast("string")).write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.text(folder, compression="none", lineSep="\0")
    for name in paths.list_folder(spark, folder):
        if name.startswith("part-"):
            paths.rename(
                spark,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_warc(
    spark: SparkSession, folder: str, columns: Sequence[ColumnOrName] = RECORD_COLUMNS
) -> DataFrame:
    """Read the ``.warc.gz`` files in ``folder`` as one row per record, reassembling segments across files.

    The archives are read once, eagerly, into a scratch table, so limit ``columns`` to the ``RECORD_COLUMNS`` you
    need, or expressions over them. ``payload`` is the dechunked body for HTTP messages, null for revisit records,
    and the raw content block otherwise.

    Corrupt records have a null payload and a ``status`` of ``missing_segment``, ``wrong_length``, ``bad_framing``
    or ``wrong_digest``; all others are ``ok``. Only hexadecimal SHA-256 digests are verified. Missing fields are
    null and duplicate segments are dropped. The result is empty if there are no archives.
    """
    ship_library(spark)
    stored_records = _read_stored_records(spark, folder)
    unsegmented_columns = {
        "n_segments": lit(1),
        "payload": col("content"),
        "damage": when(col("cut_off"), "wrong_length"),
    }
    is_unsegmented = col("segment").isNull()
    classified = _with_status(stored_records.withColumns(unsegmented_columns)).select(
        when(is_unsegmented, struct(*columns)).alias("whole"),
        when(~is_unsegmented, struct(*stored_records.columns)).alias("part"),
    )
    classified = materialize(classified, "warc_records")
    unsegmented, segments = (
        classified.where(col(kind).isNotNull()).select(f"{kind}.*")
        for kind in ("whole", "part")
    )
    return unsegmented.union(
        _with_status(_reassemble_segments(segments)).select(*columns)
    )


def _with_status(records: DataFrame) -> DataFrame:
    """Derive ``status`` from ``damage`` and ``payload``, and null the payload of corrupt and revisit records."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    expected_digest = nullif(
        regexp_extract(lower("payload_digest"), "^sha-?256:([0-9a-f]{64})$", 1), lit("")
    )
    status = (
        when(col("damage").isNotNull(), col("damage"))
        .when(is_revisit, "ok")
        .when(col("payload").isNull(), "bad_framing")
        .when(expected_digest != sha2("payload", 256), "wrong_digest")
        .otherwise("ok")
    )
    has_valid_payload = (col("status") == "ok") & ~is_revisit
    return records.withColumn("status", materialize_column(status)).withColumn(
        "payload", when(has_valid_payload, col("payload"))
    )


def _extract_payload(block: bytes, content_type: str | None) -> bytes | None:
    return (
        warc_records.extract_http_payload(block)
        if (content_type or "").lower().startswith("application/http")
        else block
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each ``capture`` with a duplicate payload to the ``original`` capture that stores it."""
    digests = materialize(
        captures.select("capture", "page_id", "digest"), "payload_digests"
    )
    sort_key = struct(isnull("page_id"), "page_id", "capture")
    originals = digests.groupBy("digest").agg(
        F.min(sort_key)["capture"].alias("original"), count("*").alias("pages")
    )
    duplicates = join_summary(digests, originals.where("pages > 1"), ["digest"]).where(
        "capture != original"
    )
    return materialize(duplicates.select("capture", "original").distinct(), "revisits")


def _serialize_capture(
    capture: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield a capture's revisit record, or its response record followed by any continuation records."""

    def make_record_id(capture_id: str, segment: int = 1) -> str:
        return f"<{uuid.uuid3(uuid.UUID(capture_id), str(segment)).urn}>"

    record_id = make_record_id(capture["capture"])
    url = _UNSAFE_IN_FIELD.sub(
        lambda match: quote(match[0]), capture["url"] or "about:blank"
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    record_fields = {
        "WARC-Record-ID": record_id,
        **common_fields,
        "Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Transfer-Encoding": "chunked",
    }
    block = warc_records.head("HTTP/1.1 200 OK", http_fields)
    if capture["original"]:
        revisit_fields = {
            "WARC-Profile": _SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(capture["original"]),
        }
        yield warc_records.serialize_record(
            {"WARC-Type": "revisit", **record_fields, **revisit_fields}, block
        )
        return

    block += warc_records.chunked(capture["payload"], chunk_bytes)
    segment_offsets = range(0, len(block), segment_bytes)
    response_fields = {
        "WARC-Type": "response",
        **record_fields,
        "WARC-Segment-Number": 1 if len(segment_offsets) > 1 else None,
    }
    yield warc_records.serialize_record(response_fields, block[:segment_bytes])
    for segment, start in enumerate(segment_offsets[1:], 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": make_record_id(capture["capture"], segment),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment,
            "WARC-Segment-Total-Length": (
                len(block) if segment == len(segment_offsets) else None
            ),
        }
        yield warc_records.serialize_record(
            continuation_fields, block[start : start + segment_bytes]
        )


def _to_gzip_line(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which the text writer restores as its line separator.

    A gzip member ends with the most significant byte of the uncompressed size, which is zero below 16 MiB.
    """
    if len(record) >= 2**24:
        raise ValueError("A record's header is too long.")
    compressor = zlib.compressobj(1, wbits=31)
    return (compressor.compress(record) + compressor.flush())[:-1]


def _iter_record_batches(
    rows: Iterable[list], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded record batches, estimating each row's size from its last column."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row[-1] or b"") + 256
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)


def _build_stored_row(archive: str, fields: dict[str, str], block: bytes) -> list:
    """Build a ``_STORED_RECORD_SCHEMA`` row. ``content`` is the raw block for a segment, otherwise the payload."""
    length, segment, total_length = (
        warc_records.number(fields.get(field)) for field in _NUMBER_FIELDS
    )
    content = (
        _extract_payload(block, fields.get("content-type"))
        if segment is None
        else block
    )
    return [
        archive,
        *map(fields.get, _TEXT_FIELDS.values()),
        segment,
        total_length,
        length != len(block),
        content,
    ]


def _read_stored_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read records without reassembling segments. Gzip isn't splittable, so a file's fragments arrive in order."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        rows = (
            _build_stored_row(archive, fields, block)
            for archive, archive_fragments in groupby(fragments, itemgetter(0))
            for fields, block in warc_records.parse_records(
                map(itemgetter(1), archive_fragments)
            )
        )
        return _iter_record_batches(rows, _STORED_RECORD_SCHEMA)

    text = spark.read.text(
        folder,
        lineSep=warc_records.BLANK_LINE.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    fragments = text.select("_metadata.file_path", col("value").cast("binary"))
    return fragments.mapInArrow(parse_batches, from_arrow_schema(_STORED_RECORD_SCHEMA))


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin record, concatenate them in order, check completeness and extract the payload.

    Segments are deduplicated during aggregation, so a group is never larger than its record.
    """

    @arrow_udf("binary")
    def extract_payloads(blocks: pa.Array, content_types: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_payload, blocks.to_pylist(), content_types.to_pylist()),
            pa.binary(),
        )

    parts = col("parts")
    metadata_aggs = (
        F.max(when(col("segment") == 1, col(name))).alias(name)
        for name in _METADATA_COLUMNS
    )
    grouped = segments.groupBy(
        coalesce("origin_id", "record_id").alias("record_id")
    ).agg(
        *metadata_aggs,
        array_sort(collect_set(struct("segment", "total_length", "content"))).alias(
            "parts"
        ),
    )
    total_length = element_at(parts, -1)["total_length"]
    is_complete = (
        parts["segment"] == sequence(lit(1).cast("long"), size(parts))
    ) & total_length.isNotNull()
    error_status = when(~is_complete, "missing_segment").when(
        F.length("block") != total_length, "wrong_length"
    )
    block = array_join(parts["content"].cast("array<string>"), "").cast("binary")
    return grouped.withColumn("block", block).withColumns(
        {
            "n_segments": size(parts),
            "damage": error_status,
            "payload": extract_payloads("block", "content_type"),
        }
    )
