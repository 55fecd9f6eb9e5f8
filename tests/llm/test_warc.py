"""Test WARC round trips and parsing of handcrafted archives. All pages and corruption are synthetic."""

import gzip
import random
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from offerlens.llm import jobs, jobs_sql, warc_records
from offerlens.llm.warc import read_warc, write_warc
from tests.builders import make_df
from tests.comparison import assert_same_table, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
ADVERSARIAL_FRAGMENTS = [b"\r", b"\n", b"\r\n", b"\r\n\r\n", b"WARC/1.1\r\n", b"\xff"]


def pages(rows: list[tuple]):
    records = [dict(zip(["page_id", "url", "html"], row)) for row in rows]
    return make_df("page_id BIGINT, url STRING, html STRING", records)


def response(name: str, block: bytes, **fields) -> bytes:
    default_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    return warc_records.serialize_record(
        default_headers
        | {f"WARC-{key.replace('_', '-')}": value for key, value in fields.items()},
        block,
    )


def continuation(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    segment_headers = {
        "Segment_Origin_ID": origin_id,
        "Segment_Number": segment_number,
        "Segment_Total_Length": total_length,
    }
    return response(
        f"{origin_id}-{segment_number}", block, Type="continuation", **segment_headers
    )


@given(st.lists(st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS)).map(b"".join)))
def test_parses_blocks_containing_record_delimiters(blocks):
    archive = b"".join(warc_records.serialize_record({}, block) for block in blocks)
    parts = archive.split(warc_records.BLANK_LINE)
    assert [
        block
        for _, block in warc_records.parse_records(parts if parts[-1] else parts[:-1])
    ] == blocks


@given(st.binary(max_size=60), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert (
        warc_records.extract_http_payload(
            CHUNKED_RESPONSE_HEADERS + warc_records.chunked(payload, chunk_bytes)
        )
        == payload
    )


def test_archive_pages_matches_reference_sql(spark, sample_dir, tmp_path):
    sample_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    sample_df.union(
        sample_df.selectExpr("-1 - page_id", "url", "html").limit(40)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    expected = duckdb.from_arrow(pq.read_table(tmp_path / "pages.parquet")).query(
        "pages", jobs_sql.ARCHIVE_PAGES
    )
    assert_same_table(
        jobs.archive_pages(spark, str(tmp_path)), expected.to_arrow_table()
    )


def test_reassembles_segments_across_archives(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "WARC/1.1\r\n\r\n0\r\n\r\n",
        "🦩" * 300,
        random_text(1, 100_000),
    ]
    archive_dir = tmp_path / "archives"
    pages_df = pages(
        [(i, f"http://example.com/{i}", text) for i, text in enumerate(texts)]
    )
    write_warc(
        pages_df,
        str(archive_dir),
        segment_bytes=101,
        chunk_bytes=37,
        records_per_archive=1000,
    )
    records = read_warc(spark, str(archive_dir)).collect()
    expected = {str(i): ("ok", (text or "").encode()) for i, text in enumerate(texts)}
    assert {row.page_id: (row.status, row.payload) for row in records} == expected
    assert max(row.n_segments for row in records) > 5000

    for archive in archive_dir.glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert (
                decompressor.eof
                and record.startswith(b"WARC/1.1\r\n")
                and record.endswith(b"\r\n\r\n")
            )


def test_payloads_with_line_breaks_round_trip_across_buffer_boundaries(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        f"{i}" + "".join(rng.choices(["\r", "\n", "\r\n"], k=rng.randrange(2000)))
        for i in range(400)
    ]
    write_warc(
        pages([(i, None, text) for i, text in enumerate(texts)]),
        f"{tmp_path}/archives",
        segment_bytes=700,
    )
    records_df = read_warc(spark, f"{tmp_path}/archives", ["payload"])
    assert collect_sorted(records_df) == sorted((text.encode(),) for text in texts)


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    spark, tmp_path
):
    large_payload, small_payload = "é" * 50, "x" * 99
    rows = [
        (2, "a b\r\nc", large_payload),
        (1, None, large_payload),
        (1, None, large_payload),
        (None, "n", large_payload),
    ]
    rows += [(3, "s", small_payload), (4, "s", small_payload)]
    write_warc(with_conflicting_columns(pages(rows)), f"{tmp_path}/archives")
    records_df = read_warc(spark, f"{tmp_path}/archives")
    original_record_id = records_df.filter("page_id = '1'").first().record_id
    assert collect_sorted(records_df, "page_id", "url", "record_type", "refers_to") == [
        (None, "n", "revisit", original_record_id),
        ("1", "about:blank", "response", None),
        ("2", "a%20b%0D%0Ac", "revisit", original_record_id),
        ("3", "s", "response", None),
        ("4", "s", "response", None),
    ]
    with pytest.raises(AnalysisException):
        write_warc(pages(rows), f"{tmp_path}/archives")


def test_reports_corruption_per_record(spark, tmp_path):
    message = (
        CHUNKED_RESPONSE_HEADERS
        + b"3;name=value\r\nabc\r\nA\r\n\xff123456789\r\n0\r\nTrailer: x\r\n\r\n"
    )
    start = message[:20]
    middle = message[20:70]
    end = message[70:]
    first_archive = [
        continuation("whole", 3, end, len(message)),
        b"stray bytes",
        *(
            response(record_id, start, Segment_Number=1)
            for record_id in ("whole", "gap", "unfinished", "short")
        ),
        continuation("whole", 2, middle),
        response("chunks", message.replace(b"\r\nA\r\n", b"\r\nB\r\n")),
        response("digest", message, Payload_Digest=f"sha256:{'0' * 64}"),
        response("cut", message)[:-30],
    ]
    second_archive = [
        continuation("whole", 2, middle),
        continuation("gap", 3, end, len(message)),
        continuation("unfinished", 2, middle),
        continuation("short", 2, middle, len(message)),
        continuation("orphan", 2, middle, 70),
        warc_records.serialize_record(
            {"WARC-Type": "resource", "WARC-Record-ID": "plain"}, b"as it is"
        ),
    ]
    for name, records in {"one": first_archive, "other": second_archive}.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    assert collect_sorted(
        read_warc(spark, str(tmp_path)), "record_id", "status", "payload"
    ) == [
        ("chunks", "bad_framing", None),
        ("cut", "wrong_length", None),
        ("digest", "wrong_digest", None),
        ("gap", "missing_segment", None),
        ("orphan", "missing_segment", None),
        ("plain", "ok", b"as it is"),
        ("short", "wrong_length", None),
        ("unfinished", "missing_segment", None),
        ("whole", "ok", b"abc\xff123456789"),
    ]


def test_deduplicates_segments_during_reassembly(spark, tmp_path):
    message = CHUNKED_RESPONSE_HEADERS + warc_records.chunked(b"\xffpayload", 3)
    segments = response("often", message[:21], Segment_Number=1) + continuation(
        "often", 2, message[21:], len(message)
    )
    for name in ("one", "two", "three"):
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(segments * 1000))
    assert collect_sorted(
        read_warc(spark, str(tmp_path)), "n_segments", "status", "payload"
    ) == [(2, "ok", b"\xffpayload")]


def test_empty_input_returns_no_records(spark, tmp_path):
    write_warc(pages([]), f"{tmp_path}/archives")
    assert read_warc(spark, f"{tmp_path}/archives").collect() == []
