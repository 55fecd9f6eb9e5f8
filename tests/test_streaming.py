"""Test that streaming results are independent of batching, arrival order, duplicates and restarts."""

import json
import os
import random

import pytest
from offerlens.operators.history import retain_latest
from offerlens.operators.ingest import extract_offers
from offerlens.plans import live, live_sql
from offerlens.plans.upkeep import compact_store
from offerlens.sources.store import Store
from offerlens.sources.tables import read_table, stream_table
from offerlens.streaming.deliveries import deduplicate_by_id
from offerlens.streaming.runner import start_update_stream, await_termination
from tests.builders import (
    timestamp_at,
    make_df,
    item,
    offer,
    read_rows,
    make_request,
    response,
    write_data_dir,
    write_file,
)
from tests.comparison import assert_same_table, collect_sorted, run_sql

STREAMED_TABLES = ("offers", "search_requests", "search_responses")
JOBS = [
    live.refresh_stream,
    live.stream_ingest_offers,
    live.stream_fetch_health,
    live.stream_new_low_alerts,
    live.stream_latest_listings,
    live.stream_search_demand,
    live.stream_search_bursts,
    live.stream_cache_hit_rate,
    live.stream_request_outcomes,
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Append one file to each given table, then restart the job and return its result."""

    def append_and_run(job, **tables):
        for name, rows in tables.items():
            table_dir = tmp_path / f"{name}.parquet"
            write_file(
                table_dir / f"{len(list(table_dir.glob('*')))}.parquet", name, rows
            )
        return job(spark, str(tmp_path), store=str(tmp_path / "store"))

    return append_and_run


@pytest.mark.parametrize("job", JOBS)
def test_out_of_order_batches_with_restarts_match_reference_sql(
    tmp_path, awkward_dir, deliver, job
):
    write_data_dir(
        tmp_path, stored_documents=read_rows(awkward_dir, "stored_documents")
    )
    tables = {name: read_rows(awkward_dir, name) for name in STREAMED_TABLES}
    if job is live.refresh_stream:
        # The reference SQL for this job assumes the store starts empty.
        del tables["offers"]
    for rows in tables.values():
        random.Random(8).shuffle(rows)
    for batch_index in range(3):
        result_df = deliver(
            job, **{name: rows[batch_index::3] for name, rows in tables.items()}
        )
    assert_same_table(
        result_df, run_sql(getattr(live_sql, job.__name__.upper()), awkward_dir)
    )


def test_refresh_rewrites_only_affected_keys(spark, tmp_path, deliver):
    deliver(
        live.refresh_stream,
        search_responses=[
            response(1, [item()]),
            response(2, [item()], search_query="tv"),
        ],
    )
    result_df = deliver(
        live.refresh_stream,
        search_responses=[response(3, [item("-₹5")], search_query="TV")],
    )
    assert collect_sorted(result_df, "query_key") == [("phone",)]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "store/documents/changes/version=2")),
        "query_key",
    ) == [("tv",)]

    json_by_key = dict(
        collect_sorted(
            Store(spark, str(tmp_path / "store")).documents.read(),
            "query_key",
            "doc_json",
        )
    )
    assert json.loads(json_by_key["phone"])["total_listings"] == 1
    assert json.loads(json_by_key["tv"]) == {
        "query": "TV",
        "total_listings": 0,
        "results": [],
    }


def test_rejected_responses_are_logged_once(spark, tmp_path, deliver):
    for _ in range(2):
        deliver(
            live.stream_ingest_offers,
            search_responses=[response(1, body='{"error": "quota"}')],
        )
    log_df = spark.read.parquet(str(tmp_path / "store/intake_log"))
    assert collect_sorted(log_df, "response_id", "kind", "reason", "platform") == [
        (1, "no_results", "quota", None)
    ]


def test_intake_log_offers_match_batch_ingest(spark, tmp_path, awkward_dir):
    live.stream_ingest_offers(spark, awkward_dir, store=str(tmp_path))
    offers_df = extract_offers(read_table(spark, awkward_dir, "search_responses"))
    log_df = spark.read.parquet(f"{tmp_path}/intake_log").filter("kind = 'usable'")
    assert_same_table(log_df.select(offers_df.columns), offers_df)
    assert log_df.filter("body IS NOT NULL").isEmpty()


@pytest.mark.parametrize("compacted", [False, True])
def test_refresh_appends_to_history_from_data_dir(spark, tmp_path, deliver, compacted):
    data_dir = write_data_dir(tmp_path, offers=[offer(1, pos) for pos in range(10)])
    store = str(tmp_path / "store")
    if compacted:
        compact_store(spark, data_dir, store=store)
    deliver(live.refresh_stream, search_responses=[response(2, [item()])])
    assert Store(spark, store, data_dir).history.read().count() == 11


def test_most_duplicates_are_dropped_before_stateful_operator(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        search_requests=[make_request(1, "tv")] * 30_000 + [make_request(2, None)],
    )
    batches = []
    deduplicated_df = deduplicate_by_id(
        stream_table(spark, data_dir, "search_requests"), "request_id"
    )
    query = start_update_stream(
        deduplicated_df,
        lambda batch_df: batches.append(collect_sorted(batch_df, "q")),
        str(tmp_path / "checkpoint"),
    )
    await_termination(query)
    assert batches == [[(None,), ("tv",)]]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_late_file_with_old_modification_time_is_processed(tmp_path, deliver):
    deliver(live.stream_latest_listings, offers=[offer(link="new")])
    os.utime(
        write_file(
            tmp_path / "offers.parquet/restored.parquet", "offers", [offer(link="old")]
        ),
        (1e9, 1e9),
    )
    assert collect_sorted(deliver(live.stream_latest_listings), "link") == [
        ("new",),
        ("old",),
    ]


def test_late_offer_retracts_alert(deliver):
    alerts_df = deliver(
        live.stream_new_low_alerts, offers=[offer(2, price=100.0), offer(3, price=90.0)]
    )
    assert collect_sorted(alerts_df, "price", "previous_low") == [(90, 100)]
    assert deliver(live.stream_new_low_alerts, offers=[offer(1, price=90.0)]).isEmpty()


def test_late_request_merges_two_bursts(deliver):
    assert (
        deliver(
            live.stream_search_bursts,
            search_requests=[make_request(0, "tv"), make_request(60, "tv")],
        ).count()
        == 2
    )
    merged_df = deliver(
        live.stream_search_bursts, search_requests=[make_request(30, "TV", "cached")]
    )
    assert collect_sorted(merged_df) == [
        ("tv", timestamp_at(0), timestamp_at(60), 3, 2)
    ]


def test_stream_with_trigger_interval_stays_active_and_preserves_session_config(
    spark, tmp_path
):
    table_dir = tmp_path / "offers.parquet"
    batch_counts = []
    table_dir.mkdir()
    original_conf = spark.conf.getAll
    offers_df = stream_table(spark, str(tmp_path), "offers")
    query = start_update_stream(
        offers_df,
        lambda batch_df: batch_counts.append(batch_df.count()),
        str(tmp_path / "checkpoint"),
        "1 second",
    )
    try:
        for count in (1, 2):
            make_df("offers", [offer()] * count).coalesce(1).write.mode(
                "append"
            ).parquet(str(table_dir))
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert batch_counts == [1, 2]
    assert spark.conf.getAll == original_conf
