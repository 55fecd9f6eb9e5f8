"""Tests for response ingestion and rolling history retention."""

import pytest

from offerlens.operators.history import refresh_histories, retain_latest, with_query_key
from offerlens.operators.ingest import extract_offers
from offerlens.plans import history as jobs
from offerlens.sources.keyed_table import KeyedTable
from offerlens.sources.master_csv import read_master_csv
from offerlens.sources.store import Store
from tests.builders import (
    timestamp_at,
    read_folder_contents,
    make_df,
    item,
    offer,
    response,
    write_data_dir,
)
from tests.comparison import assert_same_table, collect_sorted


def extract_offers_from_items(items: list, **overrides):
    return extract_offers(
        make_df("search_responses", [response(1, items, **overrides)]),
        search_url="find?q=",
    )


def test_item_limit_is_applied_before_price_filter():
    assert collect_sorted(
        extract_offers_from_items([item(None)] * 3 + [item()] * 17), "pos"
    ) == [(pos,) for pos in range(3, 15)]


def test_missing_fields_get_defaults_and_empty_strings_are_preserved():
    items = [
        {"price": 5, "title": "x" * 70, "rating": "N/A"},
        {"price": 5, "title": None},
        item(title="", source=""),
    ]
    offers = extract_offers_from_items(items, search_query=" smart\ttv ")
    assert collect_sorted(
        offers, "pos", "product_name", "platform", "rating", "reviews", "thumbnail"
    ) == [
        (0, "x" * 60, "Unknown", 0, 0, ""),
        (1, "smart tv", "Unknown", 0, 0, ""),
        (2, "", "", 0, 0, ""),
    ]


def test_every_offer_gets_a_valid_link():
    items = [
        item(product_link="https://a.example/1", link="https://b.example/1"),
        item(product_link="", link="https://b.example/1"),
        item(product_link="#", link="https://b.example/1", title="TV"),
        item(link="#", title="A/B 5* ~x+"),
        {"price": 5},
    ]
    assert [
        link
        for _, link in collect_sorted(
            extract_offers_from_items(items, search_query="tv"), "pos", "link"
        )
    ] == [
        "https://a.example/1",
        "https://b.example/1",
        "find?q=TV%20Shop%20buy",
        "find?q=A/B%205%2A%20~x%2B%20Shop%20buy",
        "find?q=tv%20%20buy",
    ]


def test_ingest_reads_json_lines_and_quarantines_invalid_responses(spark, tmp_path):
    # The truncated body is synthetic test data.
    responses = [
        response(1, [item()]),
        response(1, [item()]),
        response(2, body='{"error": "quota"}'),
        response(3, body="{oops"),
    ]
    make_df("search_responses", responses).write.json(str(tmp_path / "landed.json"))
    output_paths = {name: str(tmp_path / name) for name in ("output", "quarantine")}
    jobs.ingest_responses(
        spark, str(tmp_path), responses=str(tmp_path / "landed.json"), **output_paths
    )

    assert collect_sorted(
        spark.read.parquet(output_paths["output"]), "response_id", "fetched_at"
    ) == [(1, timestamp_at(1))]
    assert collect_sorted(
        spark.read.parquet(output_paths["quarantine"]), "kind", "reason", "body"
    ) == [
        ("no_results", "quota", '{"error": "quota"}'),
        ("undecodable", None, "{oops"),
    ]


def test_ingest_quarantines_the_same_rows_as_the_rejection_job(
    spark, tmp_path, awkward_dir
):
    ingest_path = str(tmp_path / "by_ingest")
    rejection_path = str(tmp_path / "alone")
    jobs.ingest_responses(spark, awkward_dir, quarantine=ingest_path)
    jobs.rejected_responses(spark, awkward_dir, quarantine=rejection_path)
    assert_same_table(
        spark.read.parquet(ingest_path), spark.read.parquet(rejection_path)
    )


def test_retention_can_keep_a_partial_response():
    offers = make_df(
        "offers",
        [offer(response_id, pos) for response_id in range(4) for pos in range(15)],
    )
    retained = collect_sorted(
        retain_latest(with_query_key(offers)), "response_id", "pos"
    )
    assert len(retained) == 50
    assert retained[:6] == [(0, 10), (0, 11), (0, 12), (0, 13), (0, 14), (1, 0)]


def test_incremental_retention_matches_single_pass(spark, awkward_dir):
    history = Store(spark, data_dir=awkward_dir).history.read()
    first_batch = retain_latest(history.filter("pos < 30")).drop("recency")
    assert_same_table(
        retain_latest(first_batch.unionByName(history.filter("pos >= 30"))),
        retain_latest(history),
    )


def test_refresh_without_limit_retains_all_rows():
    offers = with_query_key(make_df("offers", [offer(1, pos) for pos in range(40)]))
    assert refresh_histories(offers, offers, limit=None).count() == 80


@pytest.fixture
def refresh_dir(tmp_path):
    """Write two keys with 60 offers each, plus new, already ingested and late-arriving responses for one key."""
    offers = [offer(5, pos) for pos in range(60)] + [
        offer(6, pos, search_query="tv") for pos in range(60)
    ]
    responses = [response(9, [item()] * 2, search_query="PHONE")] * 2 + [
        response(5, [item()]),
        response(1, [item()]),
    ]
    return write_data_dir(tmp_path / "data", offers=offers, search_responses=responses)


def assert_refreshed(spark, data_dir: str, store_path: str) -> None:
    history = Store(spark, store_path, data_dir).history.read()
    assert collect_sorted(history.groupBy("query_key", "response_id").count()) == [
        ("phone", 5, 48),
        ("phone", 9, 2),
        ("tv", 6, 60),
    ]
    assert read_master_csv(spark, f"{store_path}/master_csv").count() == 110


def test_refresh_trims_only_updated_keys_and_rebuilds_csv(spark, tmp_path, refresh_dir):
    store_path = str(tmp_path / "store")
    for _ in range(2):
        jobs.refresh_offer_history(spark, refresh_dir, store=store_path)
        assert_refreshed(spark, refresh_dir, store_path)


@pytest.mark.parametrize(
    "step",
    [(jobs, "replace_master_csv"), (KeyedTable, "upsert")],
    ids=["csv", "history"],
)
def test_interrupted_refresh_can_be_retried(
    spark, tmp_path, monkeypatch, refresh_dir, step
):
    def raise_interrupted(*_):
        raise InterruptedError

    store_path = str(tmp_path / "store")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, raise_interrupted)
        jobs.refresh_offer_history(spark, refresh_dir, store=store_path)
    jobs.refresh_offer_history(spark, refresh_dir, store=store_path)
    assert_refreshed(spark, refresh_dir, store_path)


def test_refresh_without_new_offers_writes_nothing(spark, tmp_path):
    responses = [response(1, [item()]), response(2, [item("free")])]
    data_dir = write_data_dir(
        tmp_path / "data", offers=[offer(1)], search_responses=responses
    )
    assert jobs.refresh_offer_history(
        spark, data_dir, store=str(tmp_path / "store")
    ).isEmpty()
    assert read_folder_contents(tmp_path / "store") == {}


@pytest.mark.parametrize("job", [jobs.retain_latest, jobs.dedupe_offers])
def test_history_rewrite_preserves_all_offer_columns(spark, tmp_path, job):
    full_offer = offer(
        rating=4.5,
        reviews=3,
        thumbnail="https://img.example/1",
        link="#",
        offer_date=timestamp_at().date(),
    )
    job(
        spark,
        write_data_dir(tmp_path, offers=[full_offer]),
        output=str(tmp_path / "out"),
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).select(*full_offer).first().asDict()
        == full_offer
    )
