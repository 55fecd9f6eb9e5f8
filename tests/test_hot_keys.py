"""Tests for skew handling: regular keys shuffle once, hot keys skip repartitioning by key, and results match."""

import math
import random
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from offerlens.operators import deals, hot_keys, markets, replay
from offerlens.operators.history import with_query_key
from offerlens.plans import deals as deal_jobs
from offerlens.plans import deals_sql, markets_sql
from offerlens.plans import markets as market_jobs
from offerlens.sources.tables import read_table
from tests.builders import timestamp_at, make_df, offer, write_data_dir
from tests.comparison import assert_same_table, collect_sorted, run_sql

ALL_HOT = 0
SOME_HOT = hot_keys._HOT_SHARE
NONE_HOT = math.inf


def make_skewed_offers() -> list[dict]:
    """Generate offers for one hot query and many rare ones, with spelling variants, invalid prices and duplicates."""
    rng = random.Random(0)
    queries = (
        ["phone"] * 30
        + [" Phone", "smart tv", "Smart  TV", "smart_tv", ""]
        + [f"hub {n}" for n in range(60)]
    )
    prices = [
        None,
        0.0,
        -1.0,
        math.nan,
        math.inf,
        9.5,
        50.0,
        *[100.0, 101.0, 120.0] * 4,
        999.0,
    ]
    rows = []
    for response_id, query in enumerate(queries):
        response_fields = {
            "search_query": query,
            "fetched_at": timestamp_at(rng.randrange(40)),
        }
        for pos in range(rng.randrange(1, 12)):
            offer_fields = {
                "platform": rng.choice(["A", "B", "", None]),
                "price": rng.choice(prices),
            }
            rows += [
                offer(response_id, pos, **response_fields, **offer_fields)
            ] * rng.choice([1, 1, 1, 2])
    return rng.sample(rows, len(rows))


@pytest.fixture(scope="module")
def mixed_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("mixed"), offers=make_skewed_offers())


@pytest.mark.parametrize("hot_key", [None, 7])
def test_only_regular_keys_are_repartitioned(spark, shuffles_of, hot_key):
    key = when(col("id") % 5 == 0, hot_key).otherwise(nullif(col("id") % 999, lit(0)))
    df = spark.range(60_000).withColumn("k", key)
    regular_df, hot_df = hot_keys.split_hot_keys(df, "k")
    assert collect_sorted(hot_df.select("k").distinct()) == [(hot_key,)]
    assert not any("id" in columns for columns, _ in shuffles_of(hot_df))

    key_partitions = (
        regular_df.select("k", spark_partition_id().alias("task")).distinct().collect()
    )
    assert len(key_partitions) == 998
    assert len({row.task for row in key_partitions}) > 1
    assert_same_table(regular_df.union(hot_df), df)


def test_hot_key_detection_sums_counts_across_query_variants():
    queries = [" " * n + "tv" for n in range(50)] + [f"hub {n}" for n in range(50)]
    offers = make_df(
        "offers",
        [
            offer(response_id, search_query=query)
            for response_id, query in enumerate(queries)
        ],
    )
    query_counts = with_query_key(offers.groupBy("search_query").count())
    regular_df, hot_df = hot_keys.split_hot_keys(
        with_query_key(offers), "query_key", query_counts
    )
    assert collect_sorted(hot_df, "query_key") == [("tv",)] * 50
    assert regular_df.count() == 50


@pytest.mark.parametrize("size", [0, 10])
def test_table_without_regular_keys_is_not_shuffled(spark, shuffles_of, size):
    regular_df, hot_df = hot_keys.split_hot_keys(
        spark.range(size).withColumn("k", lit("tv")), "k"
    )
    assert (regular_df.count(), hot_df.count()) == (0, size)
    assert shuffles_of(regular_df.union(hot_df)) == []


@pytest.mark.parametrize("share", [ALL_HOT, SOME_HOT, NONE_HOT])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(deal_jobs.best_deals, deals_sql.BEST_DEALS, id="best_deals"),
        pytest.param(
            deal_jobs.replay_deal_scores,
            deals_sql.REPLAY_DEAL_SCORES,
            id="replay_deal_scores",
        ),
        pytest.param(
            market_jobs.price_outliers, markets_sql.PRICE_OUTLIERS, id="price_outliers"
        ),
    ],
)
def test_results_do_not_depend_on_hot_key_threshold(
    spark, monkeypatch, mixed_dir, job, statement, share
):
    monkeypatch.setattr(hot_keys, "_HOT_SHARE", share)
    assert_same_table(job(spark, mixed_dir), run_sql(statement, mixed_dir))


@pytest.mark.parametrize(
    "operator",
    [
        deals.best_offers,
        partial(replay.replay_deal_scores, limit=7),
        markets.price_outliers,
    ],
)
def test_hot_and_regular_paths_match_on_null_and_duplicate_ids(
    spark, monkeypatch, tmp_path, operator
):
    # Synthetic rows with a null query, timestamp or ID, plus distinct offers that share an ID.
    null_overrides = [
        {},
        {"search_query": None},
        {"fetched_at": None},
        {"response_id": None},
        {"pos": None},
    ]
    rows = [
        offer(response_id, pos, price=price + response_id) | overrides
        for response_id, overrides in enumerate(null_overrides)
        for pos, price in enumerate([10.0, 100.0, 110.0, 900.0])
    ]
    rows += [*rows, offer(0, 0, price=10.0, product_name=None), offer(0, 1, price=5.0)]
    offers = read_table(spark, write_data_dir(tmp_path, offers=rows), "offers")
    monkeypatch.setattr(hot_keys, "_HOT_SHARE", ALL_HOT)
    all_hot_result = operator(offers)
    monkeypatch.setattr(hot_keys, "_HOT_SHARE", NONE_HOT)
    assert_same_table(operator(offers), all_hot_result)


def test_best_offers_uses_one_shuffle(spark, mixed_dir, shuffles_of):
    shuffles = shuffles_of(deals.best_offers(read_table(spark, mixed_dir, "offers")))
    assert sum("platform" in columns for columns, _ in shuffles) == 1


def test_replay_of_regular_keys_uses_one_shuffle_and_no_range_join(
    spark, tmp_path, capsys
):
    offers = [
        offer(response_id, search_query=f"hub {response_id % 50}")
        for response_id in range(100)
    ]
    scores = deal_jobs.replay_deal_scores(
        spark, write_data_dir(tmp_path, offers=offers)
    )
    assert len(scores.collect()) == 100
    scores.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("ShuffleQueryStage") == 1
    assert "stretch" not in final_plan


@pytest.mark.parametrize("share", [ALL_HOT, NONE_HOT])
def test_response_exceeding_limit_evicts_its_earliest_offers(monkeypatch, share):
    monkeypatch.setattr(hot_keys, "_HOT_SHARE", share)
    query_prices = [
        ("phone", 1.0),
        ("Phone", 2.0),
        ("phone", 30.0),
        ("Phone", 40.0),
        ("phone", None),
    ]
    offers = [
        offer(1, pos, search_query=query, price=price)
        for pos, (query, price) in enumerate(query_prices)
    ]
    scores = replay.replay_deal_scores(
        make_df("offers", [*offers, *offers, offer(2, price=60.0)]), limit=3
    )
    assert collect_sorted(
        scores, "response_id", "search_query", "price", "window_offers", "global_max"
    ) == [
        (1, "Phone", 2, 2, 40),
        (1, "phone", 30, 1, 30),
        (2, "phone", 60, 1, 60),
    ]


def test_price_outliers_shuffles_prices_once(spark, mixed_dir, shuffles_of):
    shuffles = shuffles_of(market_jobs.price_outliers(spark, mixed_dir))
    assert (
        sum("price" in columns and "side" not in columns for columns, _ in shuffles)
        == 1
    )
