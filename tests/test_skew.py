"""Test that the skew helpers match standard Spark operations and produce plans that distribute the work."""

import itertools
import math
import random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    least,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from offerlens.operators import deals, history, ingest, skew
from offerlens.operators.pairs import self_join_within_groups
from offerlens.plans import markets, sellers, tracking
from offerlens.sources.tables import read_table
from offerlens.workspace import materialize
from tests.builders import make_df
from tests.comparison import assert_same_table, collect_sorted


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_blockwise_running_aggregates_match_window_functions(block_size):
    rng = random.Random(block_size)
    rows = [
        {
            "k": rng.choice(["hot", "hot", "b", None]),
            "n": n,
            "v": rng.choice([None, rng.randrange(99)]),
        }
        for n in range(200)
    ]
    df = make_df("k STRING, n INT, v BIGINT", rows)
    preceding_window = (
        Window.partitionBy("k").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    )
    window_aggs = {
        "total": zeroifnull(F.sum("v").over(preceding_window)),
        "low": F.min("v").over(preceding_window),
        "high": F.max("v").over(preceding_window),
        "overall": F.sum("v").over(Window.partitionBy("k")),
    }
    block_aggs = {
        "total": skew.sum_before("v"),
        "low": skew.min_before("v"),
        "high": skew.max_before("v"),
        "overall": skew.sum_per_key("v"),
    }
    assert_same_table(
        skew.with_running_aggregates(
            df, ["k"], ["n"], floor(col("n") / block_size), **block_aggs
        ),
        df.withColumns(window_aggs),
    )


def test_join_summary_triggers_aqe_skew_join_for_hot_key(spark, configure, plan_of):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    df = spark.range(0, 60_000, numPartitions=6).withColumn(
        "k", when(col("id") % 3 == 0, 0).otherwise(col("id") % 999)
    )
    joined_df = skew.join_summary(df, df.groupBy("k").count(), ["k"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_top_n_above_optimizer_threshold_limits_each_partition_first(spark, plan_of):
    df = spark.range(0, 9000, numPartitions=3).withColumn("k", col("id") % 2)
    top_n_df = skew.top_n_per_key(df, ["k"], [desc("id")], 1200, "place")
    assert "SPARK_PARTITION_ID" in plan_of(top_n_df)
    assert collect_sorted(top_n_df, "id", "place") == [
        (n, (8999 - n) // 2 + 1) for n in range(6600, 9000)
    ]


def test_sort_distributes_duplicate_rows_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(9000).select(least("id", lit(100)).alias("value"))
    sorted_rows = (
        skew.sort_rows(df, [desc("value")])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert [row.value for row in sorted_rows] == [100] * 8900 + list(range(99, -1, -1))
    assert (
        max(
            len(list(partition))
            for _, partition in itertools.groupby(row.task for row in sorted_rows)
        )
        < 4500
    )


def test_sort_uses_single_shuffle(spark, shuffles_of):
    df = spark.range(100).select((col("id") % 7).alias("value"))
    assert len(shuffles_of(skew.sort_rows(df, ["value"]))) == 1


def test_sort_keeps_nulls_and_nans_and_breaks_ties_deterministically():
    values = [None, -0.0, 1.5, math.nan]
    df = make_df(
        "name STRING, value DOUBLE",
        [{"name": n, "value": v} for n in (None, "a", "b") for v in values] * 2,
    )
    baseline, repartitioned = (
        skew.sort_rows(df.repartition(partitions), ["value"]).collect()
        for partitions in (1, 5)
    )
    assert [str(row.value) for row in baseline] == [
        text for text in ("None", "0.0", "1.5", "nan") for _ in range(6)
    ]
    assert [row.name for row in baseline] == [row.name for row in repartitioned]
    assert skew.sort_rows(df.limit(0), ["value"]).collect() == []


@pytest.mark.parametrize("tile_size", [1, 4, 100])
def test_tiled_self_join_returns_each_pair_once(tile_size):
    sizes = {"large": 23, "pair": 2, "alone": 1}
    members = [
        {"team": team, "size": size, "n": n}
        for team, size in sizes.items()
        for n in range(size)
    ]
    pairs_df = self_join_within_groups(
        make_df("team STRING, size INT, n INT", members),
        "team",
        "size",
        ["n", "size"],
        tile_size,
    )
    expected = [
        (size, *pair)
        for size in sizes.values()
        for pair in itertools.combinations(range(size), 2)
    ]
    assert collect_sorted(pairs_df, "a.size", "a.n", "b.n") == sorted(expected)


def test_best_retained_offers_applies_partial_limit_before_single_shuffle(
    spark, tiny_dir, plan_of
):
    retained_df = history.retain_latest(
        history.with_query_key(read_table(spark, tiny_dir, "offers"))
    )
    plan = plan_of(deals.best_retained_offers(retained_df))
    assert plan.count("Exchange") == 1
    assert "row_number(), 50, Partial" in plan


def test_search_and_price_filters_are_pushed_down(spark, tiny_dir, plan_of):
    plan = plan_of(
        deals.seller_deals(
            deals.filter_by_search(read_table(spark, tiny_dir, "offers"), "tv")
        )
    )
    assert "EqualTo(search_query,tv)" in plan
    assert "GreaterThan(price,0.0)" in plan
    assert "thumbnail" not in plan


def test_ingest_parses_each_body_once_without_python_udfs(spark, tiny_dir, plan_of):
    responses_df = read_table(spark, tiny_dir, "search_responses")
    for plan in (
        plan_of(ingest.extract_offers(responses_df)),
        plan_of(ingest.get_rejected_responses(responses_df)),
    ):
        assert plan.count("parseJson") == 1
        assert "EvalPython" not in plan
        assert "Sort" not in plan
        assert plan.index("Exchange") < plan.index("parseJson")


def test_scoring_scans_offers_twice_and_reuses_exchange(
    spark, tiny_dir, plan_of, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    plan = plan_of(deals.score_offers(read_table(spark, tiny_dir, "offers")))
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (2, 1)


def test_self_join_balances_large_group_across_cores(spark):
    members_df = spark.range(4000).select(
        lit("tv").alias("team"), lit(4000).alias("size"), "id"
    )
    pairs_df = self_join_within_groups(
        materialize(members_df, "members"), "team", "size", ["id"]
    ).withColumn("task", spark_partition_id())
    pairs_per_task = [count for _, count in pairs_df.groupBy("task").count().collect()]
    assert sum(pairs_per_task) == 4000 * 3999 // 2
    assert (
        max(pairs_per_task)
        < 1.5 * sum(pairs_per_task) / spark.sparkContext.defaultParallelism
    )


def test_catalog_grid_uses_single_join(spark, tiny_dir, plan_of):
    assert plan_of(tracking.catalog_grid(spark, tiny_dir)).count("Join") == 1


@pytest.mark.parametrize(
    "job", [markets.offers_against_daily_prices, sellers.platform_head_to_head]
)
def test_range_lookups_and_pairwise_comparisons_use_equi_joins(
    spark, tiny_dir, plan_of, job
):
    plan = plan_of(job(spark, tiny_dir))
    assert "Cartesian" not in plan
    assert "NestedLoop" not in plan
