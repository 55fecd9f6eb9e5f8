"""Tests that filtering by key membership is exact and does not shuffle the input rows."""

import pytest
from pyspark.sql.functions import col

from offerlens.operators import deals, history, membership
from offerlens.operators.skew import join_summary
from offerlens.sources.store import Store
from tests.builders import make_df, item, offer, response, write_data_dir
from tests.comparison import assert_same_table, collect_sorted


@pytest.mark.parametrize(("broadcast_bytes", "words"), [(2**20, 4), (0, 4), (0, 2**19)])
def test_key_filter_matches_join_regardless_of_filter_saturation(
    spark, monkeypatch, shuffles_of, broadcast_bytes, words
):
    monkeypatch.setattr(membership, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(membership, "_FILTER_WORDS", words)
    df = spark.range(3000).selectExpr(
        "id", "string(nullif(id % 500, 0)) AS name", "nullif(id % 3, 0) AS part"
    )
    keys_df = df.filter("id % 7 = 0").select("name", col("part").cast("int"))
    for filter_fn, join_type in (
        (membership.keep_keys, "left_semi"),
        (membership.drop_keys, "left_anti"),
    ):
        filtered_df = filter_fn(df, keys_df.union(keys_df))
        assert not any("id" in columns for columns, _ in shuffles_of(filtered_df))
        assert_same_table(
            filtered_df, join_summary(df, keys_df, keys_df.columns, join_type)
        )


def test_full_offer_rows_are_shuffled_once_on_refresh_and_never_on_read(
    spark, tmp_path, configure, shuffles_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    offers = [offer(1), offer(2, search_query="tv"), offer(3, search_query="hub")]
    table = Store(spark, data_dir=write_data_dir(tmp_path, offers=offers)).history
    responses_df = make_df(
        "search_responses", [response(1, [item()]), response(4, [item()])]
    )

    refreshed_df = history.ingest_into_history(table.read(), responses_df)
    assert sum("link" in columns for columns, _ in shuffles_of(refreshed_df)) == 1
    table.upsert(refreshed_df)

    filtered_df = deals.filter_by_searches(table.read(), make_df("offers", offers[:2]))
    assert not any("link" in columns for columns, _ in shuffles_of(filtered_df))
    assert collect_sorted(filtered_df, "response_id") == [(1,), (2,), (4,)]
