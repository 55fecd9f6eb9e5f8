"""Tests for model performance on held-out data, data leakage and edge-case inputs."""

import datetime as dt
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from offerlens.plans import learning as jobs
from tests.builders import timestamp_at, offer, read_rows, write_data_dir
from tests.comparison import collect_sorted


def local(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def root_mean_squared_log_error(predictions: pd.Series, actuals: pd.Series) -> float:
    return np.sqrt((np.log(predictions / actuals) ** 2).mean())


def assert_same_estimates(
    left_df: DataFrame, right_df: DataFrame, key_cols: list[str], prediction_col: str
) -> None:
    left, right = (
        local(df).set_index(key_cols)[prediction_col].sort_index()
        for df in (left_df, right_df)
    )
    assert len(left) > 0
    pd.testing.assert_series_equal(left, right, rtol=1e-6)


def test_category_accuracy_on_held_out_queries(spark, sample_dir):
    held_out = local(
        jobs.classify_search_category(spark, sample_dir).where("data_split = 'test'")
    )
    assert len(held_out) >= 20
    assert (held_out.category == held_out.predicted_category).mean() >= 0.8


def test_relevance_auc_on_held_out_labels(spark, sample_dir):
    labels = pd.DataFrame(read_rows(sample_dir, "relevance_labels")).dropna()
    held_out = labels[labels.label_id % 5 == 0].merge(
        local(jobs.offer_relevance_model(spark, sample_dir))
    )
    assert area_under_curve(held_out.relevance, held_out.relevant) >= 0.85


def test_fair_price_model_outperforms_median_baseline(spark, sample_dir):
    predictions = local(jobs.fair_price_model(spark, sample_dir))
    assert root_mean_squared_log_error(
        predictions.fair_price, predictions.price
    ) <= 0.5 * root_mean_squared_log_error(
        predictions.baseline_price, predictions.price
    )


def test_forecasts_outperform_last_price_baseline(spark, sample_dir):
    forecasts = local(jobs.forecast_prices(spark, sample_dir)).dropna()
    assert root_mean_squared_log_error(
        forecasts.forecast_price, forecasts.actual_price
    ) <= 0.9 * root_mean_squared_log_error(forecasts.last_price, forecasts.actual_price)


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_price_drop_auc_meets_threshold(spark, request, folder):
    predictions = local(
        jobs.predict_price_drop(spark, request.getfixturevalue(folder))
    ).dropna()
    assert area_under_curve(predictions.drop_probability, predictions.dropped) >= 0.7


def test_held_out_categories_do_not_leak(spark, tmp_path, tiny_dir):
    def is_held_out(row: dict) -> bool:
        return (
            zlib.crc32("_".join(row["product_name"].split()).lower().encode()) % 5 == 0
        )

    catalog = [
        row | {"category": "Other"} if is_held_out(row) else row
        for row in read_rows(tiny_dir, "product_catalog")
    ]
    modified_dir = write_data_dir(
        tmp_path, offers=read_rows(tiny_dir, "offers"), product_catalog=catalog
    )
    results = (
        jobs.classify_search_category(spark, data_dir)
        for data_dir in (tiny_dir, modified_dir)
    )
    assert_same_estimates(*results, ["query_key"], "predicted_category")


def test_held_out_labels_do_not_leak(spark, tmp_path, tiny_dir):
    labels = read_rows(tiny_dir, "relevance_labels")
    flipped_labels = [
        row | {"relevant": not row["relevant"]} if row["label_id"] % 5 == 0 else row
        for row in labels
    ]
    modified_dir = write_data_dir(
        tmp_path, offers=read_rows(tiny_dir, "offers"), relevance_labels=flipped_labels
    )
    results = (
        jobs.offer_relevance_model(spark, data_dir)
        for data_dir in (tiny_dir, modified_dir)
    )
    assert_same_estimates(*results, ["search_query", "product_name"], "relevance")


def triple_prices_from(rows: list[dict], date_col: str, start: dt.date) -> list[dict]:
    return [
        (
            row | {"price": 3 * row["price"]}
            if row["price"] and row[date_col] >= start
            else row
        )
        for row in rows
    ]


def test_future_offers_do_not_leak(spark, tmp_path, tiny_dir):
    offers = triple_prices_from(
        read_rows(tiny_dir, "offers"), "fetched_at", dt.datetime(2024, 3, 18)
    )
    results = (
        jobs.fair_price_model(spark, data_dir)
        for data_dir in (tiny_dir, write_data_dir(tmp_path, offers=offers))
    )
    assert_same_estimates(*results, ["response_id", "pos"], "fair_price")


@pytest.mark.parametrize(
    ("job", "estimate", "changed_from", "compared_until"),
    [
        (jobs.forecast_prices, "forecast_price", dt.date(2024, 3, 25), "2024-03-31"),
        (
            jobs.predict_price_drop,
            "drop_probability",
            dt.date(2024, 3, 19),
            "2024-03-18",
        ),
    ],
)
def test_future_daily_prices_do_not_leak(
    spark, tmp_path, tiny_dir, job, estimate, changed_from, compared_until
):
    modified_dir = write_data_dir(
        tmp_path,
        daily_prices=triple_prices_from(
            read_rows(tiny_dir, "daily_prices"), "price_date", changed_from
        ),
    )
    results = (
        job(spark, data_dir).where(f"price_date <= '{compared_until}'")
        for data_dir in (tiny_dir, modified_dir)
    )
    assert_same_estimates(
        *results, ["product_name", "platform", "price_date"], estimate
    )


@pytest.fixture(scope="module")
def awkward_days(awkward_dir) -> dict[tuple, float]:
    daily_prices = pd.DataFrame(read_rows(awkward_dir, "daily_prices"))
    valid_prices = daily_prices[
        np.isfinite(daily_prices.price) & (daily_prices.price > 0)
    ]
    return (
        valid_prices.groupby(["product_name", "platform", "price_date"])
        .price.min()
        .to_dict()
    )


def test_forecasts_cover_every_series_and_day(spark, awkward_dir, awkward_days):
    forecast_dates = [
        dt.date(2024, 3, 25) + dt.timedelta(offset) for offset in range(7)
    ]
    last_prices = {
        key[:2]: price
        for key, price in sorted(awkward_days.items())
        if key[2] < forecast_dates[0]
    }
    expected = [
        (*series, day, last_price, awkward_days.get((*series, day)))
        for series, last_price in last_prices.items()
        for day in forecast_dates
    ]
    forecasts = collect_sorted(jobs.forecast_prices(spark, awkward_dir))
    assert [row[:-1] for row in forecasts] == expected
    assert all(0 < row[-1] < np.inf for row in forecasts)


def test_price_drop_labels_use_seven_day_horizon(spark, awkward_dir, awkward_days):
    expected = []
    for (*series, day), price in sorted(awkward_days.items()):
        future_prices = list(
            filter(
                None,
                (
                    awkward_days.get((*series, day + dt.timedelta(n)))
                    for n in range(1, 8)
                ),
            )
        )
        if dt.date(2024, 3, 18) <= day <= dt.date(2024, 3, 24):
            expected.append(
                (
                    *series,
                    day,
                    price,
                    min(future_prices) * 100 <= price * 95 if future_prices else None,
                )
            )
    predictions = collect_sorted(jobs.predict_price_drop(spark, awkward_dir))
    assert [row[:-1] for row in predictions] == expected
    assert all(0 <= row[-1] <= 1 for row in predictions)


def test_edge_case_offers_get_valid_predictions(spark, awkward_dir):
    assert (
        local(jobs.offer_relevance_model(spark, awkward_dir))
        .relevance.between(0, 1)
        .all()
    )
    assert (
        local(jobs.fair_price_model(spark, awkward_dir))
        .fair_price.between(1, 1e6)
        .all()
    )
    predictions = local(jobs.classify_search_category(spark, awkward_dir))
    assert set(predictions.predicted_category) <= set(
        predictions.category[predictions.data_split == "train"]
    )


def test_unseen_query_uses_global_median_as_baseline(spark, tmp_path):
    train_offers = [
        offer(1, pos, price=price) for pos, price in enumerate([10.0, 20.0])
    ] * 2
    train_offers += [offer(2, search_query="tv", price=900.0)]
    test_offers = [
        offer(3, 0, search_query="PHONE"),
        offer(4, 0, search_query="new", product_name=None, platform=None),
    ]
    data_dir = write_data_dir(
        tmp_path,
        offers=train_offers
        + [row | {"fetched_at": timestamp_at(days=20)} for row in test_offers],
    )
    assert collect_sorted(
        jobs.fair_price_model(spark, data_dir).dropna(), "response_id", "baseline_price"
    ) == [(3, 15), (4, 20)]


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        offers=[offer(fetched_at=timestamp_at(days=20))],
        product_catalog=[],
        relevance_labels=[
            {"label_id": 5, "search_query": "tv", "product_name": "", "relevant": True}
        ],
        daily_prices=[
            {
                "product_name": "TV",
                "platform": "A",
                "price_date": dt.date(2024, 3, 20),
                "price": 5.0,
            }
        ],
    )
    assert collect_sorted(jobs.classify_search_category(spark, data_dir)) == [
        ("phone", "unlabelled", None, None)
    ]
    assert collect_sorted(jobs.offer_relevance_model(spark, data_dir)) == [
        ("phone", "Phone", 1, 0, 0.5),
        ("tv", "", 0, 0, 0.5),
    ]
    assert collect_sorted(jobs.fair_price_model(spark, data_dir)) == [
        (1, 0, 100, None, None)
    ]
    assert (
        collect_sorted(jobs.forecast_prices(spark, data_dir), "forecast_price")
        == [(5,)] * 7
    )
    assert collect_sorted(
        jobs.predict_price_drop(spark, data_dir), "dropped", "drop_probability"
    ) == [(None, 0.5)]


def test_models_handle_zero_variance_training_data(spark, tmp_path):
    days = [dt.date(2024, 3, day) for day in range(1, 25)]
    data_dir = write_data_dir(
        tmp_path,
        offers=[offer(), offer(2, search_query="", product_name=None, price=None)],
        product_catalog=[{"product_name": "phone", "category": "Phones"}],
        daily_prices=[
            {"product_name": "TV", "platform": "A", "price_date": day, "price": 5.0}
            for day in days
        ],
    )
    assert (
        collect_sorted(
            jobs.classify_search_category(spark, data_dir), "predicted_category"
        )
        == [("Phones",)] * 2
    )
    assert (
        collect_sorted(jobs.forecast_prices(spark, data_dir), "forecast_price")
        == [(5,)] * 7
    )
    assert (
        local(jobs.predict_price_drop(spark, data_dir))
        .drop_probability.between(0, 0.1)
        .all()
    )
