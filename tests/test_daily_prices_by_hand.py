"""Test daily price reports against hand-calculated results for short time series."""

import datetime as dt
import math

import pytest
from pytest import approx

from offerlens.plans import tracking
from tests.builders import timestamp_at, make_daily_price, write_data_dir
from tests.comparison import collect_sorted


@pytest.fixture
def report(spark, tmp_path):
    """Run a job with every daily price row duplicated and return the sorted rows without `product_name`."""

    def run_job(job, prices, **tables):
        return collect_sorted(
            job(
                spark, write_data_dir(tmp_path, daily_prices=prices * 2, **tables)
            ).drop("product_name")
        )

    return run_job


def day(offset: int) -> dt.date:
    return timestamp_at(days=offset).date()


def series(prices_by_day: dict, **common_fields) -> list[dict]:
    return [
        make_daily_price(offset, price, **common_fields)
        for offset, price in prices_by_day.items()
    ]


def test_merge_upserts_last_entry_of_latest_series(report):
    def make_price_series(series_id, *entries):
        entry_rows = [
            {"price_date": day(offset), "price": price, "platform": "Wrong"}
            for offset, price in entries
        ]
        return {
            "series_id": series_id,
            "product_name": "Phone",
            "platform": "Shop",
            "entries": [None, *entry_rows],
        }

    updates = [
        make_price_series(1, (0, 1), (1, 10), (4, 7)),
        make_price_series(2, (0, 8), (0, 9), (1, -1), (2, 5)),
    ]
    assert report(
        tracking.merge_price_series,
        series({0: 10, 1: 10, 2: None, 3: 10}),
        price_series=updates,
    ) == [
        ("Shop", day(0), 9, 10, 2, "updated"),
        ("Shop", day(1), 10, 10, 1, "confirmed"),
        ("Shop", day(2), 5, None, 2, "updated"),
        ("Shop", day(3), 10, 10, None, "kept"),
        ("Shop", day(4), 7, None, 1, "inserted"),
    ]


def test_forward_fills_gaps_only_between_first_and_last_valid_price(report):
    assert report(
        tracking.fill_price_gaps,
        [*series({0: 0, 1: 10, 2: math.nan, 4: 7, 5: None}), make_daily_price(1, 12)],
    ) == [
        ("Shop", day(1), 10, day(1), 0, False),
        ("Shop", day(2), 10, day(1), 1, True),
        ("Shop", day(3), 10, day(1), 2, True),
        ("Shop", day(4), 7, day(4), 0, False),
    ]


def test_rolling_windows_span_exactly_7_and_30_days(report):
    assert report(
        tracking.rolling_price_stats, series({0: 10, 6: 20, 7: 30, 29: 10, 30: 8})
    ) == [
        ("Shop", day(0), 10, 10, 10, 10, 10, 1, False),
        ("Shop", day(6), 20, 15, 15, 10, 20, 2, False),
        ("Shop", day(7), 30, 25, 20, 10, 30, 3, False),
        ("Shop", day(29), 10, 10, 17.5, 10, 30, 4, False),
        ("Shop", day(30), 8, 9, 17, 8, 30, 4, True),
    ]


def test_buy_timing_uses_90_day_lookback(report):
    prices = series({-60: 1, -59: 100, 0: 199, 1: 140, 30: 140, 31: 1})
    assert report(tracking.buy_timing, prices) == [
        ("Shop", day(30), 140, 100, 199, 4, 1, 60, "Good Deal")
    ]


def test_backtest_requires_later_price_within_14_days(report):
    assert report(
        tracking.backtest_buy_timing, series({-15: 100, 0: 100, 14: 200, 28: 50})
    ) == [
        ("Shop", "Buy Now!", 1, 0, 2),
        ("Shop", "Overpriced", 1, 1, 0.25),
    ]


def test_sale_starts_at_10_percent_discount_and_ends_at_gap(report):
    assert report(
        tracking.sale_events,
        series({0: 91, 1: 90, 2: 80, 3: 80, 5: 70, 6: None}, base_price=100),
    ) == [
        ("Shop", day(1), day(3), 3, 80, day(2), 0.8),
        ("Shop", day(5), day(5), 1, 70, day(5), 0.7),
    ]


def test_stockouts_ignore_days_with_unknown_stock_status(report):
    stock_by_day = [
        (0, False),
        (1, None),
        (3, False),
        (5, False),
        (5, True),
        (6, False),
    ]
    assert report(
        tracking.stockout_spells,
        [
            make_daily_price(offset, None, in_stock=in_stock)
            for offset, in_stock in stock_by_day
        ],
    ) == [
        ("Shop", day(0), day(3), 2, day(5), 5),
        ("Shop", day(6), day(6), 1, None, None),
    ]


def test_selects_cheapest_in_stock_platform(report):
    prices = [
        *series({0: 10, 1: 10, 5: 9}, platform="B", in_stock=True),
        *series({0: 10}, platform="A", in_stock=True),
        *series({0: 15}, platform="C", in_stock=True),
        *series({1: 1}, platform="C"),
    ]
    assert report(tracking.cheapest_platform_daily, prices) == [
        (day(0), "A", 10, 10, 5, 3, None),
        (day(1), "B", 10, None, 0, 1, True),
        (day(5), "B", 9, None, 0, 1, False),
    ]


def test_price_index_chains_only_series_priced_on_both_days(report):
    prices = [
        *series({0: 10, 1: 40, 3: 1}),
        *series({0: 500, 1: 500}, platform="B"),
        make_daily_price(1, 7, platform="C"),
    ]
    assert report(tracking.category_price_index, prices) == [
        (None, day(0), 2, 0, 1, approx(100)),
        (None, day(1), 3, 2, approx(2), approx(200)),
        (None, day(3), 1, 0, 1, approx(200)),
    ]


def test_volatility_includes_price_changes_across_gaps(report):
    assert report(
        tracking.price_volatility,
        [*series({0: 10, 1: 20, 9: 10, 10: 10}), make_daily_price(0, 5, platform="B")],
    ) == [
        ("B", 1, 0, 0, None, 1, day(0)),
        ("Shop", 4, 1, 1, approx(math.log(2)), 0.5, day(9)),
    ]


def test_detects_follower_price_cuts_within_3_days(report):
    prices = [
        *series({0: 10, 1: 9}, platform="A"),
        *series({0: 10, 1: 9, 3: 9, 4: 8}, platform="B"),
        *series({1: 10, 4: 9, 5: 8}, platform="C"),
    ]
    assert report(tracking.price_cut_followers, prices) == [
        ("A", "B", 1, 1, 1, 3),
        ("A", "C", 1, 0, 0, None),
        ("B", "A", 1, 1, 0, None),
        ("B", "C", 2, 0, 1, 1),
    ]


def test_clamping_rounds_half_to_even(report):
    prices = [
        *series({0: 500, 1: 1000.5, 2: 1001.5, 3: 2000, 4: math.inf}, base_price=1000),
        make_daily_price(5, 9, base_price=0),
    ]
    clamped = [row[-2:] for row in report(tracking.clamp_prices, prices)[::2]]
    assert clamped == [
        (750, "low"),
        (1000, "none"),
        (1002, "none"),
        (1150, "high"),
        (None, None),
        (None, None),
    ]
