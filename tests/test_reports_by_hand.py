"""Test the offer, request and response reports against small hand-computed cases."""

import math

import pytest
from pytest import approx

from offerlens.plans import deals, demand, history, live, markets, sellers
from tests.builders import (
    timestamp_at,
    make_daily_price,
    item,
    offer,
    make_request,
    response,
    write_data_dir,
)
from tests.comparison import collect_sorted


@pytest.fixture
def report(spark, tmp_path):
    """Run a job on the given tables and return the selected columns (all by default) as sorted rows."""
    return lambda job, *columns, **tables: collect_sorted(
        job(spark, write_data_dir(tmp_path, **tables)), *columns
    )


def fetch(response_id: int, *items: dict, **common_fields) -> list[dict]:
    return [
        offer(response_id, pos, **common_fields, **fields)
        for pos, fields in enumerate(items)
    ]


def priced(*prices) -> list[dict]:
    return [{"price": price} for price in prices]


def make_platform_prices(**prices) -> list[dict]:
    return [
        {"platform": None if name == "nobody" else name, "price": price}
        for name, price in prices.items()
    ]


COMPETING_OFFERS = [
    *fetch(
        1,
        *make_platform_prices(A=100, B=200, C=100, nobody=1),
        *make_platform_prices(A=500),
        search_query="tv",
    ),
    *fetch(2, *make_platform_prices(A=40, B=10, C=0), search_query="hub") * 2,
    *fetch(3, *make_platform_prices(D=5), search_query="alone"),
]


def test_replayed_scores_use_trailing_fifty_offer_window(report):
    offers = [
        *fetch(1, *priced(100, 199)) * 2,
        *fetch(2, *priced(150, *[None] * 47)),
        *fetch(3, *priced(160)),
    ]
    offers += fetch(4, *priced(0)) + fetch(5, *priced(7), search_query="Phone")
    columns = [
        "response_id",
        "window_offers",
        "global_min",
        "global_max",
        "deal_score",
        "recommendation",
    ]
    assert report(deals.replay_deal_scores, *columns, offers=offers) == [
        (1, 2, 100, 199, 100, "Buy Now!"),
        (2, 3, 100, 199, 50, "Average Price"),
        (3, 3, 150, 199, 80, "Buy Now!"),
        (5, 1, 7, 7, 100, "Buy Now!"),
    ]


def test_reverting_to_earlier_price_starts_new_period(report):
    history_by_id = {1: [10], 2: [12, 10], 3: [8], 4: [None], 5: [10]}
    offers = [
        row
        for fetch_id, prices in history_by_id.items()
        for row in fetch(fetch_id, *priced(*prices), link="a")
    ]
    assert report(
        markets.listing_price_periods, offers=[*offers * 2, offer(6, link="#")]
    ) == [
        ("a", timestamp_at(1), timestamp_at(3), timestamp_at(2), 10, None, 2),
        ("a", timestamp_at(3), timestamp_at(5), timestamp_at(3), 8, 10, 1),
        ("a", timestamp_at(5), None, timestamp_at(5), 10, 8, 1),
    ]


def test_churn_compares_consecutive_fetches(report):
    def make_listings(**price_by_link):
        return [{"link": link, "price": price} for link, price in price_by_link.items()]

    offers = [
        *fetch(1, *make_listings(a=10, b=10, c=10, d=None)),
        *fetch(
            2,
            *make_listings(a=9, b=11, d=5, e=1),
            *make_listings(a=20),
            fetched_at=timestamp_at(1),
        ),
        *fetch(3, {"link": "#"}),
    ]
    assert report(markets.listing_churn, offers=offers) == [
        ("phone", timestamp_at(1), 2, 1, 1, 1, 3, 1, 1),
        ("phone", timestamp_at(3), 3, 2, 0, 4, 0, 0, 0),
    ]


def test_daily_price_as_of_join_looks_back_seven_days_and_ignores_future_prices(report):
    offers = [
        offer(i, fetched_at=timestamp_at(days=day), price=150.0)
        for i, day in enumerate([-1, 0, 7, 8])
    ]
    daily_prices = [
        make_daily_price(0, 100, product_name=" PHONE"),
        make_daily_price(0, 120),
        make_daily_price(8, math.nan),
    ]
    columns = ["response_id", "tracked_price", "price_ratio"]
    tables = {
        "offers": [*offers, offer(9, platform="Untracked")],
        "daily_prices": daily_prices,
    }
    assert report(markets.offers_against_daily_prices, *columns, **tables) == [
        (0, None, None),
        (1, 100, 1.5),
        (2, 100, 1.5),
        (3, None, None),
    ]


def test_pareto_frontier_keeps_ties_and_drops_dominated_offers(report):
    rows = [
        (10, 3, None),
        (10, 3, "B"),
        (10, 2, "A"),
        (20, 3, "A"),
        (30, 5, None),
        (1, 0, "A"),
        (1, 5.5, "A"),
    ]
    offers = fetch(
        1,
        *(
            {"price": price, "rating": rating, "platform": name}
            for price, rating, name in rows
        ),
    )
    assert report(markets.value_frontier, offers=offers * 2) == [
        ("phone", 10, 3, 2, "B", None),
        ("phone", 30, 5, 1, None, None),
    ]


def test_outliers_are_strictly_below_half_or_above_twice_the_median(report):
    offers = fetch(1, *priced(10, 49, 50, 90, 110, 200, 201, 201, None))
    columns = ["price", "median_price", "search_offers", "side", "sets_range"]
    assert report(markets.price_outliers, *columns, offers=offers + offers[:1] * 9) == [
        (10, 100, 8, "low", True),
        (49, 100, 8, "low", False),
        *[(201, 100, 8, "high", True)] * 2,
    ]


def test_outdated_best_deals_flags_removed_offers_and_price_increases(report):
    offers = [
        *fetch(1, *make_platform_prices(A=10, B=10, nobody=7)),
        *fetch(2, *make_platform_prices(A=10)),
        *fetch(3, *make_platform_prices(A=11, B=10), fetched_at=timestamp_at(days=2.5)),
        *fetch(4, *make_platform_prices(C=None), fetched_at=timestamp_at(days=9)),
    ]
    assert report(markets.outdated_best_deals, offers=offers) == [
        ("phone", None, 7, timestamp_at(1), None, "gone", 3),
        ("phone", "A", 10, timestamp_at(2), 11, "dearer", 3),
    ]


def test_top_savings_uses_only_latest_fetch(report):
    offers = [
        *fetch(1, *priced(1, 999)),
        *fetch(2, *make_platform_prices(B=10, A=10, C=12.5)),
    ]
    offers += fetch(3, *priced(5, 8), search_query="a")
    columns = ["savings_rank", "search_query", "platform", "savings"]
    assert report(markets.top_savings, *columns, offers=offers) == [
        (1, "a", "Shop", 3),
        (2, "phone", "B", 3),
    ]


def test_daily_open_and_close_prices_follow_arrival_order(report):
    offers = [
        *fetch(1, *priced(30, 99)),
        *fetch(2, *priced(10)),
        *fetch(3, *priced(20), fetched_at=timestamp_at(2)),
    ]
    assert report(
        markets.daily_search_prices,
        offers=[*offers, offer(4, fetched_at=timestamp_at(days=5))],
    ) == [
        ("phone", timestamp_at().date(), 3, 30, 20, 10, 30, None, None),
        (
            "phone",
            timestamp_at(days=5).date(),
            1,
            100,
            100,
            100,
            100,
            timestamp_at().date(),
            20,
        ),
    ]


def test_search_price_summary_includes_duplicates(report):
    offers = [
        *fetch(1, *make_platform_prices(nobody=10, B=10, A=20)),
        *fetch(2, *make_platform_prices(A=40)) * 3,
        offer(3, price=-1.0),
    ]
    assert report(markets.search_price_summary, offers=offers) == [
        (
            "phone",
            6,
            2,
            10,
            40,
            approx(160 / 6),
            30,
            "B",
            timestamp_at(1),
            timestamp_at(2),
        )
    ]


def test_catalog_price_band_includes_lower_bound(report):
    catalog = [
        {"product_name": name, "base_price": price}
        for name, price in [("Phone", 1000), ("PHONE", 0)]
    ]
    tables = {
        "offers": fetch(1, *priced(749, 750, 1100, 1151)) * 2,
        "product_catalog": catalog,
    }
    assert report(markets.offers_against_catalog, **tables) == [
        ("phone", "Shop", 1000, 4, 1, 1, 750, 0.75)
    ]


def test_leaderboard_counts_tie_as_win_for_each_tied_platform(report):
    assert report(sellers.platform_leaderboard, offers=COMPETING_OFFERS) == [
        ("A", 2, 1, 0, 0.5, 2.5, 1),
        ("B", 2, 1, 1, 0.5, 1.5, 1),
        ("C", 1, 1, 0, 1.0, 1.0, 1),
    ]


def test_head_to_head_compares_each_platform_pair(report):
    assert report(sellers.platform_head_to_head, offers=COMPETING_OFFERS) == [
        ("A", "B", 2, 1, 1, 0, approx(math.sqrt(2))),
        ("A", "C", 1, 0, 0, 1, approx(1)),
        ("B", "C", 1, 0, 1, 0, approx(2)),
    ]


def test_price_levels_reflect_constant_ratio_between_platforms(report):
    offers = [
        *fetch(1, *make_platform_prices(A=10, B=30), *make_platform_prices(B=50)),
        *fetch(2, *make_platform_prices(A=1000, B=4000), search_query="tv"),
    ]
    levels = report(
        sellers.platform_price_levels, offers=[*offers, offer(3, search_query="alone")]
    )
    assert levels == [("A", 2, approx(0.5)), ("B", 2, approx(2))]


def test_recommendation_mix_aggregates_each_grouping_set(report):
    assert report(
        sellers.recommendation_mix,
        offers=fetch(1, *make_platform_prices(A=100, nobody=199)) * 2,
    ) == [
        ("both", None, "Overpriced", 1, 1, 0),
        ("both", "A", "Buy Now!", 1, 100, 99),
        ("platform", None, None, 1, 1, 0),
        ("platform", "A", None, 1, 100, 99),
        ("recommendation", None, "Buy Now!", 1, 100, 99),
        ("recommendation", None, "Overpriced", 1, 1, 0),
        ("total", None, None, 2, 50.5, 99),
    ]


def test_fetch_is_redundant_within_sixty_minutes_after_usable_response(report):
    fetches = [
        (timestamp_at(0), None),
        (timestamp_at(1), []),
        (timestamp_at(61), None),
        (timestamp_at(61, seconds=1e-6), []),
        (timestamp_at(61, seconds=1e-6), []),
    ]
    responses = [
        response(i, items, fetched_at=fetched_at)
        for i, (fetched_at, items) in enumerate(fetches)
    ]
    assert report(demand.redundant_fetches, search_responses=responses * 2) == [
        ("phone", 5, 3, 2, 0.4)
    ]


def test_trending_searches_splits_weeks_at_midnight(report):
    days_by_query = {
        "TV": [30.4, 30.5, 37.4, 37.5, 40, 44.4, 44.5],
        "hub": [40],
        "old": [31, 40],
    }
    searches = [(q, day) for q, days in days_by_query.items() for day in days]
    requests = [
        make_request(i, q, requested_at=timestamp_at(days=day))
        for i, (q, day) in enumerate(searches)
    ]
    trends = report(demand.trending_searches, search_requests=requests * 2)
    assert trends == [(1, "hub", 1, 0, 1, None), (2, "tv", 3, 2, 1, 1.5)]


def test_ingest_funnel_accounts_for_every_item(report):
    items = [None, item("₹0"), item("free"), item("-₹5"), *[item()] * 13]
    responses = [
        response(1, items),
        response(1, items),
        response(2, []),
        response(3, body="<html>"),
    ]
    assert report(history.ingest_funnel, search_responses=responses) == [
        (timestamp_at().date(), 4, 3, 1, 1, 17, 2, 3, 12, 1)
    ]


def test_quality_report_counts_each_type_of_invalid_value(report):
    valid = {
        "offer_date": timestamp_at().date(),
        "rating": 5.0,
        "link": "https://search.example/?q=x",
    }
    invalid = [
        {"price": None, "rating": 0.0},
        {"price": -math.inf, "rating": math.nan},
        {"price": 0.0, "product_name": ""},
    ]
    offers = fetch(1, valid, *invalid)
    assert report(history.offer_quality_report, offers=offers + offers[:1]) == [
        ("Shop", 5, 1, 1, 1, 1, 1, 2, 1, 3, 2, 3, 0.4)
    ]


def test_key_collision_can_evict_query_variant_from_history(report):
    offers = [
        offer(1, search_query="PHONE", price=5.0),
        *fetch(2, *priced(*[None] * 50)),
        offer(3, search_query="tv"),
    ]
    assert report(history.query_key_collisions, offers=offers) == [
        ("PHONE", "phone", 2, 1, 0, False, 5),
        ("phone", "phone", 2, 50, 50, True, None),
    ]


def test_response_at_exactly_fifteen_seconds_does_not_time_out(report):
    response_specs = [
        (1, 15, []),
        (2, 15.000001, []),
        (3, 0, None),
        (3, 1, []),
        (4, -1, []),
    ]
    responses = [
        response(
            i,
            items,
            request_id=request_id,
            fetched_at=timestamp_at(request_id, latency_seconds),
        )
        for i, (request_id, latency_seconds, items) in enumerate(response_specs)
    ]
    requests = [
        *(make_request(i, "tv") for i in range(1, 5)),
        make_request(5, " x "),
        make_request(6, "tv", "cached"),
    ]
    assert report(
        live.stream_request_outcomes,
        search_requests=requests,
        search_responses=responses,
    ) == [
        (1, "answered", 0, 15_000_000),
        (2, "timed_out", None, None),
        (3, "failed", 2, 0),
        (4, "timed_out", None, None),
    ]


def test_request_is_counted_in_four_sliding_windows(report):
    requests = [
        make_request(14, "tv"),
        make_request(15, " TV", "cached"),
        make_request(16, "x"),
    ]
    counts = report(
        live.stream_search_demand,
        "window_start",
        "requests",
        "search_route_requests",
        search_requests=requests,
    )
    assert counts == [
        (timestamp_at(-45), 1, 1),
        (timestamp_at(-30), 2, 1),
        (timestamp_at(-15), 2, 1),
        (timestamp_at(0), 2, 1),
        (timestamp_at(15), 1, 0),
    ]


def test_fetch_health_assigns_each_response_to_one_category(report):
    responses = [
        response(1, body=None),
        response(2, body="[]"),
        response(3),
        response(59, []),
        response(60, []),
    ]
    assert report(live.stream_fetch_health, search_responses=responses * 2) == [
        (timestamp_at(0), 4, 1, 1, 1, 1, 0.75),
        (timestamp_at(60), 1, 0, 0, 0, 1, 0),
    ]
