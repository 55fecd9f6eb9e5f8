"""Test iterative and approximate statistics against NumPy and pandas reference implementations."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from offerlens.operators import sellers
from offerlens.operators.tiers import price_tiers
from offerlens.operators.trimming import robust_price_range
from offerlens.plans.sellers_sql import PLATFORM_PRICE_LEVELS
from offerlens.sources.tables import read_table
from tests.builders import timestamp_at, make_df, offer
from tests.comparison import assert_same_table, collect_sorted, run_sql

_rng = random.Random(3)
PRICE_LISTS = {
    "alone": [5.0],
    "flat": [7.0] * 9,
    "two values": [1.0] * 8 + [3.0],
    "halfway": [1.0, 2.0, 3.0, 4.0, 5.0, 6.0],
    "long tail": [1.5**power for power in range(90)],
    "mixed": [float(round(_rng.lognormvariate(6, 1))) + 1 for _ in range(400)],
}

# With a limit of 3 distinct prices per row, most of the groups above use the distributed code path.
both_paths = pytest.mark.parametrize("max_steps", [3, 1000])


@pytest.fixture(scope="module")
def offers():
    rows = [
        offer(response_id, pos, search_query=query, price=price)
        for response_id, (query, prices) in enumerate(PRICE_LISTS.items())
        for pos, price in enumerate([*prices, None, math.nan, 0.0])
    ]
    return make_df("offers", rows + rows[::5])


def trimmed(prices: list[float], max_passes: int) -> tuple:
    retained, passes = np.array(prices), 0
    while passes < max_passes:
        q1, q3 = np.quantile(retained, [0.25, 0.75])
        inliers = retained[
            (retained >= q1 - 1.5 * (q3 - q1)) & (retained <= q3 + 1.5 * (q3 - q1))
        ]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    return len(prices), len(retained), passes, retained.min(), retained.max()


@both_paths
@pytest.mark.parametrize("max_passes", [2, 10])
def test_trimming_matches_numpy(offers, max_steps, max_passes):
    expected = sorted(
        (query, *trimmed(prices, max_passes)) for query, prices in PRICE_LISTS.items()
    )
    assert collect_sorted(robust_price_range(offers, max_passes, max_steps)) == expected


def compute_expected_tiers(prices: list[float], iterations: int) -> list[tuple]:
    values = np.sort(prices)
    centroids = values[[len(values) // 6, len(values) // 2, 5 * len(values) // 6]]
    for _ in range(iterations):
        labels = np.abs(values[:, None] - centroids).argmin(axis=1)
        clusters = {tier: values[labels == tier] for tier in np.unique(labels)}
        for tier, cluster in clusters.items():
            centroids[tier] = cluster.mean()
    return [
        (tier + 1, len(c), c.min(), c.max(), pytest.approx(c.mean()))
        for tier, c in clusters.items()
    ]


@both_paths
@pytest.mark.parametrize("iterations", [1, 20])
def test_tiers_match_numpy(offers, max_steps, iterations):
    products = [
        {"product_name": query.upper(), "category": query} for query in PRICE_LISTS
    ]
    catalog_df = make_df(
        "product_catalog",
        [
            *products,
            {"product_name": "flat"},
            {"product_name": "mixed", "category": "z"},
        ],
    )
    expected = [
        (query, *tier)
        for query, prices in sorted(PRICE_LISTS.items())
        for tier in compute_expected_tiers(prices, iterations)
    ]
    assert (
        collect_sorted(price_tiers(offers, catalog_df, iterations, max_steps))
        == expected
    )


def test_price_levels_match_sql_with_broadcast_disabled(spark, awkward_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    levels_df = sellers.price_levels(
        read_table(spark, awkward_dir, "offers"), max_broadcast_bytes=0
    )
    assert_same_table(levels_df, run_sql(PLATFORM_PRICE_LEVELS, awkward_dir))


@pytest.fixture(scope="module")
def many_offers():
    """Generate enough offers to force the sketches into estimation mode."""
    rng = random.Random(4)
    rows = [
        offer(
            platform=rng.choice(["A", "A", "", None]),
            price=rng.choice([rng.lognormvariate(8, 1)] * 9 + [math.nan, None, -1.0]),
            link=rng.choice([f"https://shop.example/{n}"] * 9 + ["#", "", None]),
            search_query=f"search {rng.randrange(5000)}",
            fetched_at=timestamp_at(days=rng.randrange(14)),
        )
        for n in range(60_000)
    ]
    return [*rows, offer(platform="Linkless", search_query="")]


def test_approximate_quantiles_are_within_rank_tolerance(many_offers):
    estimates = sellers.price_quantiles(
        make_df("offers", many_offers).repartition(5)
    ).collect()
    assert len(estimates) == 5
    for row in estimates:
        raw_prices = [
            o["price"]
            for o in many_offers
            if row.scope == "all" or o["platform"] == row.platform
        ]
        prices = np.array([price for price in raw_prices if price and price > 0])
        assert (row.offer_count, row.min_price, row.max_price) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        for quantile, estimate in zip(
            [0.1, 0.5, 0.9, 0.99], [row.p10, row.p50, row.p90, row.p99], strict=True
        ):
            assert estimate in prices
            assert (prices < estimate).mean() <= quantile + 0.002
            assert (prices <= estimate).mean() >= quantile - 0.002


def test_approximate_distinct_counts_are_within_tolerance(many_offers):
    pdf = pd.DataFrame(many_offers).fillna({"platform": "null"})
    pdf["week"] = pdf.fetched_at.dt.to_period("W").dt.start_time.dt.date
    estimates = (
        sellers.distinct_listings(make_df("offers", many_offers))
        .fillna({"platform": "null"})
        .collect()
    )
    assert (
        len(estimates)
        == pdf.groupby(["platform", "week"]).ngroups
        + pdf.platform.nunique()
        + pdf.week.nunique()
        + 1
    )
    for row in estimates:
        platform_mask = (pdf.platform == row.platform) | (
            row.grouped_by in ("week", "total")
        )
        group = pdf[
            platform_mask
            & ((pdf.week == row.week_start) | (row.grouped_by in ("platform", "total")))
        ]
        assert row.offer_count == len(group)
        assert row.listings == pytest.approx(
            group.link[~group.link.isin(["", "#"])].nunique(), rel=0.03
        )
        assert row.searches == pytest.approx(group.search_query.nunique(), rel=0.03)
