"""Tests for matching search queries, titles, products and seller names."""

import itertools
import random
from collections import Counter

import pytest

from offerlens.operators.products import match_products, resolve_titles
from offerlens.operators.related import related_searches, search_clusters
from offerlens.operators.seller_names import merge_platform_names
from offerlens.operators.suggestions import suggest_searches
from offerlens.operators.titles import similar_titles
from tests.builders import make_df, offer, make_request
from tests.comparison import collect_sorted


def make_offers_from_links(links_by_key: dict[str, set]):
    return make_df(
        "offers",
        [
            offer(search_query=key, link=link)
            for key, links in links_by_key.items()
            for link in links
        ],
    )


@pytest.mark.parametrize("crowded_above", [1, 12, 1000])
def test_related_searches_match_brute_force(crowded_above):
    rng = random.Random(5)
    link_probabilities = [0.95, 0.6, 0.3, 0.3] + [0.04] * 20
    links_by_key = {
        f"key{n}": {
            f"link{link_id}"
            for link_id, probability in enumerate(link_probabilities)
            if rng.random() < probability
        }
        | {f"own{n}-{i}" for i in range(rng.randrange(3))}
        for n in range(150)
    }
    expected = []
    for key, links in links_by_key.items():
        candidates = sorted(
            (
                -len(links & other_links) / len(links | other_links),
                other_key,
                len(links & other_links),
            )
            for other_key, other_links in links_by_key.items()
            if other_key != key and links & other_links
        )
        expected += [
            (key, rank, other_key, shared_count, -score)
            for rank, (score, other_key, shared_count) in enumerate(candidates[:5], 1)
        ]

    offers = make_offers_from_links(
        {key: links | {"#", "", None} for key, links in links_by_key.items()}
    )
    assert collect_sorted(
        related_searches(offers, crowded_above=crowded_above)
    ) == sorted(expected)


def test_handles_link_shared_by_all_queries(spark):
    offers = spark.range(100_000, 160_000).selectExpr(
        "string(id) AS search_query", "'https://shop.example/1' AS link"
    )
    related_counts = related_searches(offers).groupBy("related_key").count()
    assert collect_sorted(related_counts) == [
        (f"10000{n}", 59_999) for n in range(5)
    ] + [("100005", 5)]
    assert collect_sorted(
        search_clusters(offers).groupBy("cluster_key", "cluster_size").count()
    ) == [("100000", 60_000, 60_000)]


def test_clusters_include_transitively_connected_keys():
    chain = random.Random(6).sample([f"key{n:03}" for n in range(300)], 300)
    links_by_key = {
        key: {f"link{i}", f"link{i + 1}", "#"} for i, key in enumerate(chain)
    }
    clusters = search_clusters(
        make_offers_from_links(
            links_by_key | {"lonely": {"own"}, "linkless": {"#", None}}
        )
    )
    expected = [(key, "key000", 300) for key in sorted(chain)] + [
        ("linkless", "linkless", 1),
        ("lonely", "lonely", 1),
    ]
    assert (
        collect_sorted(clusters, "query_key", "cluster_key", "cluster_size") == expected
    )


@pytest.mark.parametrize("threshold", [0.7, 0.85])
def test_similar_titles_approximate_brute_force(threshold):
    rng = random.Random(7)
    prefixes = [
        "".join(rng.choices("abcdefgé🔥न", k=rng.randrange(10, 60))) for _ in range(40)
    ]
    titles = [
        f"{prefix} {rng.randrange(10 ** rng.randrange(1, 5))}"
        for prefix in prefixes
        for _ in range(8)
    ]
    titles += [
        f"one wireless earbud model that hundreds of sellers list, no. {n}"
        for n in range(300)
    ]
    titles += [
        "aaa",
        "aaaa",
        "ab",
        "",
        titles[0].upper(),
        f" {titles[0]}\n",
        "long " * 900 + "end",
        "long long end",
    ]

    normalized_titles = sorted(
        {" ".join(title.split()).lower() for title in titles} - {"", "ab"}
    )
    trigrams = {
        title: {title[start : start + 3] for start in range(len(title) - 2)}
        for title in normalized_titles
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in itertools.combinations(normalized_titles, 2)
    )
    expected = {pair for pair in scored_pairs if pair[2] >= threshold}

    actual = collect_sorted(
        similar_titles(
            make_df("offers", [offer(product_name=title) for title in [*titles, None]]),
            threshold,
        )
    )
    assert len(set(actual)) == len(actual)
    assert set(actual) <= expected
    assert len(actual) >= 0.97 * len(expected)


def generate_single_edits(text: str, alphabet: str) -> set[str]:
    splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    return {
        edited
        for head, tail in splits
        for letter in alphabet
        for edited in (
            head + tail[1:],
            head + letter + tail,
            head + letter + tail[1:],
            head + tail[1::-1] + tail[2:],
        )
    }


def test_suggestions_match_brute_force_single_edits():
    rng, alphabet = random.Random(9), "ab_🔥"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(2, 7))) for _ in range(400)]
    offer_counts = Counter(texts[:40])
    request_counts = Counter(texts[40:])
    expected = []
    for text in request_counts.keys() - offer_counts.keys():
        if candidates := generate_single_edits(text, alphabet) & offer_counts.keys():
            best_match = min(candidates, key=lambda key: (-offer_counts[key], key))
            expected.append(
                (text, request_counts[text], best_match, offer_counts[best_match])
            )

    offers = [offer(search_query=text.upper()) for text in offer_counts.elements()] + [
        offer(search_query=texts[-1], price=0.0)
    ]
    requests = [
        make_request(request_id, text)
        for request_id, text in enumerate([*request_counts.elements(), None, "a"])
    ] * 2
    assert collect_sorted(
        suggest_searches(
            make_df("search_requests", requests), make_df("offers", offers)
        )
    ) == sorted(expected)


def test_long_queries_get_suggestions_without_shuffling_text_per_pattern(shuffles_of):
    text = "phone" * 200
    typos = [text[1:], f"{text}s", f"hp{text[2:]}"]
    requests = [
        make_request(request_id, query)
        for request_id, query in enumerate([*typos, text[2:], text * 2])
    ]
    suggestions = suggest_searches(
        make_df("search_requests", requests),
        make_df("offers", [offer(search_query=text)]),
    )
    pattern_shuffle_columns = [
        columns for columns, _ in shuffles_of(suggestions) if "pattern" in columns
    ]
    assert sorted(map(sorted, pattern_shuffle_columns)) == [
        ["number", "pattern"],
        ["pattern", "rank"],
    ]
    assert collect_sorted(suggestions) == [
        (query, 1, text, 1) for query in sorted(typos)
    ]


def test_pattern_partition_count_scales_with_text_length(shuffles_of, monkeypatch):
    monkeypatch.setattr("offerlens.operators.suggestions._CHARACTERS_PER_TASK", 1)
    suggestions = suggest_searches(
        make_df("search_requests", [make_request(1, "phones")]),
        make_df("offers", [offer()]),
    )
    pattern_partitionings = [
        partitioning
        for columns, partitioning in shuffles_of(suggestions)
        if "pattern" in columns
    ]
    assert [", 11)" in partitioning for partitioning in pattern_partitionings] == [
        True,
        True,
    ]


def test_titles_resolve_to_items():
    phone, dock = "Acme Nova 5", ("dock", "new", "")
    expected_by_title = {
        "Acme Nova 5 Mobile Phone (128GB, Sea Blue)": (
            phone,
            None,
            "new",
            "128gb, sea blue",
        ),
        "ACME NOVA 5 - Sea Blue | 128GB | Mobile Phone with Dock": (
            phone,
            None,
            "new",
            "128gb, sea blue",
        ),
        "🔥 Acme Nova 5\n128GB नया Sea Blue": (phone, None, "new", "128gb, sea blue"),
        "Acme Nova 5 (256GB, Sea Blue)": (phone, None, "new", "256gb, sea blue"),
        "Acme Nova 5 Max (128GB, Sea Bl": (phone, None, "new", "128gb, max"),
        "Acme Nova 5 Pro (Sea Blue)": ("Acme Nova 5 Pro", None, "new", "sea blue"),
        "Refurbished Acme Nova 5 128GB": (phone, None, "refurbished", "128gb"),
        "Acme Nova 55": ("acme nova 55", None, "new", ""),
        "Dock for Acme Nova 5": (phone, *dock),
        "Acme Nova 5 128GB Dock": (phone, *dock),
        "Dock for Zeta Orbit XK200": ("zeta orbit xk200", *dock),
        "Dock for Zeta Orbit XK300": ("zeta orbit xk300", *dock),
        "Dock for kettles": ("kettles", *dock),
        "Acme Nova 5 Phone": (phone, None, "new", ""),
        **{
            f"Phone for {audience}": (f"phone for {audience}", None, "new", "")
            for audience in ("kids", "seniors", "work")
        },
        **{
            f"Acme Nova {model} (Dual SIM, Sea B": (
                f"acme nova {model}",
                None,
                "new",
                "dual sim",
            )
            for model in "123"
        },
        "Refurbished Zeta Orbit XK200 Speaker 20W": (
            "zeta orbit xk200",
            None,
            "refurbished",
            "20w",
        ),
    }
    offers = make_df(
        "offers",
        [offer(product_name=title) for title in [*expected_by_title, "", "🔥", None]],
    )
    catalog = make_df(
        "product_catalog",
        [{"product_name": name} for name in (phone, phone, "Acme Nova 5 Pro", "")],
    )
    resolved = collect_sorted(
        resolve_titles(offers, catalog),
        "product_name",
        "product",
        "accessory",
        "condition",
        "variant",
    )
    assert {title: tuple(item) for title, *item in resolved} == expected_by_title


@pytest.mark.parametrize(
    ("title", "accessory"),
    [
        ("Dock for Acme Nova 5", "dock"),
        (
            "Heavy Duty Shock Proof Cover for Acme Nova 5",
            "heavy duty shock proof cover",
        ),
        ("Renewed 65W Charger for Acme Nova 5", "65w charger"),
        ("Acme Nova 5 Phone for 2 SIM cards", None),
    ],
)
def test_detects_accessory_from_a_single_title(title, accessory):
    catalog = make_df("product_catalog", [{"product_name": "Acme Nova 5"}])
    resolved = resolve_titles(make_df("offers", [offer(product_name=title)]), catalog)
    assert collect_sorted(resolved, "product", "accessory") == [
        ("Acme Nova 5", accessory)
    ]


def test_price_outlier_is_flagged_and_excluded_from_best_price():
    prices = [759.0, 7500.0, 8000.0, 9000.0, None]
    offers = [
        offer(link=str(price), product_name="Acme Watch 2", price=price)
        for price in prices
    ]
    matched = match_products(make_df("offers", offers), make_df("product_catalog", []))
    assert collect_sorted(matched.filter("is_stray"), "price") == [(759,)]
    assert collect_sorted(matched, "item_best_price") == [(7500,)] * 5


def test_listings_of_the_same_item_are_compared_by_latest_price():
    offers = [
        offer(1, link="a", product_name="Acme Nova 5 128GB", price=50.0),
        offer(
            2,
            link="a",
            product_name="Acme Nova 5 128GB",
            price=120.0,
            search_query="another search",
        ),
        offer(3, link="a", product_name="Acme Nova 5 128GB", price=None),
        offer(
            4,
            link="b",
            product_name="ACME NOVA 5 (128GB)",
            price=100.0,
            platform="Mart",
        ),
        offer(5, link="c", product_name="Acme Nova 5 256GB", price=90.0),
    ]
    matched = match_products(make_df("offers", offers), make_df("product_catalog", []))
    assert collect_sorted(
        matched, "link", "price", "item_platforms", "price_ratio"
    ) == [
        ("a", 120, 2, 1.2),
        ("b", 100, 2, 1.0),
        ("c", 90, 1, 1.0),
    ]


def test_seller_aliases_are_merged():
    seller_url = "https://www.volta.example/p/1"
    search_url = "https://search.example/?q=volta"
    cases = {
        ("mart", None): ("Mart", "spelling"),
        ("MART ", None): ("Mart", "spelling"),
        ("Mart - Corner Shop", search_url): ("Mart", "marketplace_shop"),
        ("www.mart.example", None): ("Mart", "host_name"),
        ("Volta Electro", seller_url): ("Volta Electro", "unchanged"),
        ("volta  electro", "#"): ("Volta Electro", "spelling"),
        ("volta.example", seller_url): ("Volta Electro", "host_name"),
        ("Volta Online", seller_url): ("Volta Electro", "same_site"),
        ("Volta Shoes", search_url): ("Volta Shoes", "unchanged"),
        ("Search Store", search_url): ("Search Store", "unchanged"),
        ("Search Bazaar", search_url): ("Search Bazaar", "unchanged"),
        ("🛒", seller_url): ("🛒", "unchanged"),
        ("🔥", seller_url): ("🔥", "unchanged"),
        ("", seller_url): ("Unknown", "unnamed"),
        (None, seller_url): ("Unknown", "unnamed"),
    }
    offers = make_df(
        "offers", [offer(platform=platform, link=link) for platform, link in cases]
    )
    merged = merge_platform_names(
        offers, make_df("platforms", [{"platform": "Mart"}, {"platform": "Absent"}])
    )
    assert merged.count() == len(cases)
    assert {row.platform: (row.seller, row.rule) for row in merged.collect()} == {
        platform: expected for (platform, _), expected in cases.items()
    }
