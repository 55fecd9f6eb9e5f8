"""Generators for a small dataset in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed JSON and CSV. Values are sampled from short
lists, so ties, duplicates and key collisions are common. Timestamps straddle the hour skipped by the
daylight saving transition in the test session's time zone.
"""

import datetime as dt
import json
import math
import random

SEARCHES = [
    "Velmora Zentro 15",
    "velmora zentro 15",
    " Velmora Zentro\t15 ",
    "velmora_zentro 15",
    "tv",
    "TV",
]
SEARCHES += [
    "ÉCRAN 27",
    "écran 27",
    "a/b",
    "all",
    "x",
    "",
    "🔥",
    "कीमत",
    "cable",
    "hub",
]
PLATFORMS = ["A", "a", "B", "C", "दुकान", "🛒", "￮", "", None]
PRICES = [10.0, 11.0, 1000.0, 1000.0, 1000.5, 1200.0, 1401.0, 1721.0, 2999.0, 90000.0]
BAD_PRICES = [None, 0.0, -5.0, math.nan, math.inf, -math.inf]
TITLES = [
    'TV 55", black',
    "two\nlines",
    "cr\r\nlf\r",
    " padded ",
    "back\\slash\\",
    '"',
    "#hash",
    "🔥" * 70,
    "",
    None,
]
LINKS = [f"https://shop.example/{number}" for number in range(12)] + [
    "https://search.example/?q=tv",
    "#",
    "",
    None,
]
LABELS = [
    "₹1,000.00",
    "₹1,000",
    "₹ 1,14,900.50",
    "₹ 1200",
    "-₹50",
    "+7",
    1401,
    1721.5,
    "₹0.99",
    "₹499/mo",
]
LABELS += ["₹100.00 - ₹200.00", "₹४९९", "NaN", "1e3", "12d", "", None, True]
NUMBERS = [4.5, "4.5", 12, "12", 12.9, -3, "1.2K", "NaN", "inf", "", None]
UNUSABLE_BODIES = [
    None,
    "",
    "[]",
    "{}",
    "null",
    "<html>502</html>",
    '{"error": "quota"}',
    '{"error": null}',
]
UNUSABLE_BODIES += [
    '{"shopping_results": null}',
    '{"shopping_results": "[]", "error": "odd"}',
    '{"shopping_results": [{',
]
UNUSABLE_BODIES += [
    '{"shopping_results": []} trailing',
    "{'shopping_results': []}",
    '[{"shopping_results": []}]',
]
CSV_HEADER = "product_name,search_query,platform,price,rating,reviews,thumbnail,link,date,timestamp"

DST_TRANSITION = dt.datetime(2024, 3, 10, 1, 30)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    requests = _make_requests(rng)
    return {
        "offers": _with_duplicates(rng, _make_offers(rng)),
        "search_requests": _with_duplicates(rng, requests),
        "search_responses": _with_duplicates(rng, _make_responses(rng, requests)),
        "history_files": _make_history_files(rng),
        "offer_csv_lines": _make_csv_lines(rng),
        "stored_documents": _make_documents(rng),
        "product_catalog": [
            {
                "product_name": name,
                "base_price": rng.choice([1000, 1500, 0, None]),
                "category": rng.choice(["TV", "Hub", None]),
            }
            for name in rng.choices(SEARCHES, k=20)
        ],
        "platforms": [{"platform": "A"}, {"platform": "B"}],
        "daily_prices": _with_duplicates(
            rng, [_make_daily_price(rng) for _ in range(1500)]
        ),
        "price_series": [_make_series(rng, series_id) for series_id in range(25)],
        "relevance_labels": [
            {
                "label_id": label_id,
                "search_query": rng.choice(SEARCHES),
                "product_name": rng.choice(TITLES[:-1]),
            }
            | {"relevant": rng.choice([True, False, None])}
            for label_id in range(60)
        ],
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rng.choice(rows)] * 60
    return rng.sample(rows, len(rows))


def _random_price(rng: random.Random) -> float | None:
    return rng.choice(BAD_PRICES if rng.random() < 0.15 else PRICES)


def _random_timestamp(rng: random.Random) -> dt.datetime:
    return DST_TRANSITION + dt.timedelta(
        days=rng.choice([0, 0, 0, 1, 9, 25, 32]), minutes=5 * rng.randrange(24)
    )


def _make_offers(rng: random.Random) -> list[dict]:
    rows = []
    for response_id in range(90):
        query = rng.choice(SEARCHES[:4] if rng.random() < 0.4 else SEARCHES[:-2])
        fetched_at = _random_timestamp(rng)
        for pos in rng.sample(
            range(80), 70 if response_id == 3 else rng.randrange(1, 12)
        ):
            rows.append(
                {
                    "response_id": response_id,
                    "pos": pos,
                    "product_name": rng.choice(TITLES),
                    "search_query": (
                        rng.choice(SEARCHES[:4]) if rng.random() < 0.03 else query
                    ),
                    "platform": rng.choice(PLATFORMS),
                    "price": _random_price(rng),
                    "rating": rng.choice(
                        [0.0, 3.5, 4.0, 4.5, 5.0, 5.5, -1.0, math.nan, None]
                    ),
                    "reviews": rng.choice([0, 7, 2**40, None]),
                    "thumbnail": rng.choice(["https://img.example/1", "", None]),
                    "link": rng.choice(LINKS),
                    "offer_date": rng.choice(
                        [
                            fetched_at.date(),
                            fetched_at.date(),
                            dt.date(2024, 1, 1),
                            None,
                        ]
                    ),
                    "fetched_at": (
                        _random_timestamp(rng) if rng.random() < 0.03 else fetched_at
                    ),
                }
            )
    return rows


def _make_requests(rng: random.Random) -> list[dict]:
    queries = [*SEARCHES, None, " \t", "unknown thing", "tv ", "T V"]
    return [
        {
            "request_id": request_id,
            "route": rng.choice(["search", "cached"]),
            "q": rng.choice(queries),
        }
        | {
            "requested_at": _random_timestamp(rng)
            + dt.timedelta(seconds=rng.choice([0, 0, 0.000001, 299.5]))
        }
        for request_id in range(300)
    ]


def _make_item(rng: random.Random) -> object:
    if rng.random() < 0.08:
        return rng.choice([None, 5, "text", [], {}])
    fields = {
        "title": rng.choice([*TITLES, "A/B 5* ~x+%2F"]),
        "source": rng.choice(PLATFORMS),
        "price": rng.choice(LABELS),
        "rating": rng.choice(NUMBERS),
        "reviews": rng.choice(NUMBERS),
        "thumbnail": rng.choice(["https://img.example/1", None]),
        "product_link": rng.choice(LINKS[-5:]),
        "link": rng.choice(LINKS[-5:]),
        "extra": {"price": "₹1"},
    }
    return _drop_random_fields(rng, fields)


def _drop_random_fields(rng: random.Random, fields: dict) -> dict:
    return {name: value for name, value in fields.items() if rng.random() < 0.9}


def _make_responses(rng: random.Random, requests: list[dict]) -> list[dict]:
    rows = []
    for response_id in range(85, 220):
        request = rng.choice(requests[:120])
        valid_body = json.dumps(
            {
                "shopping_results": [
                    _make_item(rng) for _ in range(rng.choice([0, 1, 8, 15, 20]))
                ]
            }
        )
        rows.append(
            {
                "response_id": response_id,
                "request_id": None if rng.random() < 0.1 else request["request_id"],
                "search_query": rng.choice(SEARCHES[:-1]),
                "fetched_at": request["requested_at"]
                + dt.timedelta(seconds=rng.choice([-1, 0, 0, 1.5, 15, 15.000001])),
                "body": (
                    UNUSABLE_BODIES[response_id // 4 % len(UNUSABLE_BODIES)]
                    if response_id % 4 == 0
                    else valid_body
                ),
            }
        )
    return rows


def _make_history_files(rng: random.Random) -> list[dict]:
    def make_stored_offer() -> object:
        fields = {
            "product_name": rng.choice(TITLES),
            "search_query": rng.choice(SEARCHES),
            "platform": rng.choice(PLATFORMS),
            "price": rng.choice([*NUMBERS, 1e21]),
            "rating": rng.choice(NUMBERS),
            "reviews": rng.choice(NUMBERS),
            "link": rng.choice(LINKS),
            "date": rng.choice(
                ["2023-12-24", "2023-02-30", "2023-1-5", "24/12/2023", None]
            ),
            "timestamp": "2023-12-24T13:19:04.622959",
            "extra": [1],
        }
        return (
            rng.choice([None, 5, []])
            if rng.random() < 0.1
            else _drop_random_fields(rng, fields)
        )

    names = [
        "tv.json",
        "écran_27.json",
        "a.json.json",
        ".json",
        "tv.JSON",
        "tv.txt",
        "tv.json.bak",
    ]
    files = {
        name: json.dumps([make_stored_offer() for _ in range(20)], indent=2)
        for name in names
    }
    malformed = [
        "",
        "[]",
        '{"price": 5}',
        files["tv.json"][:-40],
        files["tv.json"] + "]",
        '[{"price": 1}], [{"price": 2}]',
    ]
    files |= {f"broken_{index}.json": text for index, text in enumerate(malformed)}
    return [{"file_name": name, "file_text": text} for name, text in files.items()]


def _make_csv_lines(rng: random.Random) -> list[dict]:
    def make_line() -> str:
        fields = [
            rng.choice(
                [
                    '"TV 55"", black"',
                    '""""',
                    '""',
                    "",
                    " padded ",
                    "back\\",
                    '"a\\"',
                    "#hash",
                    '" q "',
                    "🔥",
                ]
            ),
            rng.choice(["tv", "TV", '"tv"', ""]),
            rng.choice(["A", '"B, Ltd"', ""]),
            rng.choice(
                [
                    "1000.0",
                    "1000",
                    '"1401"',
                    "1721.5",
                    "2.999e3",
                    "-5",
                    "0",
                    "nan",
                    "inf",
                    "₹5",
                    "12d",
                    "",
                ]
            ),
            rng.choice(["4.5", "None", ""]),
            rng.choice(["12", "12.0", "1.2K", ""]),
            "",
            rng.choice(["https://shop.example/1", ""]),
            rng.choice(["2023-12-24", "2023-02-30", "24/12/2023", ""]),
            "2023-12-24T13:19:04",
            "extra",
            "",
        ]
        return ",".join(fields[: rng.choice([10, 10, 10, 10, 3, 4, 9, 11, 12])])

    edge_cases = [
        CSV_HEADER,
        "",
        " ",
        ",",
        CSV_HEADER + ",",
        '"unclosed,tv,A,5',
        'in"side,tv,A,5',
        '"closed"x,tv,A,5',
        ' "a",b',
    ]
    return [
        {"line_id": i, "csv_line": text}
        for i, text in enumerate(edge_cases + [make_line() for _ in range(200)])
    ]


def _make_documents(rng: random.Random) -> list[dict]:
    def make_result() -> object:
        fields = {
            "product_name": rng.choice(TITLES),
            "platform": rng.choice(PLATFORMS),
            "price": rng.choice([1000.0, 1000, 1200.5, "1000", 0, None]),
            "min_price": rng.choice([1000.0, 1200.5, None]),
            "deal_score": rng.choice([100.0, 80, 79.9, 40.0, 0, "90", None]),
            "recommendation": rng.choice(
                ["Buy Now!", "Good Deal", "Average Price", "Overpriced", None]
            ),
            "rating": 4.400000095367432,
            "reviews": rng.choice([7, "7", None]),
            "date": "2024-01-15",
        }
        return (
            rng.choice([None, 5])
            if rng.random() < 0.1
            else _drop_random_fields(rng, fields)
        )

    def make_doc_json(query: str | None, count: int, total: object) -> str:
        return json.dumps(
            {
                "query": query,
                "total_listings": total,
                "results": [make_result() for _ in range(count)],
            },
            indent=2,
        )

    docs = {
        "all": make_doc_json(None, 40, 40),
        "hub": make_doc_json("Hub", 6, 7),
        "tv": make_doc_json("tv", 5, "5"),
        "x": make_doc_json("x", 3, 3),
        "cable": make_doc_json("cable", 0, 0),
        "a/b": '{"query": "a/b", "results": {}}',
        "écran_27": " { } ",
        "unknown_thing": make_doc_json("unknown thing", 4, 4)[:-9],
        "t_v": "",
        "कीमत": "[]",
        "": make_doc_json("", 1, 1),
    }
    return [
        {"query_key": key, "saved_at": _random_timestamp(rng), "doc_json": doc_json}
        for key, doc_json in docs.items()
    ]


def _random_date(rng: random.Random) -> dt.date:
    """Return a date skewed toward the last three weeks, so a series has both consecutive days and long gaps."""
    return dt.date(2024, 4, 3) - dt.timedelta(rng.randrange(rng.choice([21, 100])))


def _make_daily_price(rng: random.Random) -> dict:
    return {
        "product_name": rng.choice(SEARCHES[:6]),
        "category": rng.choice(["TV", "TV", "TV", None]),
        "platform": rng.choice(["A", "B", "🛒", "￮"]),
        "price_date": _random_date(rng),
        "price": _random_price(rng),
        "base_price": rng.choice([1000, 1500, 2000, 0, None]),
        "in_stock": rng.choice([True, True, False, None]),
    }


def _make_series(rng: random.Random, series_id: int) -> dict:
    def make_entry() -> dict | None:
        day = rng.choice(
            [None, dt.date(2024, 4, 1), dt.date(2024, 4, 9), _random_date(rng)]
        )
        fields = {
            "price_date": day,
            "price": _random_price(rng),
            "platform": "Elsewhere",
            "in_stock": rng.choice([True, None]),
        }
        return rng.choice([fields, fields, fields, dict.fromkeys(fields), None])

    return {
        "series_id": series_id,
        "product_name": rng.choice([*SEARCHES[:6], "new product"]),
        "platform": rng.choice(["A", "B"]),
        "entries": (
            None if series_id == 0 else [make_entry() for _ in range(rng.randrange(10))]
        ),
    }
