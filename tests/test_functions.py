"""Tests for column expressions, using fixed cases and Python reference implementations."""

import datetime as dt
import json
import math
from urllib.parse import quote

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from offerlens.functions.json_text import decode_json, json_number
from offerlens.functions.links import percent_encode
from offerlens.functions.numbers import decimal_number, integer, truncated_number
from offerlens.functions.prices import clamp_to_band, is_priced, parse_price
from offerlens.functions.scoring import deal_score, recommendation
from offerlens.functions.text import display_query, is_searchable, query_key, words
from offerlens.functions.times import (
    hour_start,
    iso_date,
    microseconds_between,
    time_bucket_index,
    week_start,
)
from tests.builders import evaluate

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def assert_maps(function, cases: dict, value_type: str = "STRING") -> None:
    assert (
        dict(zip(cases, evaluate(function, list(cases), value_type), strict=True))
        == cases
    )


def test_parse_price_returns_whole_rupees():
    valid_cases = {
        "₹79,999.00": 79999,
        "₹1,14,900": 114900,
        "₹ 499.99": 499,
        "₹499.00/mo": 499,
        "-₹50": -50,
    }
    valid_cases |= {"₹100.00 - ₹200.00": 100, "₹ 007\n": 7}
    invalid_inputs = [
        "₹0.99",
        "-0",
        "Rs. 499",
        "$499",
        "₹499/mo",
        "₹100 - ₹200",
        "12d",
        "1e3",
        "NaN",
        "₹४९९",
        "",
        None,
    ]
    assert_maps(parse_price, valid_cases | dict.fromkeys(invalid_inputs))


def test_numbers_are_parsed_strictly():
    invalid_cases = dict.fromkeys(
        ["nan", "inf", "Infinity", "1e999", "12d", "0x1p3", "1.2K", "5\n", "", None]
    )
    assert_maps(
        decimal_number,
        {"4.5": 4.5, "-3": -3, ".5": 0.5, "5.": 5, "1e3": 1000} | invalid_cases,
    )
    assert_maps(
        integer, {"12": 12, "+12": 12, "12.0": None, "9" * 20: None} | invalid_cases
    )
    assert_maps(
        truncated_number,
        {"12.9": 12, "-12.9": -12, "9007199254740993": 9007199254740993, "1e30": None}
        | invalid_cases,
    )


def test_is_priced_requires_finite_positive_price():
    assert evaluate(
        is_priced, [0.01, 0.0, -1.0, math.nan, math.inf, None], "DOUBLE"
    ) == [True] + [False] * 4 + [None]


def test_clamp_to_band_rounds_half_to_even():
    cases = {500.0: 750, 1000.5: 1000, 1001.5: 1002, 2000.0: 1150}
    assert_maps(lambda price: clamp_to_band(col(price), lit(1000)), cases, "DOUBLE")


def test_scores_are_computed_in_doubles_and_labelled_after_rounding():
    def compute_score(price):
        return deal_score(price, lit(1000.0), lit(2999.0))

    assert_maps(
        compute_score,
        {1000.0: 100.0, 1401.0: 80.0, 1721.0: 63.9, 2999.0: 0.0},
        "DOUBLE",
    )
    labels = {
        80.0: "Buy Now!",
        79.9: "Good Deal",
        60.0: "Good Deal",
        40.0: "Average Price",
        39.9: "Overpriced",
    }
    assert_maps(recommendation, labels, "DOUBLE")


def test_query_key_normalizes_case_and_whitespace():
    assert_maps(
        query_key,
        {
            "USB_C Hub": "usb_c_hub",
            " usb_c \t hub\n": "usb_c_hub",
            "../A/b": "../a/b",
            None: None,
        },
    )
    assert_maps(query_key, {"İI": "i̇i", "ΟΔΟΣ": "οδος"})
    assert_maps(display_query, {"usb_c__hub": "usb c  hub"})
    assert_maps(is_searchable, {"tv": True, "🔥": False, "": False, None: False})


def test_words_preserve_combining_marks_and_decimal_points():
    assert_maps(
        words,
        {
            'TV 15.6", नया. Wi-Fi_6': ["tv", "15.6", "नया", "wi", "fi", "6"],
            "🔥": [],
            None: [],
        },
    )


def test_long_strings_are_not_truncated():
    text = "Word " * 100_000 + "end"
    assert (
        evaluate(query_key, [text, f"{text}\t"]) == [text.lower().replace(" ", "_")] * 2
    )
    assert evaluate(words, [text]) == [text.lower().split()]


@few_examples
@given(st.lists(st.text("aZÉ_/ \t\n\x1c\x85  ​　"), min_size=40))
def test_query_key_matches_python(texts):
    expected = [
        "_".join(regex.findall(r"\P{White_Space}+", text)).lower() for text in texts
    ]
    assert evaluate(query_key, texts) == expected


@few_examples
@given(st.lists(st.text() | st.text("%2F7E+*~/ "), min_size=40))
def test_percent_encoding_matches_python(texts):
    assert evaluate(percent_encode, texts) == [quote(text) for text in texts]


def test_decode_json_requires_exactly_one_value():
    # The invalid JSON is synthetic test data.
    invalid_inputs = [
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1}]',
        '{"a": 1}, 2',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        '[{"a": 1}]',
        "",
    ]
    valid_cases = {
        ' {"a": 1}\n': "1",
        '{"a": 1, "a": 2}': "2",
        '{"a": 12000000.5}': "12000000.5",
    }
    assert_maps(
        lambda text: decode_json(text, "STRUCT<a: STRING>")["a"],
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_json_validation_matches_python_on_mutated_input():
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Synthetic mutations: truncate, or insert, replace or delete one character, at every position.
    valid_json = '{"a": [{"b": -1.5e3, "c": "x\\n\\u00e9"}, null, true], "d": {}}'
    edits = [
        (delete_count, text)
        for delete_count in (0, 1, len(valid_json))
        for text in ["", *'{}[],:"\\0.e-+ \t\x0c/']
    ]
    texts = [
        valid_json[:i] + text + valid_json[i + delete_count :]
        for i in range(len(valid_json) + 1)
        for delete_count, text in edits
    ]
    assert_maps(
        lambda text: decode_json(text, "STRUCT<>").isNotNull(),
        {text: is_json_object(text) for text in texts},
    )


def test_quoted_numbers_are_not_json_numbers():
    cases = {
        "5": 5,
        "4.400000095367432": 4.400000095367432,
        "1e3": 1000,
        '"5"': None,
        "true": None,
        "null": None,
    }
    assert_maps(lambda text: json_number(decode_json(text, "VARIANT")), cases)


def test_local_timestamps_ignore_daylight_saving():
    dst_gap_time = dt.datetime(2024, 3, 10, 2, 30, 0, 7)
    before_dst = lit("2024-03-10 01:30:00").cast("timestamp_ntz")
    assert_maps(
        hour_start, {dst_gap_time: dt.datetime(2024, 3, 10, 2)}, "TIMESTAMP_NTZ"
    )
    assert_maps(week_start, {dst_gap_time: dt.date(2024, 3, 4)}, "TIMESTAMP_NTZ")
    assert_maps(
        lambda end: microseconds_between(before_dst, end),
        {dst_gap_time.replace(hour=3): 7_200_000_007},
        "TIMESTAMP_NTZ",
    )
    assert_maps(
        lambda end: time_bucket_index(end, 600) - time_bucket_index(before_dst, 600),
        {dst_gap_time: 6},
        "TIMESTAMP_NTZ",
    )


def test_iso_date_rejects_invalid_and_non_iso_dates():
    assert_maps(
        iso_date,
        {"2024-02-29": dt.date(2024, 2, 29)}
        | dict.fromkeys(["2023-02-29", "2024-2-9", "2024", None]),
    )
