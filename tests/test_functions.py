"""Tests for column expressions against hand-computed expected values."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from shelfline.functions import cells, navigation, prices, sizes, text, times


@pytest.fixture
def check(spark):
    def assert_outputs(function, cases: list[tuple], data_type: str = "string"):
        df = spark.createDataFrame([(value,) for value, _ in cases], f"x {data_type}")
        assert df.select(function(F.col("x"))).toArrow()[0].to_pylist() == [
            v for _, v in cases
        ]

    return assert_outputs


def test_price_conversion(check):
    cases = [
        ("199.95€", "14497"),
        ("€€ +2.\N{NARROW NO-BREAK SPACE}€", "640"),
        ("1299.50руб.", "1800"),
        (".5руб.", "505"),
        ("-500.5руб.", "0"),
        ("20.00USD", "20.00USD"),
        ("5Руб.", "5Руб."),
        ("", ""),
        *(
            (price, None)
            for price in ("1.299.00€", "12d€", "1e2€", "NaN€", "€", "1€руб.", "١€")
        ),
        ("9223372036854775808руб.", None),
    ]
    check(lambda price: prices.convert_price(price, 70.0, 500.0), cases)


def test_prices_use_binary_floating_point(check):
    check(lambda price: prices.convert_price(price, 100.0, 0.0), [("1.1€", "111")])


def test_price_cleaning(check):
    check(
        prices.clean_price,
        [("1 299,50 руб.", "1299.50руб."), ("1\xa0€", "1\xa0€"), (None, "")],
    )


def test_last_page(check):
    unparseable = (
        ["2"],
        ["2", "...", "next"],
        [None, "next"],
        ["2147483648", "next"],
        ["1.0", ">"],
    )
    cases = [
        (["2", " 3\xa0", "next"], 3),
        ([], 1),
        *((texts, None) for texts in unparseable),
    ]
    check(navigation.last_page, cases, "array<string>")


def test_page_url_template(check):
    cases = [
        (["?C=7&PAGE=12", "x"], "base/?C=7&PAGE="),
        ([], "own"),
        (["?Page=2\n"], None),
        ([None], None),
    ]
    check(
        lambda hrefs: navigation.page_url_template(hrefs, F.lit("own"), "base/"),
        cases,
        "array<string>",
    )


def test_breadcrumb_title(check):
    cases = [([None, "Home", "A", None, " B"], "A, B"), (["Home"], None), ([], None)]
    check(navigation.breadcrumb_title, cases, "array<string>")


def test_listing_url_yields_all_category_and_page_candidates(check):
    def make_candidates(*pairs):
        return [{"category_url": url, "page_no": page_no} for url, page_no in pairs]

    cases = [
        ("p=102", make_candidates(("p=102", None), ("p=10", 2), ("p=", 102))),
        ("", make_candidates(("", None))),
    ]
    check(navigation.listing_readings, cases)


def test_url_slug(check):
    check(
        navigation.url_slug,
        [("https://s/p/a?x=1", "a?x=1"), ("https://s/p/", ""), ("bare", "bare")],
    )


def test_text_is_truncated_by_code_points(check):
    check(
        lambda value: text.truncate_to_column_limit("name", value),
        [("😀" * 2045, "😀" * 2044), (None, "")],
    )
    check(
        lambda value: text.truncate_to_column_limit("description_html", value),
        [("я" * 5001, "я" * 5000)],
    )


def test_size_with_conflicting_availability_is_unavailable(check):
    expected = [
        {"value": "S", "available": True},
        {"value": "", "available": True},
        {"value": "M", "available": False},
    ]
    cases = [(["S", "M", "M", None, ""], expected), (None, [])]
    check(
        lambda labels: sizes.size_availability(labels, F.lit(["M", "XL"])),
        cases,
        "array<string>",
    )


def test_feed_cells(check):
    check(cells.keywords, [("a  b", "a, , b")])
    check(
        cells.feature_list,
        [("L,M", "<{L,M}>"), ("", ""), ("<{}>", "<{}>"), ("}>a", "a}>")],
    )
    check(
        lambda label: cells.variant_name(label, F.lit("Red, ")),
        [("M", "M, Red"), ("", "Red")],
    )


def test_days_and_hours_are_in_utc(check):
    timestamp = datetime(1969, 12, 31, 0, 59, 59, 999999, tzinfo=UTC)
    check(times.utc_day, [(timestamp, date(1969, 12, 31))], "timestamp")
    check(
        times.utc_hour, [(timestamp, datetime(1969, 12, 31, tzinfo=UTC))], "timestamp"
    )
