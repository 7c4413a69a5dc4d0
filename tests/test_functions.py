"""Column expressions on hand-derived values."""

import datetime as dt

import pytest

from shelfwatch.functions import cleaning as C
from shelfwatch.functions.display import (
    change_amount,
    change_direction,
    change_message,
    in_stock,
    rating_score,
    rating_stars,
    truncate_title,
)
from shelfwatch.functions.money import format_money, round_price, two_decimals_text
from shelfwatch.functions.timefmt import iso_stamp_text, minute_label, parse_iso_stamp, text_minute_label


def one(spark, col, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(col.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, want",
    [
        ("£51.77", 51.77), ("Â£51.77", 51.77), ("£1,234.50", 1234.5), ("-£5.00", 5.0), ("12,50 €", 1250.0),
        (".5", 0.5), ("5.", 5.0), ("free", None), ("1.2.3", None), (".", None), ("", None), (None, None),
        ("٣٤.٥", None),
    ],
)
def test_clean_price(spark, text, want):
    assert one(spark, C.clean_price("v"), text, "string") == want


@pytest.mark.parametrize(
    "classes, want",
    [
        (["star-rating", "Three"], 3), (["Five", "star-rating"], 5), (["star-rating", "three"], 0),
        ([], 0), (None, 0), (["One", "Two"], 1), (["x", "Four", "One"], 4),
    ],
)
def test_clean_rating(spark, classes, want):
    assert one(spark, C.clean_rating("v"), classes, "array<string>") == want


@pytest.mark.parametrize(
    "href, want",
    [
        ("../../salt_1/index.html", "https://books.example.test/catalogue/salt_1/index.html"),
        ("a/../b.html", "https://books.example.test/catalogue/a/b.html"),
        ("extra/../x/index.html", "https://books.example.test/catalogue/extra/x/index.html"),
        ("https://x.test/a.html", "https://books.example.test/catalogue/https://x.test/a.html"),
        ("", "N/D"), (None, "N/D"),
    ],
)
def test_clean_link(spark, href, want):
    assert one(spark, C.clean_link("v"), href, "string") == want


def test_title_availability_and_titled(spark):
    df = spark.createDataFrame(
        [("", "Salt ..."), (None, "Salt ..."), (" T ", None), (None, None)], "title_attr string, anchor_text string"
    )
    assert [r[0] for r in df.select(C.clean_title()).collect()] == ["", "Salt ...", " T ", None]
    av = spark.createDataFrame([(None,), ("",), ("Instock",)], "availability_text string")
    assert [r[0] for r in av.select(C.clean_availability()).collect()] == ["Unknown", "", "Instock"]
    t = spark.createDataFrame([(None,), ("",), (" ",), ("a",)], "title string")
    assert [r[0] for r in t.select(C.is_titled()).collect()] == [False, False, True, True]


@pytest.mark.parametrize(
    "x, text, rounded",
    [(2.675, "2.67", 2.67), (0.125, "0.12", 0.12), (0.375, "0.38", 0.38), (1234567.125, "1234567.12", 1234567.12),
     (0.0, "0.00", 0.0), (None, None, None)],
)
def test_two_decimals_round_half_even_on_binary_value(spark, x, text, rounded):
    assert one(spark, two_decimals_text("v"), x, "double") == text
    assert one(spark, round_price("v"), x, "double") == rounded


def test_two_decimals_agree_with_python_over_a_grid(spark):
    values = [i / 1000 for i in range(0, 100000, 7)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(two_decimals_text("v")).collect()]
    assert got == [f"{v:.2f}" for v in values]


def test_format_money(spark):
    assert one(spark, format_money("v"), 2.675, "double") == "£2.67"
    assert one(spark, format_money("v"), None, "double") == "N/D"
    assert one(spark, format_money("v"), 0.0, "double") == "£0.00"
    assert one(spark, format_money("v"), 1234.5, "double") == "£1234.50"


def test_stamps_round_trip(spark):
    texts = ["2024-08-01T06:00:59.500000+00:00", "2024-08-01T06:00:59+00:00", "2024-12-31T23:59:59.000001+00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    out = df.select(parse_iso_stamp("v").alias("ts")).select(iso_stamp_text("ts"), minute_label("ts")).collect()
    assert [r[0] for r in out] == texts
    assert out[0][1] == "2024-08-01 06:00"
    assert one(spark, text_minute_label("v"), texts[0], "string") == "2024-08-01 06:00"
    ts = one(spark, parse_iso_stamp("v"), texts[0], "string")
    assert ts == dt.datetime(2024, 8, 1, 6, 0, 59, 500000)


def test_display_columns(spark):
    assert one(spark, in_stock("v"), "Out of stock", "string") is True
    assert one(spark, in_stock("v"), "Instock", "string") is True
    assert one(spark, in_stock("v"), "Unknown", "string") is False
    assert one(spark, in_stock("v"), None, "string") is False
    assert one(spark, in_stock("v", strict=True), "Out of stock", "string") is False
    assert one(spark, rating_stars("v"), 3, "int") == "★★★☆☆"
    assert one(spark, rating_stars("v"), 0, "int") == "☆☆☆☆☆"
    assert one(spark, rating_score("v"), 0, "int") == "0/5"
    assert one(spark, rating_stars("v"), None, "int") is None
    assert one(spark, truncate_title("v", 5), "abcdefg", "string") == "abcde…"
    assert one(spark, truncate_title("v", 5), "abcde", "string") == "abcde"
    assert one(spark, truncate_title("v", 5, ellipsis=False), "abcdefg", "string") == "abcde"
    assert one(spark, change_direction("v"), None, "double") == "primer registro"
    assert one(spark, change_direction("v"), -1.0, "double") == "▼"
    assert one(spark, change_direction("v"), 0.0, "double") == "—"
    assert one(spark, change_amount("v"), -2.675, "double") == "£2.67"
    assert one(spark, change_amount("v"), 0.0, "double") is None


def test_change_message(spark):
    df = spark.createDataFrame([(7, "A" * 50, 12.5, 14.0, 1.5), (8, "B", 30.0, 25.0, -5.0)],
                               "id long, t string, o double, n double, d double")
    got = [r[0] for r in df.select(change_message("id", "t", "o", "n", "d")).collect()]
    assert got == [f"[7] {'A' * 45}: £12.50 → £14.00 (+1.50)", "[8] B: £30.00 → £25.00 (-5.00)"]
