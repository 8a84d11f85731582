"""Parser vectors: each card-text rule on hand-written inputs, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearth.functions.text import lenient_int, parse_address, parse_house_id, parse_price, parse_room_details

# Made-up links and addresses for the test.
LINKS = [
    ("https://h.example.com/homedetails/12-Oak/123456_zpid/", "123456"),
    ("https://h.example.com/a/1_zpid/b/2_zpid/", "1"),
    ("https://h.example.com/a/x9_ZPID/", "x9"),
    ("https://h.example.com/_zpid/", ""),
    ("https://h.example.com/community/77/", None),
    ("123_zpid", None),
    ("/homedetails/a-b/55_zpid/?ref=x", "55"),
    (None, None),
]

ADDRESSES = [
    ("12 Oak St, Chicago, IL 60601", ("12 Oak St", "Chicago", "IL", "60601")),
    ("12 Oak St, Apt 4, Chicago, IL 60601", ("12 Oak St", "Apt 4", "Ch", "60601")),
    ("12 Oak St,Chicago,IL 60601", ("12 Oak St", "Chicago", "IL ", "60601")),
    ("12 Oak St, Chicago, IL 60601-1234", ("12 Oak St", "Chicago", "IL", "-1234")),
    ("12 Oak St, Chicago", ("12 Oak St", None, None, "icago")),
    ("12 Oak St", ("12 Oak St", None, None, "ak St")),
    ("Lot", ("Lot", None, None, None)),
    ("  9 Elm Rd , Sainte-Anne-des-Prés, qc 12345  ", ("  9 Elm Rd ", "Sainte-Anne-des-Prés", "qc", "12345")),
    (None, (None, None, None, None)),
]

DETAILS = [
    ("3 bds2 ba1,500 sqft", (3, 2, 1500)),
    ("1 bd1 ba640 sqft", (1, 1, 640)),
    ("Studio1 ba480 sqft", (0, 1, 480)),
    ("8 bds12 ba9,000 sqft", (8, 2, 9000)),
    ("3 bds2.5 ba1,800 sqft", (3, 5, 1800)),
    ("3 bds-- ba1,200 sqft", (3, 0, 1200)),
    ("-- bds2 ba900 sqft", (None, 2, 900)),
    ("3 bds2 ba-- sqft", (3, 2, None)),
    ("3 bds2 ba1,500 sqft -- sold", (3, 2, None)),
    ("2 bds 2 baths 1,200 sqft", (2, 2, None)),
    ("5,000 sqft lot", (None, None, None)),
    ("900 sqft 2 ba", (None, 2, None)),
    ("3 BDS2 BA1,500 SQFT", (3, 2, 1500)),
    (" ba500 sqft", (None, 0, 500)),
    (None, (None, None, None)),
]

PRICES = [
    ("$450,000", 450000),
    ("$450K", 450000),
    ("$450k", 450000),
    ("$300,000+", 300000),
    ("$1.2M", None),
    ("$--", None),
    ("$2M", None),
    ("From $300,000", None),
    ("$3,000,000,000", None),
    ("$", 0),
    (None, None),
]


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [tuple(r) for r in df.select(*expr(F.col("s"))).collect()]


def test_house_id(spark):
    got = _one(spark, [v for v, _ in LINKS], lambda c: [parse_house_id(c)])
    assert [g[0] for g in got] == [e for _, e in LINKS]


def test_address(spark):
    def parts(c):
        p = parse_address(c)
        return [p["street"], p["city"], p["state"], p["zip_code"]]

    got = _one(spark, [v for v, _ in ADDRESSES], parts)
    assert got == [e for _, e in ADDRESSES]


def test_room_details(spark):
    def parts(c):
        p = parse_room_details(c)
        return [p["bedrooms"], p["bathrooms"], p["sqft"]]

    got = _one(spark, [v for v, _ in DETAILS], parts)
    assert got == [e for _, e in DETAILS]


def test_price(spark):
    got = _one(spark, [v for v, _ in PRICES], lambda c: [parse_price(c)])
    assert [g[0] for g in got] == [e for _, e in PRICES]


@pytest.mark.parametrize(
    "text,expected",
    [("", 0), ("  ", 0), ("+", 0), ("-", 0), ("+5", 5), (" -7 ", -7), ("007", 7), ("2147483648", None), ("1e3", None), ("2.5", None), ("5\n", None)],
)
def test_lenient_int(spark, text, expected):
    assert _one(spark, [text], lambda c: [lenient_int(c)])[0][0] == expected
