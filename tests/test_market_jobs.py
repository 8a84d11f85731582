"""Trends, price factors and comparables against plain computations over hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest

from hearth.operators import comparables, trends


def test_comparables_equal_brute_force(spark):
    rng = random.Random(1)
    rows = []
    for i in range(420):
        if i < 150:  # one crowded town, with several homes to a door
            lat, lon = 40 + rng.randrange(12) * 1e-4, -88 + rng.randrange(12) * 1e-4
        elif i < 400:
            lat, lon = rng.uniform(-90, 90), rng.uniform(-180, 180)
        else:  # around a pole and the date line
            lat, lon = rng.choice([(89.99, rng.uniform(-180, 180)), (10.0, rng.choice([179.99, -179.99]) + rng.uniform(-0.01, 0.01))])
        rows.append((f"h{i:03}", lat, lon, 9 if i in (5, 200, 300) else 8 if i == 7 else rng.randint(1, 3), float(rng.randint(1, 9) * 100_000), float(rng.randint(500, 4000))))
    houses = spark.createDataFrame(rows, "house_id string, latitude double, longitude double, bedrooms int, price double, sqft double")

    def place(row):
        lat, lon = math.radians(row[1]), math.radians(row[2])
        return np.array([math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)])

    places = {r[0]: place(r) for r in rows}
    for row in comparables.nearest_comparables(houses, 5).collect():
        me = next(r for r in rows if r[0] == row.house_id)
        others = sorted((round(float(np.linalg.norm(places[r[0]] - places[me[0]])), 12), r[0], r[4] / r[5]) for r in rows if r[3] == me[3] and r[0] != me[0])[:5]
        assert row.comparables == [o[1] for o in others]
        if others:
            assert row.expected_price == pytest.approx(me[5] * statistics.median(o[2] for o in others))
            assert row.gap_pct == pytest.approx(100 * (row.price - row.expected_price) / row.expected_price)
        else:
            assert row.expected_price is None and row.gap_pct is None


def listings(spark, rows):
    return spark.createDataFrame(rows, "price double, sqft double, state string, bedrooms int, bathrooms int")


def test_price_factors_equal_least_squares(spark):
    rng = np.random.default_rng(0)
    rows = [(float(rng.uniform(1e5, 9e5)), float(rng.uniform(500, 5000)), "ABC"[i % 3], int(rng.integers(0, 6)), int(rng.integers(1, 4))) for i in range(200)]
    table = np.array([[math.log(s), b, t, *(state == c for c in "ABC")] for _, s, state, b, t in rows], float)
    y = np.log([r[0] for r in rows])
    want, (rest,), *_ = np.linalg.lstsq(table, y)
    errors = np.sqrt(rest / (200 - 6) * np.diag(np.linalg.inv(table.T @ table)))
    odd = [(0.0, 100.0, "A", 1, 1), (5.0, None, "A", 1, 1), (5.0, 5.0, "Z", None, 1)]
    found = {r.factor: r for r in trends.price_factors(listings(spark, rows + odd)).collect()}
    for i, name in enumerate(["ln_sqft", "bedrooms", "bathrooms"]):
        assert found[name].coefficient == pytest.approx(want[i]) and found[name].std_error == pytest.approx(errors[i]) and found[name].n_listings == 200


@pytest.mark.parametrize("rows", [[], [(1e5, 900.0, "A", 2, 1)] * 9, [(1e5 * i, 100.0 * i, "A", i, 2 * i) for i in range(1, 9)]])
def test_price_factors_left_open(spark, rows):
    found = trends.price_factors(listings(spark, rows)).collect()
    assert [(r.coefficient, r.std_error, r.n_listings) for r in found] == [(None, None, len(rows))] * 3


def test_price_factors_without_degrees_of_freedom(spark):
    rows = [(1e5, 900.0, "A", 2, 1), (2e5, 1900.0, "A", 1, 1), (3e5, 700.0, "A", 3, 3), (1e5, 1200.0, "A", 4, 1)]
    assert all(r.coefficient is not None and r.std_error is None for r in trends.price_factors(listings(spark, rows)).collect())


def parsed(spark, rows):
    at = [(h, i, dt.datetime(2026, m, d), p) for i, (h, m, d, p) in enumerate(rows)]
    return spark.createDataFrame(at, "house_id string, seq bigint, crawled_at timestamp_ntz, price int")


def test_price_trend_compares_the_same_houses(spark):
    rows = [("a", 1, 1, 50), ("a", 1, 9, 100), ("b", 1, 1, 200), ("a", 3, 1, 110), ("b", 3, 1, 242), ("c", 3, 1, 9000), ("a", 4, 1, 110), ("a", 4, 1, 121), ("d", 5, 2, 7), ("x", 1, 1, 5), (None, 1, 1, 5), ("b", 4, 1, None)]
    wide = spark.createDataFrame([(h, "NV") for h in "abc"] + [("d", "NV")], "house_id string, state string")
    found = {r.month: (r.n_listings, r.median_price, r.n_matched, round(r.price_index, 6)) for r in trends.price_trend_by_state(parsed(spark, rows), wide).collect()}
    third = 100 * math.sqrt(1.1 * 1.21)
    assert found == {202601: (2, 150.0, 0, 100.0), 202603: (3, 242.0, 2, round(third, 6)), 202604: (1, 121.0, 1, round(third * 1.1, 6)), 202605: (1, 7.0, 0, round(third * 1.1, 6))}


def test_forecasts_stay_above_zero_and_never_look_ahead(spark):
    def trend(last):
        months = [202510, 202511, 202512, 202601, 202602, 202603]
        rows = [("NV", m, p, i) for m, p, i in zip(months, [900.0, 500.0, 100.0, *last], [100.0, 55.0, 11.0, *last])]
        return spark.createDataFrame(rows + [("UT", 202603, 5.0, 100.0), ("OR", 202512, 5.0, 100.0)], "state string, month int, median_price double, price_index double")

    one, other = (trends.price_forecast_backtest(trend(last)).orderBy("month").collect() for last in ([90.0, 80.0, 70.0], [1.0, 9000.0, 2.0]))
    assert [(r.state, r.month, r.actual) for r in one] == [("NV", 202601, 90.0), ("NV", 202602, 80.0), ("NV", 202603, 70.0)]
    assert [r.predicted for r in one] == [r.predicted for r in other] and all(r.predicted > 0 for r in one)
    ahead = trends.price_forecast(trend([90.0, 80.0, 70.0]), 24).collect()
    assert all(r.forecast_price > 0 for r in ahead)
    assert [r.month for r in ahead if r.state == "OR"][:3] == [202601, 202602, 202603]
