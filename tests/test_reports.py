"""Reports over the wide view, and the model's rules, with hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from hearth.operators import  model, reports
from hearth.operators.history import price_changes

ENTRY, MID, LUXURY = "Entry-level House", "Mid-tier House", "Luxury House"
WIDE = "house_id string, price double, sqft double, street string, state string, city string, tier string, min_price double, max_price double, bedrooms int, bathrooms int"


@pytest.fixture(scope="module")
def wide(spark):
    rows = [("1", 100.0, 10.0, "NV", "Reno", ENTRY, 1), ("2", 300.0, 20.0, "NV", "Reno", MID, 1), ("3", 500.0, 60.0, "NV", "Elko", MID, 12), ("4", 900.0, 90.0, "UT", "Reno", LUXURY, None)]
    return spark.createDataFrame([(h, p, q, "1 Elm St", s, c, t, 0.0, 1e9, b, 1) for h, p, q, s, c, t, b in rows], WIDE).cache()


def values(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize(
    "selection, ids",
    [
        ((["NV"], ["Reno"], 0, 1000), "12"), ((["All", "UT"], ["All"], 300, 900), "234"), ((["NV"], ["All"], 301, 899), "3"),
        (([], ["All"], 0, 1000), ""), ((["All"], [], 0, 1000), ""), ((["NV", "UT"], ["Reno"], 100, 100), "1"),
    ],
)
def test_selections_reach_every_report(wide, selection, ids):
    chosen = reports.filter_listings(wide, *selection)
    assert sorted(r.house_id for r in chosen.collect()) == list(ids)
    assert sum(r.n for r in reports.tier_distribution(chosen).collect()) == len(ids)
    prices = [{"1": 100, "2": 300, "3": 500, "4": 900}[i] for i in ids]
    assert values(reports.average_price_sqft(chosen))[0][0] == (sum(prices) / len(prices) if ids else None)
    assert sum(r.n for r in reports.city_tier_share(chosen).collect()) == len(ids)


def test_reports(wide):
    assert values(reports.average_price_sqft(wide)) == [(450.0, 45.0)]
    assert values(reports.tier_distribution(wide)) == [(ENTRY, 1, 25.0, 4), (LUXURY, 1, 25.0, 4), (MID, 2, 50.0, 4)]
    assert values(reports.bedroom_profile(wide)) == [(1, 200.0, 15.0)]
    assert values(reports.bedroom_profile(wide, None)) == [(1, 200.0, 15.0), (12, 500.0, 60.0)]
    assert values(reports.city_tier_counts(wide)) == [("Elko", MID, 1), ("Reno", ENTRY, 1), ("Reno", LUXURY, 1), ("Reno", MID, 1)]
    assert [r[:2] for r in values(reports.top_cities_by_price(wide, 1))] == [("Elko", 500.0)]
    assert values(reports.price_bounds(wide, ["NV"], [])) == [(100.0, 500.0)] and values(reports.price_bounds(wide, ["ZZ"])) == [(None, None)]
    assert sorted(values(reports.filter_options(wide, ["UT"]))) == [("city", "Reno"), ("state", "NV"), ("state", "UT")]
    assert sorted(values(reports.filter_options(wide, []))) == [("state", "NV"), ("state", "UT")]
    profile = {r.column_name: (r.dtype, r.non_null, r.n_rows) for r in reports.profile_columns(wide).collect()}
    assert len(profile) == 11 and profile["bedrooms"] == ("int", 3, 4) and profile["price"] == ("double", 4, 4)


def test_constraint_violations(spark):
    tables = {
        "states": [(1, "NV"), (1, "UT"), (2, None), (3, "x" * 101)],
        "cities": [(1, "Reno", 1), (2, None, 9), (None, "y", None)],
        "price_tiers": [(1, "t", 0.0, 1.0)],
        "properties": [("1", 1.0, 1.0, 1, 1, 1, "s"), ("1", None, 1.0, 1, 7, 8, "s"), ("12345678901", 1.0, None, 1, None, 1, "s" * 201)],
        "property_details": [(1, None, "1"), (None, 1, "5"), (1, 1, None)],
    }
    built = model.Model(*(spark.createDataFrame(tables[n], schema) for n, schema in model.MODEL_SCHEMAS.items()))
    found = {(r.table_name, r.rule): r.n_rows for r in model.constraint_violations(built).collect()}
    assert len(found) == 21 and {k: n for k, n in found.items() if n} == {
        ("states", "primary_key"): 2, ("states", "not_null:state"): 1, ("states", "length:state"): 1,
        ("cities", "primary_key"): 1, ("cities", "not_null:city"): 1, ("cities", "foreign_key:state_id"): 1,
        ("properties", "primary_key"): 2, ("properties", "length:house_id"): 1, ("properties", "length:street"): 1, ("properties", "not_null:price"): 1,
        ("properties", "not_null:sqft"): 1, ("properties", "foreign_key:city_id"): 1, ("properties", "foreign_key:tier_id"): 1,
        ("property_details", "not_null:bedrooms"): 1, ("property_details", "not_null:bathrooms"): 1, ("property_details", "foreign_key:house_id"): 1,
    }


def test_price_tiers(spark):
    clean = spark.createDataFrame([(str(p), p) for p in (-1, 0, 199999, 200000, 99000000, 99000001)], "house_id string, price int")
    tiers = {r.price: r.tier_id for r in model.assign_price_tier(clean, model.seed_price_tiers(spark)).collect()}
    assert tiers == {0: 1, 199999: 1, 200000: 2, 99000000: 6}


def test_numbering_in_ordered_runs(spark):
    rows = spark.createDataFrame([(b, k) for b in (2, 1) for k in ("ab", "a", "abc", "é", "b", "ba", "")], "batch int, key string")
    found = model.numbered(rows, "id", ["batch", "key"], [model.F.col("batch"), model.F.left("key", model.F.lit(2))], 10).orderBy("id").collect()
    assert [(r.id, r.batch, r.key) for r in found] == [(11 + i, *row) for i, row in enumerate(sorted((r.batch, r.key) for r in rows.collect()))]
    plan = model.numbered(rows, "id", ["batch", "key"], [model.F.col("batch")])
    assert set(plan.columns) == {"batch", "key", "id"}
