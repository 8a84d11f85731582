"""Jobs that keep tables between runs: publishing, loading crawls, price history, restores; and grant usage."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth.operators.access import grant_usage
from hearth.operators.history import PriceHistory
from hearth.operators.snapshots import SnapshotStore
from hearth.plans import analytics, listings, publish
from hearth.sources.tables import TABLE_SCHEMAS, read_table

AT = dt.datetime(2026, 1, 1)


def rows_of(table):
    return sorted(map(tuple, table.collect()), key=repr)


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def listing(seq, batch, house, price="$450,000"):
    return (seq, batch, AT, price, f"{house} Elm St, Reno, NV 89501", "3 bds2 ba1,500 sqft", f"https://example.com/homedetails/x/{house}_zpid/")


def test_publishing_replaces_the_tables(spark, tmp_path):
    write(spark, tmp_path, "geocode_cache", [("1 Elm St, Reno, NV", 39.5, -119.8, AT, "ROOFTOP")])
    store = f"{tmp_path}/store"
    for houses in ([1, 2, 3], [1, 2, 3], [1, 7]):
        write(spark, tmp_path, "raw_listings", [listing(i, 1, h) for i, h in enumerate(houses)])
        result = {r.report: r for r in publish.publish_dashboard(spark, str(tmp_path), store).collect()}
        assert rows_of(publish.published_tables(spark, store)) == rows_of(spark.createDataFrame(list(result.values())))
        tables = {name: spark.read.parquet(r.location) for name, r in result.items()}
        assert len(result) == 10 and all(tables[name].count() == r.n_rows for name, r in result.items())
        assert {r.house_id for r in tables["build_wide_listings"].collect()} == set(map(str, houses))
        assert tables["tier_distribution"].agg(F.sum("n")).first()[0] == len(houses)
        assert result["map_points"].n_rows == 1 and tables["map_center"].first().latitude == 39.5
        assert rows_of(tables["top_cities_by_price"]) == rows_of(listings.top_cities_by_price(spark, str(tmp_path)))


def test_crawls_load_one_by_one_or_together(spark, small_root, tmp_path):
    together = rows_of(publish.crawl_to_model(spark, small_root, f"{tmp_path}/together"))
    assert together and rows_of(publish.crawl_to_model(spark, small_root, f"{tmp_path}/together")) == together
    pages = read_table(spark, small_root, "page_fetches")
    crawls = sorted(r.crawl_id for r in pages.select("crawl_id").distinct().collect())
    for crawl in {crawls[0], crawls[len(crawls) // 2], crawls[-1]}:
        pages.filter(F.col("crawl_id") <= crawl).write.parquet(f"{tmp_path}/{crawl}/page_fetches.parquet")
    for crawl in sorted({crawls[0], crawls[len(crawls) // 2], crawls[-1]}):
        found = publish.crawl_to_model(spark, f"{tmp_path}/{crawl}", f"{tmp_path}/each")
    assert rows_of(found) == together
    clean = (publish.clean_crawled_listings(spark, f"{tmp_path}/{name}") for name in ("together", "each"))
    assert rows_of(next(clean)) == rows_of(next(clean))


def test_restore_equals_the_load_up_to_that_batch(spark, tmp_path):
    rows = [listing(i, 1 + i // 2, i) for i in range(10)]
    write(spark, tmp_path, "raw_listings", rows)
    for batch, wanted in ((None, 4), (3, 3), (5, 5)):
        found = rows_of(analytics.restore_properties(spark, str(tmp_path), batch))
        write(spark, f"{tmp_path}/{wanted}", "raw_listings", [r for r in rows if r[1] <= wanted])
        assert found == rows_of(listings.load_model(spark, f"{tmp_path}/{wanted}")) and len(found) == 2 * wanted
    with pytest.raises(ValueError):
        analytics.restore_properties(spark, str(tmp_path), 2)


def test_price_history_merges_each_batch_once(spark, tmp_path):
    shape = "house_id string, batch_id bigint, seq bigint, street string, city string, state string, zip_code string, bedrooms int, bathrooms int, sqft int, price int"
    seen = [("a", 1, 10), ("a", 2, 10), ("a", 3, 12), ("a", 5, 10), ("b", 2, 7), ("b", 2, 8), ("b", 3, None), ("b", 4, 7), (None, 1, 3)]
    table = spark.createDataFrame([(h, b, i, "s", "c", "NV", "1", 1, 1, 1, p) for i, (h, b, p) in enumerate(seen)], shape)
    history = PriceHistory(spark, f"{tmp_path}/history")
    want = [("a", 10, 1, 3, False), ("a", 12, 3, 5, False), ("a", 10, 5, None, True), ("b", 7, 2, None, True)]
    for part in (table.filter("batch_id <= 2"), table, table, table.filter("batch_id = 3")):
        history.merge(part)
    assert rows_of(history.versions()) == sorted(want, key=repr)
    with pytest.raises(ValueError):
        history.merge(spark.createDataFrame([("a", 0, 1, "s", "c", "NV", "1", 1, 1, 1, 5)], shape))


def jobs_of(spark, kind, work):
    """How many Spark jobs a call starts."""
    spark.sparkContext.setJobGroup(kind, kind)
    work()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(kind))


@pytest.mark.parametrize("job", [listings.load_model, analytics.restore_properties, analytics.property_price_scd2])
def test_many_batches_cost_no_more_jobs_than_few(spark, tmp_path, job):
    for n in (3, 24):
        write(spark, f"{tmp_path}/{n}", "raw_listings", [listing(i, 1 + i % n, i // 2, f"${400 + i},000") for i in range(48)])
    few, many = (jobs_of(spark, f"{job.__name__}-{n}", lambda: job(spark, f"{tmp_path}/{n}").collect()) for n in (3, 24))
    assert 0 < many < 1.5 * few


def test_differentials_of_several_versions_each_restore(spark, tmp_path):
    store = SnapshotStore(spark, f"{tmp_path}/store")
    rows = [("a", 1), ("a", 1), ("b", 2), ("a", 3), (None, 3), ("c", 5)]
    history = spark.createDataFrame(rows, "name string, version long")
    store.full(spark.createDataFrame([("a",), ("a",), ("gone",)], "name string"), "names", AT)
    taken = store.differentials(history, "version", [1, 2, 3, 4, 5], "names", AT)
    for version, snapshot in taken.items():
        assert rows_of(store.restore("names", snapshot)) == sorted([(n,) for n, v in rows if v <= version], key=repr)
    assert [r.n_rows for r in store.manifest().orderBy("snapshot_id").collect()] == [3, 1, 2, 4, 4, 5]


def test_grant_usage(spark):
    """Names and statements are made up for the test."""
    people = [(1, "ann", "SQL_USER", [3, 3]), (2, "bob", "SQL_USER", None), (3, "readers", "DATABASE_ROLE", [4]), (4, "all", "DATABASE_ROLE", [3, 99])]
    grants = [
        (4, "SELECT", "GRANT", "DATABASE", None), (4, "SELECT", "GRANT", "DATABASE", None), (3, "SELECT", "GRANT", "OBJECT_OR_COLUMN", "t"),
        (2, "DELETE", "GRANT_WITH_GRANT_OPTION", "SCHEMA", "dbo"), (2, "SELECT", "DENY", "DATABASE", None), (9, "SELECT", "GRANT", "DATABASE", None),
        (1, "ALTER", "GRANT", "DATABASE", None), (1, "UPDATE", "GRANT", "OBJECT_OR_COLUMN", None),
    ]
    events = [("ann", "SELECT", "t", True), ("ann", " select ", "u", True), ("ann", "SELECT", None, True), ("ann", "SELECT", "t", False), ("bob", "SELECT", "t", True), ("bob", "delete", "x", True), (None, "SELECT", "t", True), ("ann", "UPDATE", "q", True)]
    log = [(i, AT + dt.timedelta(hours=i), who, "listings_db", action, thing, None, ok, 1) for i, (who, action, thing, ok) in enumerate(events)]
    log.append((99, AT, "ann", "other", "SELECT", "t", None, True, 1))
    found = grant_usage(*(spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in (("permissions", grants), ("principals", people), ("audit_log", log))))
    assert {(r.grantee_id, r.permission, r.object_name): (r.n_uses, r.last_used_at and r.last_used_at.hour) for r in found.collect()} == {
        (4, "SELECT", None): (3, 2), (3, "SELECT", "t"): (2, 2), (2, "DELETE", "dbo"): (1, 5), (1, "UPDATE", None): (1, 7),
    }
