"""Reports follow the stored rows, times ignore the session zone, and edge inputs keep their meaning."""

from __future__ import annotations

import datetime as dt

from hearth.operators.access import audit_sessions
from hearth.operators.history import listing_days_on_market, price_changes, price_cut_summary
from hearth.operators.opslogs import backup_duration_stats, expired_differentials
from hearth.plans import analytics, listings
from hearth.sources.tables import TABLE_SCHEMAS

LISTING = ("$450,000", "1 Elm St, Reno, NV 89501", "3 bds2 ba1,500 sqft")


def stage(spark, folder, ids):
    rows = [(i, 1, dt.datetime(2026, 1, 1), *LISTING, f"https://example.com/homedetails/x/{h}_zpid/") for i, h in enumerate(ids)]
    spark.createDataFrame(rows, TABLE_SCHEMAS["raw_listings"]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/raw_listings.parquet")


def test_reports_see_replaced_staging_rows(spark, tmp_path):
    for ids in ([1, 2], [3, 4, 5]):
        stage(spark, tmp_path, ids)
        assert listings.build_wide_listings(spark, str(tmp_path)).count() == len(ids)
        assert listings.tier_distribution(spark, str(tmp_path)).toPandas().iloc[:, 1:].sum().max() >= len(ids)
        assert analytics.listing_addresses(spark, str(tmp_path)).count() == len(ids)


def test_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            # 11 minutes apart, across the hour that clocks in New York skip.
            events = spark.sql("select 'a' principal, 1L event_id, timestamp_ntz'2026-03-08 01:55:00' event_time union all select 'a', 2L, timestamp_ntz'2026-03-08 03:06:00' union all select 'a', 3L, timestamp_ntz'2026-03-08 03:17:00'")
            assert sorted(r.n_events for r in audit_sessions(events).collect()) == [1, 2]
            sets = spark.sql("select 1L media_set_id, 'd' database_name, 'I' type, timestamp_ntz'2026-03-08 01:00:00' started_at, timestamp_ntz'2026-03-08 04:00:00' finished_at")
            assert backup_duration_stats(sets).first().max_seconds == 3 * 3600
            assert expired_differentials(sets, dt.datetime(2026, 4, 7, 1, 0, 1)).count() == 1
            assert expired_differentials(sets, dt.datetime(2026, 4, 7, 1, 0, 0)).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


# The markup below is made up for the test.
CARD = '<div class="ListCard-root"><span data-test="property-card-price">$1</span></div>'


def fetches(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [(1, 7, 1, 1, "u", at, 200, CARD * 2), (2, 7, 1, 2, "u", at, 403, None), (3, 7, 1, 3, "u", at, 200, CARD), (1, 7, 1, 1, "u", at, 200, CARD * 2)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["page_fetches"])


def test_days_on_market_and_price_cuts(spark):
    at = dt.datetime
    rows = [("a", 1, 1, at(2026, 1, 1, 23), 100), ("a", 2, 2, at(2026, 2, 2, 1), 90), ("a", 3, 2, at(2026, 3, 1), 80), ("b", 4, 1, at(2026, 2, 1), 50), (None, 5, 2, at(2026, 2, 1), 5)]
    parsed = spark.createDataFrame(rows, "house_id string, seq bigint, batch_id bigint, crawled_at timestamp_ntz, price int")
    newest = parsed.selectExpr("max(batch_id) as batch_id")
    days = {r.house_id: (r.days_on_market, r.still_listed) for r in listing_days_on_market(parsed, newest).collect()}
    assert days == {"a": (59, True), "b": (0, False)}
    wide = spark.createDataFrame([("a", "NV", "Reno"), ("b", "NV", "Reno")], "house_id string, state string, city string")
    cuts = {r.month: (r.n_listings, r.n_cuts, r.median_cut_pct) for r in price_cut_summary(parsed, wide).collect()}
    assert cuts[202601] == (1, 0, None) and cuts[202602] == (2, 1, 10.0) and round(cuts[202603][2], 6) == round(100 / 9, 6)
