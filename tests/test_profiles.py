"""House records and stays on the market, over hand-made rows."""

from __future__ import annotations

import datetime as dt

from hearth.operators import supply

LINK = "https://www.zillow.com/homedetails/x/{}_zpid/"
STAGED = "crawled_at timestamp_ntz, price string, address string, details string, links string"


def test_a_pause_of_all_crawling_is_no_absence(spark):
    day = lambda month, n: dt.datetime(2026, month, n)
    rows = [("a", day(1, 1), 100), ("a", day(4, 1), None), ("a", day(4, 1), 110), ("b", day(1, 1), 7), ("b", day(2, 1), 7), ("c", day(4, 1), 5), ("c", day(9, 1), 5)]
    parsed = spark.createDataFrame([(h, i, t, p) for i, (h, t, p) in enumerate(rows)], "house_id string, seq long, crawled_at timestamp_ntz, price int")
    stays = supply.house_stays(parsed)
    assert [tuple(r) for r in supply.relisted_houses(stays).collect()] == [("a", day(1, 1), day(4, 1), 90, 100, 110, 10.0)]
    wide = spark.createDataFrame([("a", "NV"), ("b", "NV"), ("c", "UT")], "house_id string, state string")
    latest = spark.createDataFrame([(day(9, 1),)], "crawled_at timestamp_ntz")
    found = {tuple(r) for r in supply.market_supply(stays, wide, latest).collect()}
    assert found == {("NV", 202601, 2, 2, 0, 1), ("NV", 202602, 1, 0, 0, 1), ("NV", 202604, 1, 0, 1, 1), *(("UT", 202600 + m, 1, int(m == 4), 0, 0) for m in range(4, 10))}
