"""Approximate answers stay within their stated bounds; the price model beats the median baseline."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from hearth.plans import analytics
from hearth.plans.common import parsed_listings, wide_view


def test_distinct_within_five_percent(spark, odd_root):
    got = {r.state_key: r.approx_listings for r in analytics.approx_distinct_listings_by_state(spark, odd_root).collect()}
    p = parsed_listings(spark, odd_root).filter(F.col("state").isNotNull())
    exact = {
        r.k: r.n
        for r in p.groupBy(F.lower(F.rtrim("state")).alias("k")).agg(F.countDistinct("house_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_rank_error(spark, odd_root):
    got = analytics.approx_price_quantiles_by_state(spark, odd_root).collect()
    prices = {}
    for r in wide_view(spark, odd_root).select("state", "price").collect():
        prices.setdefault(r.state, []).append(r.price)
    for r in got:
        xs = sorted(prices[r.state])
        n = len(xs)
        assert r.n_listings == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def test_most_seen_listings(spark, odd_root):
    got = {r.house_id: r.approx_rows for r in analytics.approx_most_seen_listings(spark, odd_root).collect()}
    counts = parsed_listings(spark, odd_root).filter(F.col("house_id").isNotNull()).groupBy("house_id").count().collect()
    n = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] > 0.01 * n:
            assert r.house_id in got
        if r["count"] <= 0.005 * n:
            assert r.house_id not in got
        if r.house_id in got:
            assert abs(got[r.house_id] - r["count"]) <= 0.001 * n


def _median_ape(df):
    v = sorted(abs(r.predicted - r.price) / r.price for r in df.collect() if r.price)
    return v[len(v) // 2]
