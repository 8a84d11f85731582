"""Stays of houses on the market: who left, who came back, and how many were for sale each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.clean import PARSED_LISTINGS_SQL
from hearth.operators.model import MODEL_SQL
from hearth.operators.trends import month_number, month_of


def house_stays(parsed: DataFrame, days: int = 60) -> DataFrame:
    """Per house, its stays on the market, numbered from 0: first and last sighting, first and last price above 0.

    A house was away when it is seen again ``days`` or more calendar days after its
    last sighting and anything at all was crawled on a day between.  ``parsed`` needs
    ``crawled_at``.  Each house is summed up by day first, so that one on every page
    adds a row per day.
    """
    order, priced = F.struct("crawled_at", "seq"), F.col("price") > 0
    day = F.to_date("crawled_at")
    by_day = parsed.filter(F.col("house_id").isNotNull()).groupBy("house_id", day.alias("day")).agg(
        F.min("crawled_at").alias("first_at"),
        F.max("crawled_at").alias("last_at"),
        F.min(F.when(priced, F.struct(order.alias("at"), "price"))).alias("first_price"),
        F.max(F.when(priced, F.struct(order.alias("at"), "price"))).alias("last_price"),
    )
    # One row per calendar day on which anything was crawled.
    crawled = parsed.select(day.alias("day")).distinct()
    crawled = crawled.withColumn("next_day", F.lead("day").over(Window.orderBy("day")))
    in_order = Window.partitionBy("house_id").orderBy("day")
    back = (F.datediff("day", F.lag("day").over(in_order)) >= days) & (F.lag("next_day").over(in_order) < F.col("day"))
    marked = by_day.join(crawled, "day").withColumn("back", F.coalesce(back, F.lit(False)).cast("int"))
    return marked.withColumn("stay", F.sum("back").over(in_order)).groupBy("house_id", "stay").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min("first_price")["price"].alias("first_price"),
        F.max("last_price")["price"].alias("last_price"),
    )


def relisted_houses(stays: DataFrame) -> DataFrame:
    """One row per return of a house to the market, with the asking price before and after."""
    in_order = Window.partitionBy("house_id").orderBy("stay")
    returns = stays.select(
        "house_id", "stay", F.lag("last_at").over(in_order).alias("left_at"), F.col("first_at").alias("returned_at"),
        F.lag("last_price").over(in_order).alias("price_before"), F.col("first_price").alias("price_after"),
    )
    change = 100.0 * (F.col("price_after").cast("double") - F.col("price_before")) / F.col("price_before")
    return returns.filter("stay > 0").select(
        "house_id", "left_at", "returned_at", F.datediff(F.to_date("returned_at"), F.to_date("left_at")).alias("days_away"),
        "price_before", "price_after", change.alias("change_pct"),
    )


def market_supply(stays: DataFrame, wide: DataFrame, latest: DataFrame, days: int = 60) -> DataFrame:
    """Per state and month: stays on the market, houses new to it, houses back on it, and stays that ended.

    ``latest`` has one row, the last ``crawled_at`` of all.  Stays are only counted
    where they begin and end; what is on the market follows from running sums.
    """
    def month(at: str) -> F.Column:
        return month_number(F.year(at) * 100 + F.month(at))

    followed = F.lead("stay").over(Window.partitionBy("house_id").orderBy("stay")).isNotNull()
    known = stays.withColumn("followed", followed).join(wide.select("house_id", "state"), "house_id").join(F.broadcast(latest.select(F.col("crawled_at").alias("now"))))
    ended = F.col("followed") | (F.datediff(F.to_date("now"), F.to_date("last_at")) >= days)
    begin = F.struct(month("first_at").alias("m"), (F.col("stay") == 0).cast("int").alias("new"), (F.col("stay") > 0).cast("int").alias("back"), F.lit(0).alias("left"))
    end = F.struct(month("last_at").alias("m"), F.lit(0).alias("new"), F.lit(0).alias("back"), ended.cast("int").alias("left"))
    events = known.select("state", month("now").alias("now"), F.explode(F.array(begin, end)).alias("e"))
    counts = events.groupBy("state", "now", "e.m").agg(*(F.sum(f"e.{c}").alias(c) for c in ("new", "back", "left")))
    every = counts.groupBy("state").agg(F.explode(F.sequence(F.min("m"), F.max("now"))).alias("m"))
    filled = every.join(counts.drop("now"), ["state", "m"], "left").fillna(0, ["new", "back", "left"])
    so_far = Window.partitionBy("state").orderBy("m")
    active = F.sum(F.col("new") + F.col("back") - F.col("left")).over(so_far) + F.col("left")
    return filled.select(
        "state", month_of(F.col("m")).alias("month"), active.alias("n_active"), F.col("new").alias("n_new"), F.col("back").alias("n_returned"), F.col("left").alias("n_left")
    ).filter("n_active > 0")


# Stays of houses, for the reference SQL of the two reports.
_STAYS_SQL = f"""
p AS ({PARSED_LISTINGS_SQL}),
o AS (SELECT *, lag(crawled_at) OVER (PARTITION BY house_id ORDER BY crawled_at, seq) AS before FROM p WHERE house_id IS NOT NULL),
b AS (
  SELECT *, CAST(coalesce(date_diff('day', CAST(before AS DATE), CAST(crawled_at AS DATE)) >= 60 AND EXISTS (
    SELECT 1 FROM raw_listings r WHERE CAST(r.crawled_at AS DATE) > CAST(o.before AS DATE) AND CAST(r.crawled_at AS DATE) < CAST(o.crawled_at AS DATE)
  ), false) AS INTEGER) AS back FROM o
),
n AS (SELECT *, sum(back) OVER (PARTITION BY house_id ORDER BY crawled_at, seq) AS stay FROM b),
stays AS (
  SELECT house_id, stay, min(crawled_at) AS first_at, max(crawled_at) AS last_at,
         arg_min(price, (crawled_at, seq)) FILTER (WHERE price > 0) AS first_price,
         arg_max(price, (crawled_at, seq)) FILTER (WHERE price > 0) AS last_price
  FROM n GROUP BY house_id, stay
)
"""

RELISTED_HOUSES_SQL = f"""
WITH {_STAYS_SQL}
SELECT b.house_id, a.last_at AS left_at, b.first_at AS returned_at,
       CAST(date_diff('day', CAST(a.last_at AS DATE), CAST(b.first_at AS DATE)) AS INTEGER) AS days_away,
       a.last_price AS price_before, b.first_price AS price_after, 100.0 * (b.first_price - a.last_price) / a.last_price AS change_pct
FROM stays a JOIN stays b ON a.house_id = b.house_id AND b.stay = a.stay + 1
"""

MARKET_SUPPLY_SQL = f"""
WITH {_STAYS_SQL},
w AS ({MODEL_SQL["build_wide_listings"]}),
t AS (SELECT max(crawled_at) AS now FROM raw_listings),
s AS (
  SELECT w.state, s.stay, year(first_at) * 12 + month(first_at) - 1 AS a, year(last_at) * 12 + month(last_at) - 1 AS z, year(now) * 12 + month(now) - 1 AS latest,
         date_diff('day', CAST(last_at AS DATE), CAST(now AS DATE)) >= 60
         OR EXISTS (SELECT 1 FROM stays l WHERE l.house_id = s.house_id AND l.stay > s.stay) AS ended
  FROM stays s JOIN w ON w.house_id = s.house_id, t
),
m AS (SELECT *, unnest(range(a, CASE WHEN ended THEN z ELSE latest END + 1)) AS m FROM s)
SELECT state, CAST(m // 12 * 100 + m % 12 + 1 AS INTEGER) AS month, count(*) AS n_active, count(*) FILTER (WHERE stay = 0 AND a = m) AS n_new,
       count(*) FILTER (WHERE stay > 0 AND a = m) AS n_returned, count(*) FILTER (WHERE ended AND z = m) AS n_left
FROM m GROUP BY state, m
"""
