"""Listing history that the insert-only model discards: prices over time, freshness, versions.

All per-house work is an aggregation (partial before the shuffle) or goes
through :mod:`hearth.operators.ordered`, so a house seen on every page
never lands in a single task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.operators.clean import PARSED_FIELDS, earliest_per_key, is_complete
from hearth.operators.ordered import previous_in_order, seq_bucket
from hearth.operators.trends import monthly_prices
from hearth.session import path_exists


def listing_price_history(parsed: DataFrame) -> DataFrame:
    """Per (house, batch): observations, first crawl time, earliest non-null price and the price range.

    ``parsed`` needs ``batch_id`` and ``crawled_at``.
    """
    rows = parsed.filter(F.col("house_id").isNotNull())
    priced = F.when(F.col("price").isNotNull(), F.struct("seq", "price"))
    return rows.groupBy("house_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("crawled_at").alias("first_seen_at"),
        F.min(priced)["price"].alias("price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def price_changes(parsed: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Every change of a house's parsed price between consecutive priced rows in ``seq`` order."""
    rows = parsed.filter(F.col("house_id").isNotNull() & F.col("price").isNotNull()).select(
        "house_id", "seq", "crawled_at", "price"
    )
    with_prev = previous_in_order(rows, ["house_id"], ["seq"], ["price"], seq_bucket("seq", bucket_width))
    changed = with_prev.filter(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
    return changed.select(
        "house_id",
        "seq",
        "crawled_at",
        F.col("prev_price").alias("old_price"),
        F.col("price").alias("new_price"),
        F.when(
            F.col("prev_price") != 0,
            F.lit(100.0) * (F.col("price").cast("double") - F.col("prev_price")) / F.col("prev_price"),
        ).alias("change_pct"),
    )


def new_listings_per_batch(parsed: DataFrame) -> DataFrame:
    """Per batch: rows staged, distinct house ids seen, and house ids seen for the first time."""
    n_rows = parsed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
    seen = parsed.filter(F.col("house_id").isNotNull()).select("batch_id", "house_id").distinct()
    n_listings = seen.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_listings"))
    first = seen.groupBy("house_id").agg(F.min("batch_id").alias("batch_id"))
    n_new = first.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_new"))
    zero = F.lit(0).cast("bigint")
    return (
        n_rows.join(n_listings, "batch_id", "left")
        .join(n_new, "batch_id", "left")
        .select(
            "batch_id",
            "n_rows",
            F.coalesce("n_listings", zero).alias("n_listings"),
            F.coalesce("n_new", zero).alias("n_new"),
        )
    )


def stale_listings(parsed: DataFrame, days: int = 60) -> DataFrame:
    """Houses whose latest crawl is more than ``days`` before the latest crawl of the table."""
    latest = parsed.agg(F.max("crawled_at").alias("_t")).withColumn("_k", F.lit(1))
    per_house = (
        parsed.filter(F.col("house_id").isNotNull())
        .groupBy("house_id")
        .agg(F.max(F.struct("crawled_at", "seq")).alias("m"), F.count(F.lit(1)).alias("n_obs"))
        .withColumn("_k", F.lit(1))
    )
    # The latest-crawl table has exactly one row.
    joined = per_house.join(F.broadcast(latest), "_k")
    cutoff = F.col("_t") - F.make_interval(days=F.lit(days))
    return joined.filter(F.col("m.crawled_at") < cutoff).select(
        "house_id",
        F.col("m.crawled_at").alias("last_seen_at"),
        F.col("m.seq").alias("last_seq"),
        "n_obs",
    )


def batch_clean_rows(parsed: DataFrame) -> DataFrame:
    """Each batch cleaned on its own: earliest row per (batch, house), then the completeness filter."""
    cols = ["batch_id", "seq", *PARSED_FIELDS]
    first = earliest_per_key(parsed.select(*cols), ["batch_id", "house_id"], "seq", cols)
    return first.filter(is_complete())


class PriceHistory:
    """A stored, versioned history of clean prices, merged in batch order.

    Only changes are stored: a batch adds the houses whose price differs from
    their current one.  A batch counts once its entry in the list of merged
    batches is written; what a stopped merge left behind is never read.
    """

    CHANGES = "house_id string, price int, batch_id bigint"
    MERGED = "batch_id bigint, location string"

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def merged(self) -> dict[int, str]:
        """Where the changes of each merged batch lie."""
        path = f"{self.location}/merged"
        return dict(map(tuple, self.spark.read.schema(self.MERGED).parquet(path).collect())) if path_exists(self.spark, path) else {}

    def changes(self) -> DataFrame:
        places = sorted(set(self.merged().values()))
        return self.spark.read.schema(self.CHANGES).parquet(*places) if places else self.spark.createDataFrame([], self.CHANGES)

    def merge(self, parsed: DataFrame) -> None:
        """Merge every batch of ``parsed`` that is not yet merged, as if one by one in ascending order.

        A clean row is a change if its price differs from that of the house's clean
        row before it, which is in another new batch or, for the first, already stored.
        """
        done = self.merged()
        batches = sorted(r.batch_id for r in parsed.select("batch_id").distinct().collect() if r.batch_id not in done)
        if batches and done and batches[0] < max(done):
            raise ValueError(f"batch {batches[0]} is older than merged batch {max(done)}")
        if not batches:
            return
        rows = batch_clean_rows(parsed.filter(F.col("batch_id").isin(batches))).select("house_id", "price", "batch_id")
        before = F.lag("price").over(Window.partitionBy("house_id").orderBy("batch_id"))
        current = self.changes().groupBy("house_id").agg(F.max_by("price", "batch_id").alias("_current"))
        changed = rows.withColumn("_before", before).join(current, "house_id", "left").filter(~F.col("price").eqNullSafe(F.coalesce("_before", "_current")))
        place = f"{self.location}/changes/{uuid.uuid4().hex}"
        changed.select("house_id", "price", "batch_id").write.parquet(place)
        merged = self.spark.createDataFrame([(batch, place) for batch in batches], self.MERGED)
        merged.coalesce(1).write.mode("append").parquet(f"{self.location}/merged")

    def versions(self) -> DataFrame:
        """One row per version: house_id, price, the batches it is valid from and to (NULL while current), is_current."""
        closed = F.lead("batch_id").over(Window.partitionBy("house_id").orderBy("batch_id"))
        return self.changes().select(
            "house_id", "price", F.col("batch_id").alias("valid_from_batch"), closed.alias("valid_to_batch"), closed.isNull().alias("is_current")
        )


def _history_sql() -> dict[str, str]:
    from hearth.operators.clean import PARSED_LISTINGS_SQL

    parsed = f"({PARSED_LISTINGS_SQL})"
    return {
        "listing_price_history": f"""
SELECT house_id, batch_id, count(*) AS n_obs, min(crawled_at) AS first_seen_at,
       arg_min(price, seq) FILTER (WHERE price IS NOT NULL) AS price, min(price) AS min_price, max(price) AS max_price
FROM {parsed} WHERE house_id IS NOT NULL GROUP BY house_id, batch_id
""",
        "new_listings_per_batch": f"""
WITH p AS {parsed},
seen AS (SELECT DISTINCT batch_id, house_id FROM p WHERE house_id IS NOT NULL),
first AS (SELECT house_id, min(batch_id) AS batch_id FROM seen GROUP BY house_id)
SELECT r.batch_id, r.n_rows, coalesce(l.n, 0) AS n_listings, coalesce(f.n, 0) AS n_new
FROM (SELECT batch_id, count(*) AS n_rows FROM p GROUP BY batch_id) r
LEFT JOIN (SELECT batch_id, count(*) AS n FROM seen GROUP BY batch_id) l ON r.batch_id = l.batch_id
LEFT JOIN (SELECT batch_id, count(*) AS n FROM first GROUP BY batch_id) f ON r.batch_id = f.batch_id
""",
        "stale_listings": f"""
WITH p AS {parsed}, t AS (SELECT max(crawled_at) AS t FROM p)
SELECT house_id, max(crawled_at) AS last_seen_at, arg_max(seq, (crawled_at, seq)) AS last_seq, count(*) AS n_obs
FROM p WHERE house_id IS NOT NULL GROUP BY house_id
HAVING max(crawled_at) < (SELECT t FROM t) - INTERVAL 60 DAY
""",
        "price_changes": f"""
WITH p AS (SELECT house_id, seq, crawled_at, price FROM {parsed} WHERE house_id IS NOT NULL AND price IS NOT NULL),
l AS (SELECT *, lag(price) OVER (PARTITION BY house_id ORDER BY seq) AS old_price FROM p)
SELECT house_id, seq, crawled_at, old_price, price AS new_price,
       CASE WHEN old_price <> 0 THEN 100.0 * (price - old_price) / old_price END AS change_pct
FROM l WHERE old_price IS NOT NULL AND price <> old_price
""",
        "first_detail_links": "SELECT seq, links FROM (SELECT seq, links FROM raw_listings ORDER BY seq LIMIT 20) WHERE links IS NOT NULL",
    }


# Reference SQL of the listing history queries.
HISTORY_SQL = _history_sql()


def listing_days_on_market(parsed: DataFrame, newest: DataFrame) -> DataFrame:
    """Per house: first and last crawl, the days between them, and whether the newest batch still lists it.

    ``newest`` has one row with the highest ``batch_id`` of all staging rows.
    """
    seen = parsed.filter(F.col("house_id").isNotNull()).groupBy("house_id").agg(
        F.min("crawled_at").alias("first_seen_at"), F.max("crawled_at").alias("last_seen_at"), F.max("batch_id").alias("_batch")
    )
    days = F.datediff(F.to_date("last_seen_at"), F.to_date("first_seen_at"))
    return seen.join(F.broadcast(newest.select(F.col("batch_id").alias("_newest")))).select(
        "house_id", "first_seen_at", "last_seen_at", days.alias("days_on_market"), (F.col("_batch") == F.col("_newest")).alias("still_listed")
    )


def price_cut_summary(parsed: DataFrame, wide: DataFrame) -> DataFrame:
    """Per state, city and month (yyyymm): loaded houses with a price, how many cut it, and the median cut in percent.

    A house's price of a month is its last one there; it is compared with that of
    the latest earlier month that has one.
    """
    monthly = monthly_prices(parsed)
    before = F.lag("price").over(Window.partitionBy("house_id").orderBy("month"))
    cut = F.when(F.col("price") < F.col("_before"), 100 * (F.col("_before") - F.col("price")) / F.col("_before"))
    rows = monthly.withColumn("_before", before).withColumn("_cut", cut).join(wide.select("house_id", "state", "city"), "house_id")
    return rows.groupBy("state", "city", "month").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count("_cut").alias("n_cuts"),
        (F.count("_cut") / F.count(F.lit(1))).alias("cut_share"),
        F.percentile("_cut", 0.5).alias("median_cut_pct"),
    )
