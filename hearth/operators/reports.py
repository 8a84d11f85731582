"""Dashboard and report queries over the wide listing view.

Each report is a small aggregation over the wide view; the dashboard
variants apply :func:`filter_listings` first.  Filters are plain Column
predicates, so they reach the scans through Catalyst, and a selection of
'All' simply omits its predicate instead of expanding to a list of every
value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.model import PRICE_TIERS

ALL = "All"

# Pivot column of each price tier, for tier ids 1 to 6.
TIER_COLUMNS = ["entry_level", "mid_tier", "upper_mid_tier", "luxury", "ultra_luxury", "super_luxury"]

DEFAULT_LOW = 0.0
DEFAULT_HIGH = 99000000.0


def _selection(col: str, values: Sequence[str] | None, empty_means_all: bool) -> Column | None:
    """Predicate for one dropdown; None when it does not filter.

    'All' anywhere lifts the filter.  An empty (or missing) list matches
    nothing for the listing filters and everything for the price slider.
    """
    if values is None or len(values) == 0:
        return None if empty_means_all else F.lit(False)
    if ALL in values:
        return None
    return F.col(col).isin(list(values))


def _and(preds: list[Column | None]) -> Column | None:
    out = None
    for p in preds:
        if p is not None:
            out = p if out is None else out & p
    return out


def filter_listings(
    wide: DataFrame,
    states: Sequence[str] | None = (ALL,),
    cities: Sequence[str] | None = (ALL,),
    low: float = DEFAULT_LOW,
    high: float = DEFAULT_HIGH,
) -> DataFrame:
    """Wide rows with state in ``states``, city in ``cities`` and ``low <= price <= high``."""
    pred = _and(
        [
            _selection("state", states, empty_means_all=False),
            _selection("city", cities, empty_means_all=False),
            F.col("price").between(F.lit(float(low)), F.lit(float(high))),
        ]
    )
    return wide.filter(pred)


def tier_distribution(wide: DataFrame) -> DataFrame:
    """Houses per tier, each tier's percent of all houses, and the total; by count ascending."""
    counts = wide.groupBy("tier").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per tier reaches this window.
    total = F.sum("n").over(Window.partitionBy())
    return (
        counts.withColumn("total", total)
        .withColumn("pct", F.lit(100.0) * F.col("n") / F.col("total"))
        .select("tier", "n", "pct", "total")
        .orderBy("n", "tier")
    )


def average_price_sqft(wide: DataFrame) -> DataFrame:
    """Mean price and mean living area; NULL on an empty input."""
    return wide.agg(F.avg("price").alias("avg_price"), F.avg("sqft").alias("avg_sqft"))


def bedroom_profile(wide: DataFrame, below: int | None = 10) -> DataFrame:
    """Mean price and area per bedroom count; houses without details are left out.

    ``below`` caps the bedroom count (exclusive); None removes the cap.
    """
    kept = wide.filter(F.col("bedrooms").isNotNull())
    if below is not None:
        kept = kept.filter(F.col("bedrooms") < below)
    return (
        kept.groupBy("bedrooms")
        .agg(F.avg("price").alias("avg_price"), F.avg("sqft").alias("avg_sqft"))
        .orderBy("bedrooms")
    )


def city_tier_counts(wide: DataFrame) -> DataFrame:
    """Houses per city name and tier; same-named cities of different states merge."""
    return (
        wide.groupBy("city", "tier")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("city"), F.col("n").desc(), F.col("tier"))
    )


def city_tier_share(wide: DataFrame) -> DataFrame:
    """Each tier's percent of its city's houses."""
    counts = wide.groupBy("city", "tier").agg(F.count(F.lit(1)).alias("n"))
    city_total = F.sum("n").over(Window.partitionBy("city"))
    return counts.withColumn("pct", F.lit(100.0) * F.col("n") / city_total).select(
        "city", "tier", "n", "pct"
    )


def city_tier_pivot(share: DataFrame) -> DataFrame:
    """City by tier matrix of shares, one column per tier, missing cells 0.

    Conditional sums in one aggregation instead of a pivot: the tier list is
    fixed, so no extra job is needed to discover the pivot values.
    """
    cells = [
        F.coalesce(F.sum(F.when(F.col("tier") == name, F.col("pct"))), F.lit(0.0)).alias(col)
        for (_, name, _, _), col in zip(PRICE_TIERS, TIER_COLUMNS)
    ]
    return share.groupBy("city").agg(*cells)


def price_bounds(
    wide: DataFrame, states: Sequence[str] | None = None, cities: Sequence[str] | None = None
) -> DataFrame:
    """Lowest and highest price of a selection; a missing, empty or 'All' list does not filter."""
    pred = _and(
        [
            _selection("state", states, empty_means_all=True),
            _selection("city", cities, empty_means_all=True),
        ]
    )
    kept = wide if pred is None else wide.filter(pred)
    return kept.agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def filter_options(wide: DataFrame, states: Sequence[str] | None = (ALL,)) -> DataFrame:
    """Every distinct state, plus the distinct cities of the chosen states."""
    state_rows = wide.select(F.lit("state").alias("kind"), F.col("state").alias("value")).distinct()
    pred = _selection("state", states, empty_means_all=False)
    chosen = wide if pred is None else wide.filter(pred)
    city_rows = chosen.select(F.lit("city").alias("kind"), F.col("city").alias("value")).distinct()
    return state_rows.unionByName(city_rows)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: its Spark SQL type name, non-null count and the row count, in one pass."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_n"), *(F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(df.columns))
    )
    entries = F.array(
        *(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("dtype"),
                F.col(f"_c{i}").alias("non_null"),
                F.col("_n").alias("n_rows"),
            )
            for i, f in enumerate(df.schema.fields)
        )
    )
    return counts.select(F.inline(entries))


def top_cities_by_price(wide: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` city names with the highest mean price, ties by name; in dollars and millions."""
    return (
        wide.groupBy("city")
        .agg(F.avg("price").alias("avg_price"))
        .orderBy(F.col("avg_price").desc(), F.col("city").asc())
        .limit(k)
        .withColumn("avg_price_millions", F.col("avg_price") / F.lit(1000000.0))
    )


def _price_per_sqft() -> Column:
    return F.avg(F.when(F.col("sqft") > 0, F.col("price") / F.col("sqft")))


def market_summary_by_state(wide: DataFrame) -> DataFrame:
    """Per state: count, price range and means, mean area, mean price per square foot."""
    return wide.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("sqft").alias("avg_sqft"),
        _price_per_sqft().alias("avg_price_per_sqft"),
    )


def price_per_sqft_by_city(wide: DataFrame) -> DataFrame:
    """Per (state, city): count, exact median price, mean price per square foot.

    The exact median keeps a value-to-count map per group, so its memory
    is bounded by the distinct prices of a city, not by its rows.
    """
    return wide.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.median("price").cast("double").alias("median_price"),
        _price_per_sqft().alias("avg_price_per_sqft"),
    )


def _reports_sql() -> dict[str, str]:
    from hearth.operators.model import MODEL_SQL

    base = MODEL_SQL["_base"]
    pivot = ", ".join(
        f"coalesce(sum(CASE WHEN tier = '{name}' THEN pct END), 0.0) AS {col}"
        for (_, name, _, _), col in zip(PRICE_TIERS, TIER_COLUMNS)
    )
    share = (
        "SELECT city, tier, n, 100.0 * n / sum(n) OVER (PARTITION BY city) AS pct "
        "FROM (SELECT city, tier, count(*) AS n FROM wide GROUP BY city, tier)"
    )
    ppsf = "avg(CASE WHEN sqft > 0 THEN price / sqft END)"
    return {
        "tier_distribution": base
        + "SELECT tier, n, 100.0 * n / total AS pct, total FROM "
        "(SELECT tier, count(*) AS n, sum(count(*)) OVER () AS total FROM wide GROUP BY tier)",
        "average_price_sqft": base + "SELECT avg(price) AS avg_price, avg(sqft) AS avg_sqft FROM wide",
        "bedroom_profile": base
        + "SELECT bedrooms, avg(price) AS avg_price, avg(sqft) AS avg_sqft FROM wide "
        "WHERE bedrooms IS NOT NULL AND bedrooms < 10 GROUP BY bedrooms",
        "city_tier_counts": base + "SELECT city, tier, count(*) AS n FROM wide GROUP BY city, tier",
        "city_tier_share": base + share,
        "city_tier_pivot": base + f"SELECT city, {pivot} FROM ({share}) GROUP BY city",
        "price_bounds": base + "SELECT min(price) AS min_price, max(price) AS max_price FROM wide",
        "filter_options": base
        + "SELECT DISTINCT 'state' AS kind, state AS value FROM wide UNION ALL "
        "SELECT DISTINCT 'city' AS kind, city AS value FROM wide",
        "top_cities_by_price": base
        + "SELECT city, avg(price) AS avg_price, avg(price) / 1000000.0 AS avg_price_millions FROM wide "
        "GROUP BY city ORDER BY avg_price DESC, city ASC LIMIT 5",
        "market_summary_by_state": base
        + f"SELECT state, count(*) AS n_listings, avg(price) AS avg_price, min(price) AS min_price, "
        f"max(price) AS max_price, avg(sqft) AS avg_sqft, {ppsf} AS avg_price_per_sqft FROM wide GROUP BY state",
        "price_per_sqft_by_city": base
        + f"SELECT state, city, count(*) AS n_listings, CAST(median(price) AS DOUBLE) AS median_price, "
        f"{ppsf} AS avg_price_per_sqft FROM wide GROUP BY state, city",
        "filter_listings": base + "SELECT * FROM wide WHERE price BETWEEN 0 AND 99000000",
    }


# Reference SQL of the unfiltered reports over the wide view.
REPORTS_SQL = _reports_sql()
