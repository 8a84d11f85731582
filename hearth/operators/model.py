"""The dimensional model: states, cities, price tiers, properties, property details.

Two ways to get the same five tables:

* :func:`model_tables` states the result of loading every batch in order as
  one lazy plan.  A house enters the model from the first batch at which
  its earliest-arrival row is complete and priced inside a tier band; a
  state or city key is numbered by the batch that first brings it, then by
  key.  Reports build on this plan, so Catalyst sees the whole pipeline and
  no intermediate table is written.
* :class:`ModelLoader` performs the load in batch order against stored
  tables, insert-only, idempotent per batch and restartable.  It is the
  operational job; tests check that it ends at the same tables.

Skew: per-house work starts with an aggregation to one row per
(house, batch), so a featured home seen on every page costs at most one row
per batch afterwards.  Dimensions are small (bounded by the number of real
places) and are joined without hints; adaptive execution broadcasts them
from their measured size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.text import key_text
from hearth.operators.clean import PARSED_FIELDS, earliest_per_key, is_complete

# The six price bands of the house-type dimension: id, name, inclusive bounds.
PRICE_TIERS = [
    (1, "Entry-level House", 0.0, 199999.0),
    (2, "Mid-tier House", 200000.0, 499999.0),
    (3, "Upper Mid-tier House", 500000.0, 999999.0),
    (4, "Luxury House", 1000000.0, 4999999.0),
    (5, "Ultra-Luxury House", 5000000.0, 19999999.0),
    (6, "Super-Luxury House", 20000000.0, 99000000.0),
]

STATES_SCHEMA = "state_id int, state string"
CITIES_SCHEMA = "city_id int, city string, state_id int"
TIERS_SCHEMA = "tier_id int, tier string, min_price double, max_price double"
PROPERTIES_SCHEMA = (
    "house_id string, price double, sqft double, state_id int, city_id int, tier_id int, street string"
)
DETAILS_SCHEMA = "bedrooms int, bathrooms int, house_id string"

MODEL_SCHEMAS = {
    "states": STATES_SCHEMA,
    "cities": CITIES_SCHEMA,
    "price_tiers": TIERS_SCHEMA,
    "properties": PROPERTIES_SCHEMA,
    "property_details": DETAILS_SCHEMA,
}


@dataclass
class Model:
    """The five model tables as DataFrames."""

    states: DataFrame
    cities: DataFrame
    price_tiers: DataFrame
    properties: DataFrame
    property_details: DataFrame
    wide: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def seed_price_tiers(spark: SparkSession) -> DataFrame:
    """The six tier bands as a DataFrame."""
    return spark.createDataFrame(PRICE_TIERS, TIERS_SCHEMA)


def assign_price_tier(df: DataFrame, tiers: DataFrame) -> DataFrame:
    """Attach the band with ``min_price <= price <= max_price``; rows in no band vanish.

    The tier table holds a handful of rows, so the band join is a broadcast
    nested-loop join costing a few comparisons per row.
    """
    t = F.broadcast(tiers.select("tier_id", "tier", "min_price", "max_price"))
    return df.join(t, (df["price"] >= t["min_price"]) & (df["price"] <= t["max_price"]), "inner")


def winner_changes(parsed: DataFrame) -> DataFrame:
    """Rows that become their house's earliest-arrival row at their batch.

    ``parsed`` carries ``batch_id`` and the parsed fields.  Loading batch b
    cleans all rows of batches up to b, so a house's winner at b is its
    lowest-``seq`` row among those batches.  The winner changes only at a
    batch holding a row with a lower ``seq`` than every earlier batch; those
    rows, one per (house, batch) at most, are returned.
    """
    cols = ["batch_id", "seq", *PARSED_FIELDS]
    per_batch = earliest_per_key(
        parsed.filter(F.col("house_id").isNotNull()).select(*cols), ["house_id", "batch_id"], "seq", cols
    )
    earlier = Window.partitionBy("house_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.min("seq").over(earlier)
    return per_batch.withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | (F.col("seq") < F.col("_prev"))
    ).drop("_prev")


def numbered(df: DataFrame, id_col: str, order: list[str], bucket: list[Column], start: int | Column = 0) -> DataFrame:
    """Number rows from ``start`` + 1 in ``order``.

    ``bucket`` cuts the rows into runs of that order.  Each run is numbered on its own,
    then moved behind the runs before it, so that only one row per run meets a single task.
    """
    names = [f"_b{i}" for i in range(len(bucket))]
    df = df.withColumns(dict(zip(names, bucket)))
    runs = df.groupBy(*names).agg(F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = F.row_number().over(Window.partitionBy(*names).orderBy(*order))
    placed = df.withColumn(id_col, own).join(runs.withColumn("_before", before), names)
    return placed.withColumn(id_col, (F.col(id_col) + F.col("_before") + start).cast("int")).drop(*names, "_size", "_before")


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("state_key", key_text("state")).withColumn("city_key", key_text("city"))


def model_tables(spark: SparkSession, parsed: DataFrame, materialize: bool = True) -> Model:
    """The model as loading every batch in ascending order leaves it.

    The complete winner changes feed the state, city and property branches;
    with ``materialize`` they are checkpointed once to the shared
    checkpoint folder (at most one row per house and batch), so the
    staging table is scanned and parsed once, not once per branch.
    """
    entered = _keyed(winner_changes(parsed).filter(is_complete()))
    if materialize:
        entered = entered.checkpoint()

    first_state = entered.groupBy("state_key").agg(
        F.min(F.struct("batch_id", F.rtrim("state").alias("spelling"))).alias("f")
    )
    states_keyed = first_state.select(
        F.row_number().over(Window.orderBy("f.batch_id", "state_key")).cast("int").alias("state_id"),
        F.col("f.spelling").alias("state"),
        "state_key",
    )

    first_city = (
        entered.join(states_keyed.select("state_key", "state_id"), "state_key")
        .groupBy("city_key", "state_id")
        .agg(F.min(F.struct("batch_id", F.rtrim("city").alias("spelling"))).alias("f"))
    )
    first_city = first_city.select("city_key", "state_id", "f.batch_id", F.col("f.spelling").alias("city"))
    cities_keyed = numbered(first_city, "city_id", ["batch_id", "city_key", "state_id"], [F.col("batch_id"), F.left("city_key", F.lit(2))])

    tiers = seed_price_tiers(spark)
    banded = assign_price_tier(entered, tiers)
    first_in_band = earliest_per_key(
        banded,
        ["house_id"],
        "batch_id",
        [
            "house_id",
            "batch_id",
            "street",
            "state_key",
            "city_key",
            "bedrooms",
            "bathrooms",
            "sqft",
            "price",
            "tier_id",
            "tier",
            "min_price",
            "max_price",
        ],
    )
    with_keys = first_in_band.join(states_keyed.select("state_key", "state_id"), "state_key").join(
        cities_keyed.select("city_key", "state_id", "city_id"), ["city_key", "state_id"]
    )
    properties = with_keys.select(
        "house_id",
        F.col("price").cast("double").alias("price"),
        F.col("sqft").cast("double").alias("sqft"),
        "state_id",
        "city_id",
        "tier_id",
        "street",
    )
    details = with_keys.select("bedrooms", "bathrooms", "house_id")
    states = states_keyed.drop("state_key")
    cities = cities_keyed.select("city_id", "city", "state_id")
    # Every loaded property has its detail row from the same clean row, so the
    # wide view needs no fact-to-detail join: only the two name lookups.
    wide = (
        with_keys.join(states, "state_id")
        .join(cities.select("city_id", "city"), "city_id")
        .select(
            "house_id",
            F.col("price").cast("double").alias("price"),
            F.col("sqft").cast("double").alias("sqft"),
            "street",
            "state",
            "city",
            "tier",
            "min_price",
            "max_price",
            "bedrooms",
            "bathrooms",
        )
    )
    return Model(
        states=states,
        cities=cities,
        price_tiers=tiers,
        properties=properties,
        property_details=details,
        wide=wide,
    )


def wide_listings(model: Model) -> DataFrame:
    """The fact joined to its state, city and tier (inner) and its details (left).

    The state is the spelling of the property's own ``state_id``.  The three
    dimensions are small and broadcast at runtime; the detail table has one
    row per house and joins on ``house_id``.  A model computed by
    :func:`model_tables` carries the same view without the joins.
    """
    p = model.properties
    s = model.states.select("state_id", "state")
    c = model.cities.select("city_id", "city")
    t = model.price_tiers.select("tier_id", "tier", "min_price", "max_price")
    d = model.property_details.select("house_id", "bedrooms", "bathrooms")
    return (
        p.join(s, "state_id")
        .join(c, "city_id")
        .join(F.broadcast(t), "tier_id")
        .join(d, "house_id", "left")
        .select(
            "house_id",
            "price",
            "sqft",
            "street",
            "state",
            "city",
            "tier",
            "min_price",
            "max_price",
            "bedrooms",
            "bathrooms",
        )
    )


def _violations(table: str, rule: str, breaches: DataFrame) -> DataFrame:
    """Sum the breach weights ``w`` of one rule into a (table_name, rule, n_rows) row."""
    return breaches.agg(F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("n_rows")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "n_rows"
    )


def _row_breaches(table: str, df: DataFrame, required: list[str], longest: dict[str, int]) -> DataFrame:
    """The not-null and length rules of one table, counted in one pass over it."""
    rules = {f"not_null:{c}": F.col(c).isNull() for c in required} | {f"length:{c}": F.length(c) > n for c, n in longest.items()}
    counts = df.agg(*(F.count_if(breach).alias(f"_{i}") for i, breach in enumerate(rules.values())))
    entries = (F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(f"_{i}").alias("n_rows")) for i, rule in enumerate(rules))
    return counts.select(F.inline(F.array(*entries)))


def _pk_breaches(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row, as weights."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("w"))
    return counted.filter(F.col(key).isNull() | (F.col("w") > 1)).select("w")


def _fk_breaches(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows with a non-null key that the parent lacks."""
    keys = parent.select(F.col(parent_key).alias(key)).distinct()
    return child.filter(F.col(key).isNotNull()).join(keys, key, "left_anti").select(F.lit(1).alias("w"))


def constraint_violations(model: Model) -> DataFrame:
    """Rows breaching the declared keys, foreign keys, not-null and length rules.

    One row per (table_name, rule) of the fixed rule list, zero counts
    included.
    """
    s, c, t, p, d = (
        model.states,
        model.cities,
        model.price_tiers,
        model.properties,
        model.property_details,
    )

    keys = [
        ("states", "primary_key", _pk_breaches(s, "state_id")),
        ("cities", "primary_key", _pk_breaches(c, "city_id")),
        ("cities", "foreign_key:state_id", _fk_breaches(c, "state_id", s, "state_id")),
        ("price_tiers", "primary_key", _pk_breaches(t, "tier_id")),
        ("properties", "primary_key", _pk_breaches(p, "house_id")),
        ("properties", "foreign_key:city_id", _fk_breaches(p, "city_id", c, "city_id")),
        ("properties", "foreign_key:tier_id", _fk_breaches(p, "tier_id", t, "tier_id")),
        ("property_details", "foreign_key:house_id", _fk_breaches(d, "house_id", p, "house_id")),
    ]
    rows = [
        _row_breaches("states", s, ["state"], {"state": 100}),
        _row_breaches("cities", c, ["city"], {"city": 100}),
        _row_breaches("price_tiers", t, ["tier"], {"tier": 50}),
        _row_breaches("properties", p, ["price", "sqft"], {"house_id": 10, "street": 200}),
        _row_breaches("property_details", d, ["bedrooms", "bathrooms"], {"house_id": 10}),
    ]
    return reduce(DataFrame.unionByName, rows + [_violations(*key) for key in keys])


def _model_sql() -> dict[str, str]:
    from hearth.operators.clean import PARSED_FIELDS, PARSED_LISTINGS_SQL

    complete = " AND ".join(f"{c} IS NOT NULL" for c in PARSED_FIELDS)
    tiers = ", ".join(f"({i}, '{n}', {lo}, {hi})" for i, n, lo, hi in PRICE_TIERS)
    # The load as defined: every batch b cleans all rows of batches up to b.
    base = f"""
WITH parsed AS ({PARSED_LISTINGS_SQL}),
batches AS (SELECT DISTINCT batch_id AS b FROM raw_listings),
prefix AS (SELECT p.*, batches.b FROM parsed p JOIN batches ON p.batch_id <= batches.b WHERE p.house_id IS NOT NULL),
clean_b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY b, house_id ORDER BY seq) AS rn FROM prefix)
  WHERE rn = 1 AND {complete}
),
keyed AS (SELECT *, lower(rtrim(state)) AS sk, lower(rtrim(city)) AS ck FROM clean_b),
state_first AS (SELECT sk, min(b) AS b0 FROM keyed GROUP BY sk),
states AS (
  SELECT CAST(row_number() OVER (ORDER BY f.b0, f.sk) AS INTEGER) AS state_id,
         (SELECT min(rtrim(k.state)) FROM keyed k WHERE k.sk = f.sk AND k.b = f.b0) AS state, f.sk
  FROM state_first f
),
city_rows AS (SELECT k.*, s.state_id FROM keyed k JOIN states s ON k.sk = s.sk),
city_first AS (SELECT ck, state_id, min(b) AS b0 FROM city_rows GROUP BY ck, state_id),
cities AS (
  SELECT CAST(row_number() OVER (ORDER BY f.b0, f.ck, f.state_id) AS INTEGER) AS city_id,
         (SELECT min(rtrim(c.city)) FROM city_rows c WHERE c.ck = f.ck AND c.state_id = f.state_id AND c.b = f.b0) AS city,
         f.state_id, f.ck
  FROM city_first f
),
price_tiers AS (
  SELECT CAST(t.tier_id AS INTEGER) AS tier_id, t.tier, CAST(t.min_price AS DOUBLE) AS min_price, CAST(t.max_price AS DOUBLE) AS max_price
  FROM (VALUES {tiers}) AS t(tier_id, tier, min_price, max_price)
),
banded AS (
  SELECT k.*, t.tier_id, row_number() OVER (PARTITION BY k.house_id ORDER BY k.b) AS first_in_band
  FROM keyed k JOIN price_tiers t ON k.price BETWEEN t.min_price AND t.max_price
),
entered AS (SELECT * FROM banded WHERE first_in_band = 1),
properties AS (
  SELECT e.house_id, CAST(e.price AS DOUBLE) AS price, CAST(e.sqft AS DOUBLE) AS sqft, s.state_id, c.city_id,
         e.tier_id, e.street, e.bedrooms, e.bathrooms
  FROM entered e JOIN states s ON e.sk = s.sk JOIN cities c ON c.ck = e.ck AND c.state_id = s.state_id
),
wide AS (
  SELECT p.house_id, p.price, p.sqft, p.street, s.state, c.city, t.tier, t.min_price, t.max_price,
         p.bedrooms, p.bathrooms
  FROM properties p JOIN states s ON p.state_id = s.state_id JOIN cities c ON p.city_id = c.city_id
  JOIN price_tiers t ON p.tier_id = t.tier_id
)
"""
    return {
        "load_states": base + "SELECT state_id, state FROM states",
        "load_cities": base + "SELECT city_id, city, state_id FROM cities",
        "load_model": base + "SELECT house_id, price, sqft, state_id, city_id, tier_id, street FROM properties",
        "load_property_details": base + "SELECT house_id, bedrooms, bathrooms FROM properties",
        "build_wide_listings": base + "SELECT * FROM wide",
        "_base": base,
    }


# Reference SQL of the loaded model, stated per batch as the load defines it.
MODEL_SQL = _model_sql()
WIDE_LISTINGS_SQL = MODEL_SQL["build_wide_listings"]
