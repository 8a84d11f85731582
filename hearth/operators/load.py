"""Insert-only load of the model into stored tables, in batch order.

All batches not yet loaded go through together, in dependency order: the
winner log (the rows that become their house's earliest-arrival row at their
batch), states, cities, price tiers, properties, property details, then one
commit marker per batch.  What a batch brings is decided by its place in the
order of batches, so the tables end as if each had been loaded on its own, and
the number of Spark jobs does not grow with the number of batches.

Every append first anti-joins the stored table on its natural key, and a log
counts only once its batches are committed, so rerunning a batch, or resuming
after a stop at any step, adds nothing.  Each step reads back what the previous
step wrote, never a lazy plan over a table it appends to afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.text import key_text
from hearth.operators.clean import PARSED_FIELDS, earliest_per_key, is_complete
from hearth.operators.model import MODEL_SCHEMAS, PRICE_TIERS, PROPERTIES_SCHEMA, TIERS_SCHEMA, Model, assign_price_tier, numbered, winner_changes
from hearth.session import path_exists

WINNERS_SCHEMA = (
    "house_id string, seq bigint, street string, city string, state string, zip_code string, "
    "bedrooms int, bathrooms int, sqft int, price int, batch_id bigint"
)
COMMITS_SCHEMA = "batch_id bigint, winners string"


class ModelLoader:
    """Loads parsed staging rows into the five model tables under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def read(self, name: str) -> DataFrame:
        schema = {**MODEL_SCHEMAS, "commits": COMMITS_SCHEMA}[name]
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def create_tables(self) -> None:
        """Create every table that is missing; existing tables are left as they are."""
        for name, schema in {**MODEL_SCHEMAS, "commits": COMMITS_SCHEMA}.items():
            if not path_exists(self.spark, self.path(name)):
                self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))

    def seed_tiers(self) -> None:
        """Insert the price bands, only while the tier table is empty."""
        if self.read("price_tiers").limit(1).count() == 0:
            self._append("price_tiers", self.spark.createDataFrame(PRICE_TIERS, TIERS_SCHEMA))

    def committed_batches(self) -> set[int]:
        return {r.batch_id for r in self.read("commits").select("batch_id").distinct().collect()}

    def model(self) -> Model:
        return Model(*(self.read(n) for n in MODEL_SCHEMAS))

    def properties_at(self, batch: int) -> DataFrame:
        """The properties as the load of ``batch`` left them."""
        return self.properties_by_batch().filter(F.col("batch_id") <= batch).drop("batch_id")

    def properties_by_batch(self) -> DataFrame:
        """The properties, each with the ``batch_id`` that brought it."""
        return self.spark.read.schema(f"{PROPERTIES_SCHEMA}, batch_id bigint").parquet(self.path("properties"))

    def load(self, parsed: DataFrame, batches: list[int] | None = None) -> Model:
        """Load ``parsed`` (with ``batch_id``) as if batch by batch in ascending order.

        ``batches`` defaults to every batch id present.  Committed batches
        are skipped, so a later call with more batches loads only the new
        ones.
        """
        self.create_tables()
        self.seed_tiers()
        if batches is None:
            batches = [r.batch_id for r in parsed.select("batch_id").distinct().collect()]
        done = self.committed_batches()
        pending = sorted(b for b in batches if b not in done)
        if pending:
            self.load_batches(parsed, pending)
        return self.model()

    def _log(self, without: list[int]) -> DataFrame | None:
        """The winner log of the committed batches other than ``without``: house_id, seq, batch_id."""
        commits = self.read("commits").filter(~F.col("batch_id").isin(without))
        places = [r.winners for r in commits.select("winners").distinct().collect()]
        if not places:
            return None
        log = self.spark.read.schema(WINNERS_SCHEMA).parquet(*places)
        return log.filter(~F.col("batch_id").isin(without)).select("house_id", "seq", "batch_id")

    def load_batch(self, parsed: DataFrame, batch: int) -> None:
        """Load one batch; the tables must exist with the bands seeded, as :meth:`load` leaves them."""
        self.load_batches(parsed, [batch])

    def load_batches(self, parsed: DataFrame, batches: list[int]) -> None:
        """Load several batches at once; the tables must exist with the bands seeded, as :meth:`load` leaves them."""
        cols = [f.split()[0] for f in WINNERS_SCHEMA.split(", ")]
        rows = parsed.filter(F.col("batch_id").isin(batches) & F.col("house_id").isNotNull()).select(*cols)
        log = self._log(without=batches)
        if log is not None:
            rows = rows.unionByName(log, allowMissingColumns=True)
        place = self.path(f"winners/{uuid.uuid4().hex}")
        winner_changes(rows).filter(F.col("batch_id").isin(batches)).select(*cols).write.parquet(place)
        entered = (
            self.spark.read.schema(WINNERS_SCHEMA).parquet(place)
            .filter(is_complete())
            .withColumn("state_key", key_text("state"))
            .withColumn("city_key", key_text("city"))
        )

        # States: new keys numbered after the current maximum, by the batch that first has them, then by key.
        states = self.read("states")
        new_states = (
            entered.groupBy("state_key")
            .agg(F.min(F.struct("batch_id", F.rtrim("state").alias("state"))).alias("first"))
            .select("state_key", "first.*")
            .join(states.select(key_text("state").alias("state_key")), "state_key", "left_anti")
        )
        new_states = numbered(
            new_states, "state_id", ["batch_id", "state_key"], [F.col("batch_id"), F.left("state_key", F.lit(1))], _largest(states, "state_id")
        )
        self._append("states", new_states.select("state_id", "state"))
        states = self.read("states").select("state_id", key_text("state").alias("state_key"))

        # Cities: the key is (city key, state id), numbered likewise.
        cities = self.read("cities")
        new_cities = (
            entered.join(states, "state_key")
            .groupBy("city_key", "state_id")
            .agg(F.min(F.struct("batch_id", F.rtrim("city").alias("city"))).alias("first"))
            .select("city_key", "state_id", "first.*")
            .join(cities.select(key_text("city").alias("city_key"), "state_id"), ["city_key", "state_id"], "left_anti")
        )
        new_cities = numbered(
            new_cities, "city_id", ["batch_id", "city_key", "state_id"], [F.col("batch_id"), F.left("city_key", F.lit(2))], _largest(cities, "city_id")
        )
        self._append("cities", new_cities.select("city_id", "city", "state_id"))
        cities = self.read("cities").select("city_id", key_text("city").alias("city_key"), "state_id")

        # Properties: unseen house ids, from their first clean row that is priced inside a band.
        banded = assign_price_tier(entered, self.read("price_tiers"))
        priced = earliest_per_key(banded, ["house_id"], "batch_id", [c for c in banded.columns if c not in ("seq", "tier", "min_price", "max_price")])
        new_props = (
            priced.join(self.read("properties").select("house_id"), "house_id", "left_anti")
            .join(states, "state_key")
            .join(cities, ["city_key", "state_id"])
            .select(
                "house_id",
                F.col("price").cast("double").alias("price"),
                F.col("sqft").cast("double").alias("sqft"),
                "state_id",
                "city_id",
                "tier_id",
                "street",
                "batch_id",
            )
        )
        self._append("properties", new_props)

        # Details: the same rows, where sqft equals the stored sqft, for ids without details.
        props = self.read("properties").select("house_id", F.col("sqft").alias("_stored_sqft"))
        new_details = (
            priced.join(props, "house_id")
            .filter(F.col("sqft").cast("double") == F.col("_stored_sqft"))
            .join(self.read("property_details").select("house_id"), "house_id", "left_anti")
            .select("bedrooms", "bathrooms", "house_id")
        )
        self._append("property_details", new_details)
        self._append("commits", self.spark.createDataFrame([(b, place) for b in batches], COMMITS_SCHEMA).coalesce(1))


def _largest(table: DataFrame, id_col: str) -> int:
    """The largest id given so far, 0 in an empty table."""
    return table.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
