"""Jobs that carry data through the whole engine: crawled pages to the model, and the model to the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import crawl as K
from hearth.operators import geo as G
from hearth.operators import reports as R
from hearth.operators.clean import clean_staging, parse_listing_fields
from hearth.operators.load import ModelLoader
from hearth.operators.model import wide_listings
from hearth.plans.common import wide_view
from hearth.plans.crawl import LISTING_ROWS_SCHEMA, append_staged_cards
from hearth.session import new_location, path_exists, shared_root
from hearth.sources.tables import read_table

PUBLISHED = "run bigint, report string, n_rows bigint, location string"
CLEAN_TABLES = "n_batches bigint, location string"


def published_tables(spark: SparkSession, store: str) -> DataFrame:
    """Where the dashboard finds its tables now: report, n_rows and location of the latest complete run."""
    path = f"{store}/published"
    if not path_exists(spark, path):
        return spark.createDataFrame([], PUBLISHED).drop("run")
    runs = spark.read.schema(PUBLISHED).parquet(path)
    return runs.join(runs.agg(F.max("run").alias("run")), "run").select("report", "n_rows", "location")


def publish_dashboard(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the model once and write the ten tables that the dashboard reads; returns where they are.

    Every run writes tables of its own.  They replace the former ones together, when
    the run is entered in the list at ``store``, so that readers never see a mixture
    of two loads.  By default all runs share one store.
    """
    store = (store or f"{shared_root(spark)}/hearth/dashboard").rstrip("/")
    places = {"build_wide_listings": _written(wide_view(spark, root), "dashboard/build_wide_listings")}
    wide = spark.read.parquet(places["build_wide_listings"])
    geocoded = spark.read.parquet(_written(G.geocode_listings(G.wide_addresses(wide), read_table(spark, root, "geocode_cache")), "dashboard/geocoded"))
    reports = {
        "tier_distribution": R.tier_distribution(wide),
        "average_price_sqft": R.average_price_sqft(wide),
        "top_cities_by_price": R.top_cities_by_price(wide),
        "city_tier_share": R.city_tier_share(wide),
        "bedroom_profile": R.bedroom_profile(wide),
        "price_bounds": R.price_bounds(wide),
        "filter_options": R.filter_options(wide),
        "map_points": G.map_points(geocoded),
        "map_center": G.map_center(geocoded),
    }
    places |= {name: _written(table, f"dashboard/{name}") for name, table in reports.items()}
    path = f"{store}/published"
    run = spark.read.schema(PUBLISHED).parquet(path).agg(F.coalesce(F.max("run"), F.lit(0))).first()[0] + 1 if path_exists(spark, path) else 1
    rows = [(run, name, spark.read.parquet(place).count(), place) for name, place in places.items()]
    spark.createDataFrame(rows, PUBLISHED).coalesce(1).write.mode("append").parquet(path)
    return spark.createDataFrame([row[1:] for row in rows], PUBLISHED.split(", ", 1)[1])


def _written(table: DataFrame, kind: str) -> str:
    """Write a table to a new location, and return that."""
    location = new_location(table.sparkSession, kind)
    table.write.mode("errorifexists").parquet(location)
    return location


def crawl_to_model(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Stage, clean and load the crawl runs not yet loaded; returns the wide view of all loaded ones.

    ``location`` holds the staging table, the clean listing tables and the model; by
    default a new one is started.  The model's list of loaded batches also tells
    which runs are staged and cleaned, each crawl run being one batch: a rerun reads no page of
    a loaded run, and a run that stopped on the way is finished without a row twice.
    """
    location = (location or new_location(spark, "crawl-model")).rstrip("/")
    loader = ModelLoader(spark, f"{location}/model")
    loader.create_tables()
    loader.seed_tiers()
    done = loader.committed_batches()
    pages = read_table(spark, root, "page_fetches")
    new = sorted(r.crawl_id for r in pages.select("crawl_id").distinct().collect() if r.crawl_id not in done)
    if new:
        cards = K.staging_rows(K.ingest_cards(pages.filter(F.col("crawl_id").isin(new))))
        staged = append_staged_cards(spark, cards, f"{location}/raw_listings", LISTING_ROWS_SCHEMA)
        parsed = parse_listing_fields(staged, ("batch_id",))
        clean = _written(clean_staging(parsed), "clean_listings")
        loader.load(parsed, new)
        table = spark.createDataFrame([(len(done) + len(new), clean)], CLEAN_TABLES)
        table.write.mode("append").parquet(f"{location}/clean_listings")
    return wide_listings(loader.model())


def clean_crawled_listings(spark: SparkSession, location: str) -> DataFrame:
    """The clean listing table that the latest :func:`crawl_to_model` at ``location`` wrote."""
    latest = spark.read.schema(CLEAN_TABLES).parquet(f"{location}/clean_listings").orderBy(F.desc("n_batches")).first()
    return spark.read.parquet(latest.location)
