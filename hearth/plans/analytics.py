"""Runnable listing analytics: history, geocoding, snapshots, approximate counts, entities, prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import approx as X
from hearth.operators import comparables as C
from hearth.operators import geo as G
from hearth.operators import history as H
from hearth.operators import pricing as P
from hearth.operators import profiles
from hearth.operators import supply as S
from hearth.operators import trends as T
from hearth.operators.clean import clean_staging
from hearth.operators.crawl import ingest_detail_pages
from hearth.operators.entity import address_entity_resolution as resolve_entities
from hearth.operators.load import ModelLoader
from hearth.operators.model import assign_price_tier, model_tables, seed_price_tiers
from hearth.operators.snapshots import SnapshotStore
from hearth.plans.common import loaded_model, parsed_listings, wide_view
from hearth.plans.crawl import stage_crawled_listings
from hearth.session import new_location, shared_root
from hearth.sources.tables import read_table


def listing_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Observed asking price of each listing in each load batch."""
    return H.listing_price_history(parsed_listings(spark, root, keep=("batch_id", "crawled_at")))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a listing's parsed price between consecutive observations."""
    return H.price_changes(parsed_listings(spark, root, keep=("crawled_at",)))


def new_listings_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct listings and first-seen listings per load batch."""
    return H.new_listings_per_batch(parsed_listings(spark, root, keep=("batch_id",)))


def stale_listings(spark: SparkSession, root: str, days: int = 60) -> DataFrame:
    """Listings not crawled in the ``days`` before the latest crawl."""
    return H.stale_listings(parsed_listings(spark, root, keep=("crawled_at",)), days)


def listing_days_on_market(spark: SparkSession, root: str) -> DataFrame:
    """Per house: days between its first and last crawl, and whether the newest batch still lists it."""
    newest = read_table(spark, root, "raw_listings").agg(F.max("batch_id").alias("batch_id"))
    return H.listing_days_on_market(parsed_listings(spark, root, keep=("batch_id", "crawled_at")), newest)


def price_cut_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per city and month: the share of listings whose asking price dropped, and the median cut."""
    return H.price_cut_summary(parsed_listings(spark, root, keep=("crawled_at",)), wide_view(spark, root))


def relisted_houses(spark: SparkSession, root: str, days: int = 60) -> DataFrame:
    """Houses that were away from the crawls for ``days`` or more and came back."""
    return S.relisted_houses(S.house_stays(parsed_listings(spark, root, keep=("crawled_at",)), days))


def market_supply(spark: SparkSession, root: str, days: int = 60) -> DataFrame:
    """Per state and month: houses on the market, new, back and gone."""
    stays = S.house_stays(parsed_listings(spark, root, keep=("crawled_at",)), days)
    latest = read_table(spark, root, "raw_listings").agg(F.max("crawled_at").alias("crawled_at"))
    return S.market_supply(stays, wide_view(spark, root), latest, days)


def house_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One current record per house from staging, archived search pages, detail pages and the geocoder."""
    seen = profiles.sightings(read_table(spark, root, "raw_listings"), stage_crawled_listings(spark, root))
    facts = ingest_detail_pages(read_table(spark, root, "detail_pages"))
    return profiles.house_profiles(seen, facts, read_table(spark, root, "geocode_cache"))


def property_price_scd2(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Merge the load batches not yet merged into a stored price history; returns its versions.

    ``location`` holds the history; by default a new one is started.
    """
    history = H.PriceHistory(spark, location or new_location(spark, "price-history"))
    history.merge(parsed_listings(spark, root, keep=("batch_id",)))
    return history.versions()


def price_trend_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Monthly median asking price per state, with an index that compares only the same houses."""
    return T.price_trend_by_state(parsed_listings(spark, root, keep=("crawled_at",)), wide_view(spark, root))


def price_factors(spark: SparkSession, root: str) -> DataFrame:
    """How area, bedrooms and bathrooms each move the asking price within a state."""
    return T.price_factors(wide_view(spark, root))


def nearest_comparables(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Every mapped house beside the nearest houses with as many bedrooms, and the price that they suggest."""
    wide = wide_view(spark, root).checkpoint()
    points = G.map_points(G.geocode_listings(G.wide_addresses(wide), read_table(spark, root, "geocode_cache")))
    rooms = wide.filter("bedrooms is not null and price > 0 and sqft > 0").select("house_id", "bedrooms")
    return C.nearest_comparables(points.join(rooms, "house_id"), k)


def listing_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Full street, city and state address of each loaded property."""
    return G.listing_addresses(loaded_model(spark, root))


def geocode_listings(spark: SparkSession, root: str) -> DataFrame:
    """Loaded properties with cached coordinates; misses kept."""
    return G.geocode_listings(G.listing_addresses(loaded_model(spark, root)), read_table(spark, root, "geocode_cache"))


def map_points(spark: SparkSession, root: str) -> DataFrame:
    """Geocoded properties with a popup label."""
    return G.map_points(geocode_listings(spark, root))


def map_tiles(spark: SparkSession, root: str, max_zoom: int = 14) -> DataFrame:
    """All mapped houses summed up per map tile and zoom."""
    return G.map_tiles(map_points(spark, root), max_zoom)


def map_center(spark: SparkSession, root: str) -> DataFrame:
    """Mean coordinate of the geocoded properties."""
    return G.map_center(geocode_listings(spark, root))


def geocode_coverage_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of loaded properties with coordinates, per state."""
    return G.geocode_coverage_by_state(geocode_listings(spark, root))


def geocode_queue(spark: SparkSession, root: str) -> DataFrame:
    """Addresses to send to the geocoder next."""
    return G.geocode_queue(G.listing_addresses(loaded_model(spark, root)), read_table(spark, root, "geocode_cache"))


def snapshot_model(
    spark: SparkSession,
    root: str,
    table: str = "properties",
    taken_at: dt.datetime = dt.datetime(2026, 12, 31),
    store: str | None = None,
) -> DataFrame:
    """Write a full copy of a model table and record it in the snapshot manifest."""
    snapshots = SnapshotStore(spark, store or f"{shared_root(spark)}/hearth/snapshots")
    return snapshots.full(loaded_model(spark, root).table(table), table, taken_at)


def lower_median_batch(raw: DataFrame) -> int:
    """The lower median of the distinct batch ids (one scalar)."""
    ids = [r.batch_id for r in raw.select("batch_id").distinct().orderBy("batch_id").collect()]
    return ids[(len(ids) - 1) // 2] if ids else 0


def snapshot_differential(
    spark: SparkSession,
    root: str,
    taken_at: dt.datetime = dt.datetime(2026, 12, 31),
    store: str | None = None,
) -> DataFrame:
    """Rows of properties added and removed since a full copy taken at the median batch."""
    snapshots = SnapshotStore(spark, store or new_location(spark, "snapshots"))
    parsed = parsed_listings(spark, root, keep=("batch_id",))
    cut = lower_median_batch(read_table(spark, root, "raw_listings"))
    base = model_tables(spark, parsed.filter(F.col("batch_id") <= cut)).properties
    snapshots.full(base, "properties", taken_at)
    current = model_tables(spark, parsed).properties
    return snapshots.differential(current, "properties", taken_at)


def approx_distinct_listings_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct listings per state key."""
    return X.approx_distinct_listings_by_state(parsed_listings(spark, root))


def approx_price_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile price per state."""
    return X.approx_price_quantiles_by_state(wide_view(spark, root))


def approx_most_seen_listings(spark: SparkSession, root: str, phi: float = 0.01) -> DataFrame:
    """Listings that dominate the staging table."""
    return X.approx_most_seen_listings(parsed_listings(spark, root), phi)


def address_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows grouped into real properties by shared id or normalised address."""
    return resolve_entities(parsed_listings(spark, root))


def tiered_clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Clean listings with their price band."""
    clean = clean_staging(parsed_listings(spark, root))
    return assign_price_tier(clean, seed_price_tiers(spark))


def price_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted prices of held-out clean listings from area, rooms and location."""
    return P.price_model(tiered_clean_listings(spark, root))


def price_forecast(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Each state's expected median asking price in the months after its last one."""
    return T.price_forecast(price_trend_by_state(spark, root), horizon)


def price_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far the forecast would have missed the latest three months."""
    return T.price_forecast_backtest(price_trend_by_state(spark, root).checkpoint())


def restore_properties(spark: SparkSession, root: str, to_batch: int | None = None, store: str | None = None) -> DataFrame:
    """The properties table as the load of ``to_batch`` left it, restored from its stored copies.

    All batches are loaded in order.  Properties get a full copy as of the lower
    median batch and a differential against it as of each later one.  ``to_batch``
    is one of these; by default the last but one, or the only one there is.
    """
    store = store or new_location(spark, "snapshots")
    snapshots, loader = SnapshotStore(spark, store), ModelLoader(spark, f"{store}/live")
    parsed = parsed_listings(spark, root, keep=("batch_id",))
    batches = sorted(r.batch_id for r in read_table(spark, root, "raw_listings").select("batch_id").distinct().collect())
    if not batches:
        return loader.load(parsed, []).properties
    cut, at = (len(batches) - 1) // 2, dt.datetime.now()
    loader.load(parsed, batches)
    snapshots.full(loader.properties_at(batches[cut]), "properties", at)
    taken = {batches[cut]: snapshots.last_id("properties")}
    taken |= snapshots.differentials(loader.properties_by_batch(), "batch_id", batches[cut + 1 :], "properties", at)
    if to_batch is None:
        to_batch = max(batches[cut], batches[-2]) if len(batches) > 1 else batches[0]
    if to_batch not in taken:
        raise ValueError(f"no snapshot of batch {to_batch}; there are {sorted(taken)}")
    return snapshots.restore("properties", taken[to_batch])
