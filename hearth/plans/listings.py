"""Runnable listing jobs: each takes a session and a table folder and returns its result.

These are the entry points a scheduler or notebook calls.  They read the
stored tables, build the plan from the operators, and write a table where
the job's purpose is to persist one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import clean as C
from hearth.operators import reports as R
from hearth.operators.load import ModelLoader
from hearth.operators.model import MODEL_SCHEMAS, Model, assign_price_tier, constraint_violations, seed_price_tiers
from hearth.operators.rows import first_rows
from hearth.plans.common import loaded_model, parsed_listings, wide_view, write_table
from hearth.session import new_location
from hearth.sources.tables import read_table


def parse_listing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every staging row with house id, address parts, rooms, area and price parsed."""
    return parsed_listings(spark, root)


def parse_room_details(spark: SparkSession, root: str) -> DataFrame:
    """Every staging row's bedrooms, bathrooms and living area from its facts line."""
    return C.parse_rooms_only(read_table(spark, root, "raw_listings"))


def dedup_listings(spark: SparkSession, root: str) -> DataFrame:
    """One parsed row per house id, the earliest arrival, before the completeness filter."""
    return C.dedup_listings(parsed_listings(spark, root))


def clean_staging(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean listing table (one complete row per house id); staging is only read."""
    return write_table(spark, C.clean_staging(parsed_listings(spark, root)), "clean_listings")


def cleaning_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine table: every staging row cleaning removes, with reason and missing fields."""
    return write_table(spark, C.cleaning_rejects(parsed_listings(spark, root)), "cleaning_rejects")


def assign_price_tier_job(spark: SparkSession, root: str) -> DataFrame:
    """Each clean listing with its price band; listings outside every band are dropped."""
    clean = C.clean_staging(parsed_listings(spark, root))
    return assign_price_tier(clean, seed_price_tiers(spark)).select("house_id", "price", "tier_id", "tier")


def load_model(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load the model batch by batch into stored tables; returns the properties table.

    ``location`` holds the five tables; by default a fresh folder under the
    shared checkpoint folder.  Loading into an existing location resumes:
    committed batches are skipped and a partly loaded batch is finished
    without adding a row twice.
    """
    loader = ModelLoader(spark, location or new_location(spark, "model"))
    model = loader.load(parsed_listings(spark, root, keep=("batch_id",)))
    return model.properties


def load_states(spark: SparkSession, root: str) -> DataFrame:
    """The state dimension after loading every batch."""
    return loaded_model(spark, root).states


def load_cities(spark: SparkSession, root: str) -> DataFrame:
    """The city dimension after loading every batch."""
    return loaded_model(spark, root).cities


def load_property_details(spark: SparkSession, root: str) -> DataFrame:
    """The property detail table after loading every batch."""
    return loaded_model(spark, root).property_details.select("house_id", "bedrooms", "bathrooms")


def build_wide_listings(spark: SparkSession, root: str) -> DataFrame:
    """The wide listing view behind every report."""
    return wide_view(spark, root)


def constraint_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Breaches of the model's declared rules after loading every batch."""
    model = loaded_model(spark, root)
    return constraint_violations(Model(*(write_table(spark, model.table(name), f"model/{name}") for name in MODEL_SCHEMAS)))


def filter_listings(
    spark: SparkSession,
    root: str,
    states: Sequence[str] = (R.ALL,),
    cities: Sequence[str] = (R.ALL,),
    low: float = R.DEFAULT_LOW,
    high: float = R.DEFAULT_HIGH,
) -> DataFrame:
    """Wide listings of a dashboard selection."""
    return R.filter_listings(wide_view(spark, root), states, cities, low, high)


def tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Houses per price tier with percent of all, for the tier donut."""
    return R.tier_distribution(wide_view(spark, root))


def average_price_sqft(spark: SparkSession, root: str) -> DataFrame:
    """Overall mean price and mean living area, for the two gauges."""
    return R.average_price_sqft(wide_view(spark, root))


def bedroom_profile(spark: SparkSession, root: str, below: int = 10) -> DataFrame:
    """Mean price and area per bedroom count below ``below`` bedrooms."""
    return R.bedroom_profile(wide_view(spark, root), below)


def city_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Houses per city name and tier, for the stacked bars."""
    return R.city_tier_counts(wide_view(spark, root))


def city_tier_share(spark: SparkSession, root: str) -> DataFrame:
    """Each tier's percent of its city's houses."""
    return R.city_tier_share(wide_view(spark, root))


def city_tier_pivot(spark: SparkSession, root: str) -> DataFrame:
    """City by tier matrix of tier shares."""
    return R.city_tier_pivot(R.city_tier_share(wide_view(spark, root)))


def price_bounds(
    spark: SparkSession, root: str, states: Sequence[str] | None = None, cities: Sequence[str] | None = None
) -> DataFrame:
    """Price range of a state and city selection, for the price slider."""
    return R.price_bounds(wide_view(spark, root), states, cities)


def filter_options(spark: SparkSession, root: str, states: Sequence[str] = (R.ALL,)) -> DataFrame:
    """States to choose from and the cities of the chosen states."""
    return R.filter_options(wide_view(spark, root), states)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Type, non-null count and row count of each wide-view column."""
    return R.profile_columns(wide_view(spark, root))


def top_cities_by_price(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` cities with the highest mean price."""
    return R.top_cities_by_price(wide_view(spark, root), k)


def filtered_tier_distribution(
    spark: SparkSession,
    root: str,
    states: Sequence[str] = (R.ALL,),
    cities: Sequence[str] = (R.ALL,),
    low: float = R.DEFAULT_LOW,
    high: float = R.DEFAULT_HIGH,
) -> DataFrame:
    """Tier donut of a dashboard selection."""
    return R.tier_distribution(R.filter_listings(wide_view(spark, root), states, cities, low, high))


def filtered_price_sqft_means(
    spark: SparkSession,
    root: str,
    states: Sequence[str] = (R.ALL,),
    cities: Sequence[str] = (R.ALL,),
    low: float = R.DEFAULT_LOW,
    high: float = R.DEFAULT_HIGH,
) -> DataFrame:
    """Gauge means of a dashboard selection."""
    return R.average_price_sqft(R.filter_listings(wide_view(spark, root), states, cities, low, high))


def filtered_top_cities(
    spark: SparkSession,
    root: str,
    states: Sequence[str] = (R.ALL,),
    cities: Sequence[str] = (R.ALL,),
    low: float = R.DEFAULT_LOW,
    high: float = R.DEFAULT_HIGH,
    k: int = 5,
) -> DataFrame:
    """Top cities by mean price within a dashboard selection."""
    return R.top_cities_by_price(R.filter_listings(wide_view(spark, root), states, cities, low, high), k)


def filtered_city_tier_share(
    spark: SparkSession,
    root: str,
    states: Sequence[str] = (R.ALL,),
    cities: Sequence[str] = (R.ALL,),
    low: float = R.DEFAULT_LOW,
    high: float = R.DEFAULT_HIGH,
) -> DataFrame:
    """Per-city tier shares within a dashboard selection."""
    return R.city_tier_share(R.filter_listings(wide_view(spark, root), states, cities, low, high))


def filtered_bedroom_profile(
    spark: SparkSession,
    root: str,
    states: Sequence[str] = (R.ALL,),
    cities: Sequence[str] = (R.ALL,),
    low: float = R.DEFAULT_LOW,
    high: float = R.DEFAULT_HIGH,
) -> DataFrame:
    """Bedroom profile of a dashboard selection, without a bedroom cap."""
    return R.bedroom_profile(R.filter_listings(wide_view(spark, root), states, cities, low, high), None)


def market_summary_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state: count, price range and means, mean area, mean price per square foot."""
    return R.market_summary_by_state(wide_view(spark, root))


def price_per_sqft_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city in its state: count, exact median price, mean price per square foot."""
    return R.price_per_sqft_by_city(wide_view(spark, root))


def first_detail_links(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Links of the ``n`` earliest staged rows, NULL links dropped after the cut."""
    raw = read_table(spark, root, "raw_listings").select("seq", "links")
    return first_rows(raw, n, ["seq"], required=("links",))
