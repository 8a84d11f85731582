"""The batch-by-batch loader ends at the same tables as the one-plan model, and reruns add nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from hearth.operators.load import ModelLoader
from hearth.operators.model import model_tables
from hearth.plans.common import parsed_listings
from tests.helpers import rows_of


def _same(a, b):
    assert rows_of(a.toPandas()) == rows_of(b.select(*a.columns).toPandas())


def test_loader_equals_closed_form_and_is_idempotent(spark, odd_root):
    parsed = parsed_listings(spark, odd_root, keep=("batch_id",)).filter(F.col("batch_id") <= 4).cache()
    location = tempfile.mkdtemp(prefix="model-", dir="/tmp")
    loader = ModelLoader(spark, location)
    loaded = loader.load(parsed)
    expected = model_tables(spark, parsed)
    for name in ("states", "cities", "price_tiers", "properties", "property_details"):
        _same(loaded.table(name), expected.table(name))
    counts = {n: loaded.table(n).count() for n in ("states", "cities", "properties", "property_details")}
    # Rerunning a committed batch, and redoing a batch whose commit was lost, add nothing.
    loader.load(parsed)
    loader.load_batch(parsed, 4)
    again = loader.model()
    assert {n: again.table(n).count() for n in counts} == counts


def test_later_batch_keeps_ids_and_prices(spark, odd_root):
    parsed = parsed_listings(spark, odd_root, keep=("batch_id",))
    early = model_tables(spark, parsed.filter(F.col("batch_id") <= 3))
    full = model_tables(spark, parsed)
    for name, key in (("states", "state_id"), ("cities", "city_id"), ("properties", "house_id")):
        before = rows_of(early.table(name).toPandas())
        after = {r for r in rows_of(full.table(name).toPandas())}
        assert set(before) <= after, name


def test_loading_more_batches_later_equals_loading_all(spark, odd_root):
    parsed = parsed_listings(spark, odd_root, keep=("batch_id",)).cache()
    loader = ModelLoader(spark, tempfile.mkdtemp(prefix="model-", dir="/tmp"))
    loader.load(parsed.filter(F.col("batch_id") <= 2))
    loaded = loader.load(parsed)
    expected = model_tables(spark, parsed)
    for name in ("states", "cities", "price_tiers", "properties", "property_details"):
        _same(loaded.table(name), expected.table(name))


def test_reports_see_appended_staging_rows(spark, odd_root):
    from hearth.plans.common import wide_view
    from hearth.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="staging-", dir="/tmp")
    raw = read_table(spark, odd_root, "raw_listings")
    raw.filter(F.col("batch_id") <= 2).write.parquet(f"{root}/raw_listings.parquet")
    early = wide_view(spark, root).count()
    raw.filter(F.col("batch_id") > 2).write.mode("append").parquet(f"{root}/raw_listings.parquet")
    full = wide_view(spark, root)
    want = model_tables(spark, parsed_listings(spark, odd_root, keep=("batch_id",))).wide
    assert rows_of(full.toPandas()) == rows_of(want.select(*full.columns).toPandas())
    assert full.count() >= early
