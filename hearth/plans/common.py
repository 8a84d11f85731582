"""Shared building blocks of the runnable jobs: typed inputs and written outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators.clean import parse_listing_fields
from hearth.operators.model import Model, model_tables, wide_listings
from hearth.session import new_location
from hearth.sources.tables import read_table

def parsed_listings(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows of ``root`` with the nine parsed fields."""
    return parse_listing_fields(read_table(spark, root, "raw_listings"), keep)


def loaded_model(spark: SparkSession, root: str) -> Model:
    """The model that loading every staging batch of ``root`` in order produces, built from the rows stored now."""
    return model_tables(spark, parse_listing_fields(read_table(spark, root, "raw_listings"), ("batch_id",)))


def wide_view(spark: SparkSession, root: str) -> DataFrame:
    """The wide listing view over the loaded model of ``root``."""
    return wide_listings(loaded_model(spark, root))


def write_table(spark: SparkSession, df: DataFrame, kind: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh location under the shared folder and read it back.

    The returned DataFrame scans the written files, so its lineage is cut
    and a lost executor re-reads files instead of recomputing the job.
    """
    path = new_location(spark, kind)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
