"""Approximate aggregates over the whole staging history, with bounded error and memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.text import key_text


def approx_distinct_listings_by_state(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state key: a HyperLogLog++ estimate of distinct house ids (relative error about ``rsd``)."""
    return (
        parsed.filter(F.col("state").isNotNull())
        .groupBy(key_text("state").alias("state_key"))
        .agg(F.approx_count_distinct("house_id", rsd).alias("approx_listings"))
    )


def approx_price_quantiles_by_state(wide: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per state: listings and the approximate 10th, 50th and 90th percentile price.

    ``percentile_approx`` returns values of the data with rank error at
    most ``n / accuracy``, from a summary of bounded size per group.
    """
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return (
        wide.groupBy("state")
        .agg(F.count(F.lit(1)).alias("n_listings"), q.alias("_q"))
        .select(
            "state",
            "n_listings",
            F.col("_q")[0].cast("double").alias("p10"),
            F.col("_q")[1].cast("double").alias("p50"),
            F.col("_q")[2].cast("double").alias("p90"),
        )
    )


def approx_most_seen_listings(parsed: DataFrame, phi: float = 0.01) -> DataFrame:
    """House ids seen in more than a ``phi`` share of the rows that have an id, with their counts.

    Counts come from a group-by whose map-side combine turns a dominating id
    into one row per task before the shuffle, so the heavy hitters cost no
    more than the light ones; the counts are exact, which meets any error
    bound.  Ids above three quarters of the threshold are returned, which
    includes every id above ``phi`` and none at or below half of it.
    """
    rows = parsed.filter(F.col("house_id").isNotNull()).select("house_id")
    counts = rows.groupBy("house_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = rows.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    # The total has exactly one row.
    keyed = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    threshold = F.lit(0.75 * phi) * F.col("_n")
    return keyed.filter(F.col("approx_rows") > threshold).select("house_id", "approx_rows")
