"""Order-dependent computations per key that stay parallel when one key is hot.

A window partitioned by key alone sends all rows of a key to one task; a
service account that writes half of an audit log, or a featured home on
every page, would then serialise the job.  These helpers split each key's
rows into ordered buckets (a range of ``seq``, a day of event time),
compute within (key, bucket), and carry the little that crosses a bucket
boundary (the previous bucket's last row, a running count) through a table
with one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(
    df: DataFrame, key: list[str], order: list[str], values: list[str], bucket: Column
) -> DataFrame:
    """Add ``prev_<v>`` for each value column: its value on the key's previous row in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key.  NULL
    for a key's first row.
    """
    b = df.withColumn("_bkt", bucket)
    part = [*key, "_bkt"]
    w = Window.partitionBy(*part).orderBy(*order)
    packed = F.struct(*(F.col(v).alias(v) for v in values))
    inner = b.withColumn("_prev", F.lag(packed).over(w))

    tails = b.groupBy(*part).agg(F.max(F.struct(*order, packed.alias("_v"))).alias("_last"))
    carry = tails.select(
        *part, F.lag(F.col("_last._v")).over(Window.partitionBy(*key).orderBy("_bkt")).alias("_carry")
    )
    joined = inner.join(carry, part, "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined
    for v in values:
        out = out.withColumn(f"prev_{v}", prev[v])
    return out.drop("_prev", "_carry", "_bkt")


def running_count_in_order(
    df: DataFrame, key: list[str], order: list[str], flag: str, bucket: Column, name: str
) -> DataFrame:
    """Add ``name``: how many rows of the key up to and including this one have ``flag`` true."""
    b = df.withColumn("_bkt", bucket).withColumn("_f", F.col(flag).cast("long"))
    part = [*key, "_bkt"]
    inner = b.withColumn(
        "_within",
        F.sum("_f").over(Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)),
    )
    per_bucket = b.groupBy(*part).agg(F.sum("_f").alias("_n"))
    offsets = per_bucket.select(
        *part,
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*key).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        inner.join(offsets, part, "left")
        .withColumn(name, F.col("_within") + F.col("_off"))
        .drop("_bkt", "_f", "_within", "_off")
    )


def seq_bucket(col: str = "seq", width: int = 1 << 20) -> Column:
    """Bucket of an arrival sequence number: consecutive ranges of ``width``."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def day_bucket(col: str) -> Column:
    """Bucket of a timestamp: its calendar day."""
    return F.to_date(F.col(col))


def hour_bucket(col: str) -> Column:
    """Bucket of a timestamp: its calendar hour, for keys that fill a large part of every day."""
    return F.date_format(F.col(col), "yyyy-MM-dd HH")
