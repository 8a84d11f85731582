"""Entity resolution: staged rows grouped into real properties by shared id or address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def address_key() -> F.Column:
    """lower(trim(street)) | lower(trim(city)) | lower(trim(state)); NULL unless all three are non-empty."""
    parts = [F.lower(F.trim(F.col(c))) for c in ("street", "city", "state")]
    ok = F.lit(True)
    for c, p in zip(("street", "city", "state"), parts):
        ok = ok & F.col(c).isNotNull() & (p != "")
    return F.when(ok, F.concat_ws("|", *parts))


def address_entity_resolution(parsed: DataFrame, checkpoint: bool = True) -> DataFrame:
    """One row per staged row with a house id or address key: its entity, the smallest seq linked to it.

    Rows link through a shared house id or address key, transitively.  The
    graph is reduced to its keys: each key starts with the smallest seq of
    its rows, and labels spread along the distinct (house id, address key)
    pairs until no label changes.  Each round also shortcuts: a label is
    the seq of one seed row, and a key takes the best label of that row's
    keys, so a long chain closes in far fewer rounds than one per link.  Rows, which may repeat one key millions
    of times, are parsed once into three narrow columns and touched only at
    the start and the end; the iteration runs on distinct pairs and per-key
    labels, checkpointed each round.
    """
    rows = parsed.select("seq", "house_id", address_key().alias("akey")).filter(
        F.col("house_id").isNotNull() | F.col("akey").isNotNull()
    )
    if checkpoint:
        # Parse once: the seeds and the final labelling all read these three columns.
        rows = rows.checkpoint()
    h_label = rows.filter(F.col("house_id").isNotNull()).groupBy("house_id").agg(F.min("seq").alias("lh"))
    a_label = rows.filter(F.col("akey").isNotNull()).groupBy("akey").agg(F.min("seq").alias("la"))
    edges = rows.filter(F.col("house_id").isNotNull() & F.col("akey").isNotNull()).select("house_id", "akey").distinct()
    # Every label is the seq of a seed row (some key's first row); the seeds
    # are at most one per key and let a label jump to its own row's keys.
    seeds = h_label.select(F.col("lh").alias("seq")).union(a_label.select(F.col("la").alias("seq"))).distinct()
    owners = rows.join(seeds, "seq", "left_semi")
    if checkpoint:
        edges = edges.checkpoint()
        h_label = h_label.checkpoint()
        a_label = a_label.checkpoint()
        owners = owners.checkpoint()
    while True:
        to_a = edges.join(h_label, "house_id").groupBy("akey").agg(F.min("lh").alias("_m"))
        new_a = a_label.join(to_a, "akey", "left").select("akey", F.least("la", "_m").alias("la"))
        to_h = edges.join(new_a, "akey").groupBy("house_id").agg(F.min("la").alias("_m"))
        new_h = h_label.join(to_h, "house_id", "left").select("house_id", F.least("lh", "_m").alias("lh"))
        # Shortcut: a key labelled L takes the best label of L's own keys.
        best = (
            owners.join(new_h, "house_id", "left")
            .join(new_a, "akey", "left")
            .select(F.col("seq").alias("_label"), F.least("lh", "la").alias("_best"))
        )
        new_h = new_h.join(best, F.col("lh") == F.col("_label"), "left").select(
            "house_id", F.least("lh", "_best").alias("lh")
        )
        new_a = new_a.join(best, F.col("la") == F.col("_label"), "left").select(
            "akey", F.least("la", "_best").alias("la")
        )
        if checkpoint:
            new_a = new_a.checkpoint()
            new_h = new_h.checkpoint()
        changed_h = (
            new_h.join(h_label.withColumnRenamed("lh", "_old"), "house_id")
            .filter(F.col("lh") < F.col("_old"))
            .limit(1)
            .count()
            > 0
        )
        changed_a = (
            new_a.join(a_label.withColumnRenamed("la", "_old"), "akey")
            .filter(F.col("la") < F.col("_old"))
            .limit(1)
            .count()
            > 0
        )
        a_label, h_label = new_a, new_h
        if not (changed_h or changed_a):
            break
    labelled = (
        rows.join(h_label, "house_id", "left")
        .join(a_label, "akey", "left")
        .select("seq", F.least("lh", "la").alias("entity_id"), "house_id")
    )
    return labelled
