"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.exchange import stored


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Reattach neighbours of every node to the smallest node around it: the smaller ones (`small`) or the larger."""
    ways = edges if small else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ways.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = ways.join(least, "a")
    if small:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Give every node of `edges` (a, b: long) the smallest node it is connected with.

    Large-star and small-star steps alternate until the edges are a set of
    stars, in a number of rounds that grows with the logarithm of the longest
    chain.  Each round is written to the shared folder; nothing but two sums
    reaches the driver.  Returns node, component; a node without a distinct
    neighbour is absent.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        edges = stored(_star(_star(edges, small=False), small=True), "edges")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
