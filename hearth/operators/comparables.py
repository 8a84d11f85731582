"""The nearest similar houses of every house on the map, exactly, by cells searched outward.

Houses are placed on the unit sphere and dealt to cubic cells, so neither poles nor
the date line matter.  A house looks into its cell and those around it.  Whatever lies
within one cell width is then certain to be found; where that is not enough
houses, it looks again in cells four times as wide.  Houses at one place search
together, and of each place only the first few house ids can be an answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FINEST = 11  # cells of about 3 m
CROWDED = 64  # places in a cell that call for smaller ones


def _cell(level: Column | int) -> Column:
    """Coordinates of the cell that holds x, y, z; a cell of level 0 is as wide as the sphere."""
    width = F.pow(F.lit(4.0), -F.lit(level) if isinstance(level, int) else -level) * 2
    return F.array(*(F.floor(F.col(c) / width) for c in "xyz"))


def _widest_start(places: DataFrame) -> int:
    """The coarsest level whose cells are not crowded."""
    levels = places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST))))
    full = levels.groupBy("bedrooms", "level", _cell(F.col("level")).alias("cell")).count().groupBy("level").agg(F.max("count").alias("most"))
    return full.filter(F.col("most") <= CROWDED).agg(F.coalesce(F.min("level"), F.lit(FINEST))).first()[0]


def nearest_comparables(houses: DataFrame, k: int = 5) -> DataFrame:
    """Each house with the ``k`` nearest others of as many bedrooms, and the price that their rates suggest.

    ``houses`` has house_id, latitude, longitude, bedrooms, price and sqft, none NULL
    and the last two above zero.  Distances are great circles; ties go to the smaller
    house_id.  The expected price is the area times the median price per area of the
    comparables.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    houses = houses.select(
        "house_id", "bedrooms", "price", "sqft", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    ).checkpoint()
    place = ["bedrooms", "x", "y", "z"]
    order = F.row_number().over(Window.partitionBy(*place).orderBy("house_id"))
    first = houses.withColumn("_n", order).filter(F.col("_n") <= k + 1)
    places = first.groupBy(*place).agg(F.sort_array(F.collect_list(F.struct("house_id", (F.col("price") / F.col("sqft")).alias("rate")))).alias("there")).checkpoint()

    found, open_places = None, places.select(*place)
    for level in range(_widest_start(places), -1, -1):
        around = F.array(*(F.array(*(F.lit(step) for step in (i, j, m))) for i in (-1, 0, 1) for j in (-1, 0, 1) for m in (-1, 0, 1)))
        asked = open_places.select(*place, F.explode(F.transform(around, lambda step: F.zip_with(_cell(level), step, lambda a, b: a + b))).alias("cell"))
        others = places.select("bedrooms", _cell(level).alias("cell"), *(F.col(c).alias(f"_{c}") for c in "xyz"), "there")
        apart = F.round(F.sqrt(sum((F.col(c) - F.col(f"_{c}")) * (F.col(c) - F.col(f"_{c}")) for c in "xyz")), 13)
        near = asked.join(others, ["bedrooms", "cell"]).select(*place, apart.alias("apart"), F.inline("there"))
        best = near.withColumn("_n", F.row_number().over(Window.partitionBy(*place).orderBy("apart", "house_id"))).filter(F.col("_n") <= k + 1)
        best = best.groupBy(*place).agg(F.sort_array(F.collect_list(F.struct("apart", "house_id", "rate"))).alias("near"))
        sure = (F.size("near") == k + 1) & (F.element_at("near", -1)["apart"] < 2 * 4.0**-level) if level else F.lit(True)
        best = best.withColumn("_sure", sure).checkpoint()
        done = best.filter("_sure").drop("_sure")
        found = done if found is None else found.unionByName(done)
        open_places = best.filter("not _sure").select(*place)
        if open_places.isEmpty():
            break

    others = F.slice(F.filter("near", lambda other: other["house_id"] != F.col("house_id")), 1, k)
    rows = houses.join(found, place).withColumn("near", others)
    rows = rows.withColumn("_rates", F.array_sort("near.rate"))
    median = F.expr("(get(_rates, int((size(_rates) - 1) div 2)) + get(_rates, int(size(_rates) div 2))) / 2")
    rows = rows.select("house_id", "price", F.col("near.house_id").alias("comparables"), (F.col("sqft") * median).alias("expected_price"))
    return rows.withColumn("gap_pct", 100 * (F.col("price") - F.col("expected_price")) / F.col("expected_price"))
