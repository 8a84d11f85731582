"""Monthly asking prices: trends that compare the same houses, forecasts and their backtest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def monthly_prices(parsed: DataFrame) -> DataFrame:
    """Per house and month (yyyymm): its last asking price there, by crawl time, then ``seq``.

    ``parsed`` needs ``crawled_at``.  A house seen all day long adds one row.
    """
    month = F.year("crawled_at") * 100 + F.month("crawled_at")
    return parsed.filter("house_id is not null and price > 0").groupBy("house_id", month.alias("month")).agg(
        F.max_by("price", F.struct("crawled_at", "seq")).cast("double").alias("price")
    )


def month_number(month: Column) -> Column:
    """Months since year 0 of a yyyymm number, so that neighbours differ by one."""
    return F.floor(month / 100).cast("int") * 12 + month % 100 - 1


def month_of(number: Column) -> Column:
    """The yyyymm number of :func:`month_number`."""
    return (F.floor(number / 12) * 100 + number % 12 + 1).cast("int")


def price_trend_by_state(parsed: DataFrame, wide: DataFrame) -> DataFrame:
    """Per state and month: houses with a price, their median, and a chained index of the same houses.

    The index starts at 100 and moves by the geometric mean of price changes
    since the state's previous month, over the houses priced in both.
    """
    rows = monthly_prices(parsed).join(wide.select("house_id", "state"), "house_id")
    by_state = Window.partitionBy("state").orderBy("month")
    months = rows.groupBy("state", "month").agg(F.count(F.lit(1)).alias("n_listings"), F.percentile("price", 0.5).alias("median_price"))
    months = months.withColumn("_previous", F.lag("month").over(by_state))

    by_house = Window.partitionBy("house_id").orderBy("month")
    moved = rows.select("state", "month", F.lag("month").over(by_house).alias("_previous"), F.log(F.col("price") / F.lag("price").over(by_house)).alias("_change"))
    moved = moved.groupBy("state", "month", "_previous").agg(F.count("_change").alias("n_matched"), F.avg("_change").alias("_change"))
    joined = months.join(moved, ["state", "month", "_previous"], "left")
    return joined.select(
        "state",
        "month",
        "n_listings",
        "median_price",
        F.coalesce("n_matched", F.lit(0)).alias("n_matched"),
        (100 * F.exp(F.sum(F.coalesce("_change", F.lit(0.0))).over(by_state))).alias("price_index"),
    )


def forecast_medians(trend: DataFrame, memory: float = 0.5, damping: float = 0.25) -> DataFrame:
    """What a state's median price is expected to be after its last month: state, level, slope, last month and number of months.

    ``trend`` is the result of :func:`price_trend_by_state`.  The level is a mean of
    the logarithms of past medians, each brought to the last month by the index of
    the same houses and weighing ``memory`` times the next one.  The slope is that of the
    index, per month, times ``damping``, since trends seldom last.
    """
    t = month_number(F.col("month"))
    last = Window.partitionBy("state")
    rows = trend.withColumn("_t", t).withColumn("_last", F.max("_t").over(last)).withColumn("_index", F.log("price_index"))
    rows = rows.withColumn("_now", F.max_by("_index", "_t").over(last)).withColumn("_weight", F.pow(F.lit(memory), F.col("_last") - F.col("_t")))
    level = F.sum(F.col("_weight") * (F.log("median_price") + F.col("_now") - F.col("_index"))) / F.sum("_weight")
    slope = F.coalesce(F.regr_slope("_index", "_t"), F.lit(0.0)) * damping
    return rows.groupBy("state").agg(level.alias("level"), slope.alias("slope"), F.max("_t").alias("last"), F.count(F.lit(1)).alias("n_months"))


def predicted(number: Column) -> Column:
    """The median price that a forecast gives for a month: always above zero."""
    return F.exp(F.col("level") + F.col("slope") * (number - F.col("last")))


def price_forecast(trend: DataFrame, horizon: int = 3) -> DataFrame:
    """Each state's median asking price in the ``horizon`` months after its last one, with the slope in percent a month."""
    ahead = forecast_medians(trend).withColumn("_t", F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon)))
    return ahead.select("state", month_of(F.col("_t")).alias("month"), predicted(F.col("_t")).alias("forecast_price"), (100 * F.expm1("slope")).alias("slope_pct"), "n_months")


def price_forecast_backtest(trend: DataFrame, months: int = 3) -> DataFrame:
    """Forecasts of the latest ``months`` months found anywhere, made from earlier months alone, beside what came."""
    held_out = trend.select("month").distinct().orderBy(F.desc("month")).limit(months)
    first = F.broadcast(held_out.agg(F.min("month").alias("_first")))  # one row
    marked = trend.crossJoin(first)
    actual = marked.filter("month >= _first").select("state", "month", F.col("median_price").alias("actual"))
    made = forecast_medians(marked.filter("month < _first"))
    rows = actual.join(made, "state").withColumn("predicted", predicted(month_number(F.col("month"))))
    return rows.select("state", "month", "actual", "predicted", (100 * (F.col("predicted") - F.col("actual")) / F.col("actual")).alias("error_pct"))


def price_factors(wide: DataFrame) -> DataFrame:
    """What one more unit of log area, one more bedroom and one more bathroom add to the logarithm of the price.

    Least squares with a constant for each state.  Every state is reduced to its
    counts and covariances, which add up to the normal equations.  Coefficients are NULL
    when the rows leave one open; errors also without degrees of freedom.
    """
    rows = wide.filter("price > 0 and sqft > 0 and bedrooms is not null and bathrooms is not null")
    names = ["ln_sqft", "bedrooms", "bathrooms", "y"]
    rows = rows.select("state", F.log("sqft").alias("ln_sqft"), F.col("bedrooms").cast("double"), F.col("bathrooms").cast("double"), F.log("price").alias("y"))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    by_state = rows.groupBy("state").agg(F.count(F.lit(1)).alias("n"), *((F.covar_pop(a, b) * F.count(F.lit(1))).alias(f"{a}_{b}") for a, b in pairs))
    total = by_state.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("states"), *(F.sum(f"{a}_{b}").alias(f"{a}_{b}") for a, b in pairs))

    def solve(batches):  # one row in all
        for total in batches:
            for row in total.to_dict("records"):
                square = np.array([[row[f"{a}_{b}"] if (a, b) in pairs else row[f"{b}_{a}"] for b in names] for a in names], float)
                factors, free = [None] * 3, row["n"] - row["states"] - 3
                errors = [None] * 3
                scale = np.sqrt(np.diag(square)[:3])
                if row["n"] and (scale > 1e-9 * np.sqrt(row["n"])).all():
                    equal = square[:3, :3] / np.outer(scale, scale)
                    if np.linalg.eigvalsh(equal)[0] > 1e-10:
                        inverse = np.linalg.inv(equal) / np.outer(scale, scale)
                        factors = inverse @ square[:3, 3]
                        if free > 0:
                            errors = np.sqrt(max(0.0, square[3, 3] - factors @ square[:3, 3]) / free * np.diag(inverse))
                yield pd.DataFrame({"factor": names[:3], "coefficient": pd.array(factors, "Float64"), "std_error": pd.array(errors, "Float64"), "n_listings": row["n"]})

    return total.mapInPandas(solve, "factor string, coefficient double, std_error double, n_listings bigint")
