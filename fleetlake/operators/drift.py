"""Does a feed still send what it used to, although each record is valid?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import checkpointed

MAX_NULL_RISE = 0.10
MAX_SHIFT = 0.20


def feed_drift(
    readings: DataFrame, sensors: tuple[str, ...], dates_before: int = 7, max_null_rise: float = MAX_NULL_RISE, max_shift: float = MAX_SHIFT
) -> DataFrame:
    """Compare each sensor's values of a business date with those of the nearest dates before it.

    One row per sensor and date with readings, but for the first date: the
    shares of missing values on the date and before, and ``shift``, the greatest
    distance between the two cumulative distributions (null where either has no
    value). Readings are counted by value once; a date's counts then serve the
    date itself and those after it.
    """
    counts = checkpointed(
        readings.select("business_date", *(F.col(c).cast("double").alias(c) for c in sensors))
        .unpivot("business_date", list(sensors), "sensor_name", "value")
        .groupBy("business_date", "sensor_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per date: a window over all of them stays small.
    after = Window.orderBy("business_date").rowsBetween(1, dates_before)
    serves = counts.select("business_date").distinct().select("business_date", F.collect_list("business_date").over(after).alias("later"))
    serves = serves.select("business_date", F.explode(F.concat(F.array("business_date"), "later")).alias("date"))
    own = F.col("date") == F.col("business_date")
    sides = (
        counts.join(serves, "business_date")
        .groupBy("date", "sensor_name", "value")
        .agg(F.sum(F.when(own, F.col("n")).otherwise(0)).alias("own"), F.sum(F.when(own, 0).otherwise(F.col("n"))).alias("before"))
    )
    feed, present = ["date", "sensor_name"], F.col("value").isNotNull()
    totals = sides.groupBy(*feed).agg(
        *(F.sum(side).alias(f"{side}_rows") for side in ("own", "before")),
        *(F.sum(F.when(present, F.col(side)).otherwise(0)).alias(f"{side}_values") for side in ("own", "before")),
    )
    share = lambda side: 1 - F.col(f"{side}_values") / F.col(f"{side}_rows")
    shift = F.when((F.col("own_values") > 0) & (F.col("before_values") > 0), F.col("shift"))
    return (
        totals.where("before_rows > 0")
        .join(_greatest_distance(sides.where(present), totals, feed), feed, "left")
        .select(
            F.col("date").alias("business_date"), "sensor_name", share("own").alias("null_share"),
            share("before").alias("earlier_null_share"), shift.alias("shift"),
        )
        .withColumn(
            "passed",
            (F.col("null_share") <= F.col("earlier_null_share") + max_null_rise) & F.coalesce(F.col("shift") <= max_shift, F.lit(True)),
        )
    )


def _greatest_distance(sides: DataFrame, totals: DataFrame, feed: list[str]) -> DataFrame:
    """The greatest difference between two running shares, summed over whole units first so that no task sorts all values."""
    sides = sides.withColumn("unit", F.floor("value"))
    units, values = Window.partitionBy(*feed).orderBy("unit"), Window.partitionBy(*feed, "unit").orderBy("value")
    earlier = units.rowsBetween(Window.unboundedPreceding, -1)
    starts = sides.groupBy(*feed, "unit").agg(F.sum("own").alias("o"), F.sum("before").alias("b"))
    starts = starts.select(*feed, "unit", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("o", "b")))
    running = sides.join(starts, [*feed, "unit"]).select(
        *feed, (F.col("o") + F.sum("own").over(values)).alias("o"), (F.col("b") + F.sum("before").over(values)).alias("b")
    )
    distance = F.abs(F.col("o") / F.nullif("own_values", F.lit(0)) - F.col("b") / F.nullif("before_values", F.lit(0)))
    return running.join(totals, feed).groupBy(*feed).agg(F.max(distance).alias("shift"))
