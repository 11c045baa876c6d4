"""Vehicles active over any period, from one small stored state per day instead of all readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches of 2^14 registers: estimates are mostly within 1 % of the exact count.
_PRECISION = 14
PERIODS = (1, 7, 28)


def daily_states(readings: DataFrame, regions: DataFrame) -> DataFrame:
    """(event_date, customer_region, vehicles): a mergeable sketch of the vehicles with a reading.

    ``regions`` has one row per vin; vehicles without one share the null region.
    """
    seen = readings.select("event_date", "vin").distinct()
    return seen.join(regions.select("vin", "customer_region"), "vin", "left").groupBy("event_date", "customer_region").agg(
        F.hll_sketch_agg("vin", _PRECISION).alias("vehicles")
    )


def active_vehicles(states: DataFrame, first_date: str, last_date: str) -> DataFrame:
    """Estimated vehicles active in the periods that end with each date, per region with a reading in the longest."""
    days = F.sequence("event_date", F.date_add("event_date", max(PERIODS) - 1))
    each = states.withColumn("as_of_date", F.explode(days)).where(F.col("as_of_date").between(first_date, last_date))
    age = F.datediff("as_of_date", "event_date")
    counts = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(age < days, F.col("vehicles")))), F.lit(0)).alias(f"active_{days}d")
        for days in PERIODS
    ]
    return each.groupBy("as_of_date", "customer_region").agg(*counts)
