"""What is known of each vehicle now, and where it is heading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.schemas import SENSOR_COLUMNS

_DAY = 86_400_000_000.0


def _latest(value: str) -> Column:
    """The latest reading that has ``value``, the greatest one of a moment; sent late, an old one never wins."""
    return F.max(F.when(F.col(value).isNotNull(), F.struct("event_timestamp", value)))


def vehicle_current_status(readings: DataFrame, visits: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per vehicle in any input: latest known sensor values and trouble code, and whether it is in a workshop.

    Each value comes from the latest reading that has it, so values may stem from different readings.
    """
    names = [*SENSOR_COLUMNS, "dtc_code"]
    latest = readings.groupBy("vin").agg(F.max("event_timestamp").alias("last_event_timestamp"), *[_latest(c).alias(c) for c in names])
    inside = F.col("service_status").isin("OPEN", "IN_PROGRESS") & F.col("service_close_timestamp").isNull()
    workshop = visits.groupBy("vin").agg(F.max(F.coalesce(inside, F.lit(False))).alias("in_workshop"))
    known = registry.select("vin", "model", "customer_region").join(latest, "vin", "full").join(workshop, "vin", "full")
    return known.select(
        "vin", "model", "customer_region", "last_event_timestamp", *[F.col(f"{c}.{c}").alias(c) for c in SENSOR_COLUMNS],
        F.col("dtc_code.dtc_code").alias("last_dtc_code"), F.col("dtc_code.event_timestamp").alias("last_dtc_timestamp"),
        F.coalesce("in_workshop", F.lit(False)).alias("in_workshop"),
    )


def sensor_wear_trends(readings: DataFrame) -> DataFrame:
    """Slope per day and correlation with time of each vehicle's sensors, but for the odometer.

    All sensors are reduced in one aggregation, so readings are neither repeated
    nor moved before each task has combined its own.
    """
    sensors = [c for c in SENSOR_COLUMNS if c != "odometer_km"]
    day = F.unix_micros("event_timestamp") / _DAY

    def trend(sensor: str) -> Column:
        value = F.col(sensor)
        when = F.when(value.isNotNull(), day)
        steady, together = F.min(value) == F.max(value), F.covar_pop(value, when)
        return F.struct(
            F.lit(sensor).alias("sensor_name"),
            F.count(value).alias("value_count"),
            F.when(steady, 0.0).otherwise(F.round(F.try_divide(together, F.var_pop(when)), 6)).alias("slope_per_day"),
            F.when(~steady, F.round(F.try_divide(together, F.stddev_pop(value) * F.stddev_pop(when)), 6)).alias("correlation"),
            (F.min(when) < F.max(when)).alias("_moves"),
        )

    trends = readings.groupBy("vin").agg(F.array(*[trend(s) for s in sensors]).alias("trends"))
    return trends.select("vin", F.inline("trends")).where("_moves").drop("_moves")


def maintenance_due_forecast(readings: DataFrame, visits: DataFrame, interval_km: int = 15_000) -> DataFrame:
    """When each vehicle reaches its next multiple of ``interval_km``, and the dealer that saw it last.

    The pace is that between its earliest and latest odometer readings, if they
    are a day or more apart and the odometer rose.
    """
    known = readings.where(F.col("odometer_km").isNotNull())
    ends = known.groupBy("vin").agg(
        F.min(F.struct("event_timestamp", "odometer_km")).alias("first"), F.max(F.struct("event_timestamp", "odometer_km")).alias("last")
    )
    days = (F.unix_micros("last.event_timestamp") - F.unix_micros("first.event_timestamp")) / _DAY
    driven = F.col("last.odometer_km") - F.col("first.odometer_km")
    pace = ends.select(
        "vin", F.col("last.event_timestamp").alias("last_event_timestamp"), "last.odometer_km",
        ((F.floor(F.col("last.odometer_km") / interval_km) + 1) * interval_km).cast("bigint").alias("due_km"),
        F.when((days >= 1) & (driven > 0), driven / days).alias("km_per_day"),
    )
    seen = visits.where(F.col("dealer_id").isNotNull()).groupBy("vin")
    dealers = seen.agg(F.max(F.struct("service_open_timestamp", "service_id", "dealer_id")).alias("visit"))
    return pace.join(dealers, "vin", "left").select(
        *pace.columns, ((F.col("due_km") - F.col("odometer_km")) / F.col("km_per_day")).alias("days_until_due"), "visit.dealer_id"
    )
