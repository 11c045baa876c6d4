"""Trouble codes and sensor limits: where faults gather, whether repairs last, what leaves its safe range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import upper_text, utc_date
from fleetlake.schemas import SENSOR_COLUMNS
from fleetlake.session import checkpointed

BUILD = ["model", "model_year", "production_plant"]


def fault_concentration_by_build(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """How much more often a build's vehicles report a trouble code than the whole fleet.

    A build is a model, model year and production plant, nulls equal. Only
    registered vehicles that sent a reading count, each once per code.
    """
    reported = readings.select("vin", "dtc_code").distinct()
    known = checkpointed(reported.join(vehicles.select("vin", F.struct(*BUILD).alias("build")), "vin"))
    sizes = known.groupBy("build").agg(F.count_distinct("vin").alias("vehicle_count"))
    affected = known.where(F.col("dtc_code").isNotNull()).groupBy("build", "dtc_code").agg(
        F.count(F.lit(1)).alias("affected_count")
    )
    fleet = affected.groupBy("dtc_code").agg(F.sum("affected_count").alias("_affected"))
    total = sizes.agg(F.sum("vehicle_count")).scalar()
    return (
        affected.join(sizes, "build")
        .join(fleet, "dtc_code")
        .withColumn("affected_share", F.col("affected_count") / F.col("vehicle_count"))
        .withColumn("fleet_share", F.col("_affected") / total)
        .select(
            *[F.col(f"build.{c}").alias(c) for c in BUILD], "dtc_code", "vehicle_count", "affected_count",
            "affected_share", "fleet_share", (F.col("affected_share") / F.col("fleet_share")).alias("lift"),
        )
    )


def fault_recurrence_after_service(readings: DataFrame, visits: DataFrame, end: str, days: int = 7) -> DataFrame:
    """How often a code reported in the ``days`` before a closed visit returns in the ``days`` after it.

    Visits whose follow-up goes past ``end`` (a UTC time) are left out. Readings
    are reduced to the first and last time of each vehicle, day and code, and
    visits meet them day by day, so a vehicle that sends many readings or has
    many visits never meets itself in full.
    """
    window = F.expr(f"INTERVAL '{24 * days}' HOUR")
    opened, closed = F.col("service_open_timestamp"), F.col("service_close_timestamp")
    followed = visits.where(
        (F.col("service_status") == "CLOSED") & (closed + window <= F.lit(f"{end}+00:00").cast("timestamp"))
    )
    spans = F.array(
        F.struct(F.lit(False).alias("later"), (opened - window).alias("start"), opened.alias("stop")),
        F.struct(F.lit(True).alias("later"), closed.alias("start"), (closed + window).alias("stop")),
    )
    per_day = (
        followed.select("service_id", "service_type", "vin", F.inline(spans))
        .select("*", F.explode(F.sequence(utc_date("start"), utc_date("stop"))).alias("event_date"))
    )
    codes = readings.where(F.col("dtc_code").isNotNull()).groupBy("vin", "event_date", "dtc_code").agg(
        F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last")
    )
    # A span's two ends lie on different days, so a day's first and last time decide whether one is inside.
    before = ~F.col("later") & (F.col("last") >= F.col("start")) & (F.col("first") < F.col("stop"))
    after = F.col("later") & (F.col("last") > F.col("start")) & (F.col("first") <= F.col("stop"))
    return (
        per_day.join(codes, ["vin", "event_date"])
        .where(before | after)
        .groupBy("service_id", "service_type", "dtc_code")
        .agg(F.bool_or(~F.col("later")).alias("addressed"), F.bool_or("later").alias("recurred"))
        .where("addressed")
        .groupBy("service_type", "dtc_code")
        .agg(F.count(F.lit(1)).alias("visit_count"), F.count_if("recurred").alias("recurred_count"))
        .withColumn("recurrence_rate", F.col("recurred_count") / F.col("visit_count"))
    )


def _outside(limit: Column) -> Column:
    """Whether the reading's value of the limit's sensor is below its minimum or above its maximum."""
    value = F.coalesce(*[F.when(limit["sensor_name"] == c, F.col(c)) for c in SENSOR_COLUMNS])
    low, high = (F.nanvl(limit[c], F.lit(None).cast("double")) for c in ("min_value", "max_value"))
    return F.coalesce(value < low, F.lit(False)) | F.coalesce(value > high, F.lit(False))


def sensor_threshold_breaches(fleet: DataFrame, vehicles: DataFrame, ranges: DataFrame) -> DataFrame:
    """Readings outside the safe range of their model and sensor, and the vehicles affected, per day.

    ``ranges`` has a row per model and sensor_name with min_value and max_value;
    a null or NaN bound sets no limit. Models compare trimmed and in any case,
    and ranges without a model hold for readings whose model is unknown. Each
    reading meets its model's limits as one list, and only breaches become rows.
    """
    limits = ranges.groupBy(upper_text("model").alias("_model")).agg(
        F.collect_list(F.struct("model", "sensor_name", "min_value", "max_value")).alias("_limits")
    )
    readings = fleet.join(vehicles.select("vin", upper_text("model").alias("_of")), "vin", "left")
    return (
        readings.join(limits, F.col("_of").eqNullSafe(F.col("_model")))
        .select("event_date", "vin", F.explode(F.filter("_limits", _outside)).alias("limit"))
        .groupBy("event_date", "limit.model", "limit.sensor_name", "vin")
        .agg(F.count(F.lit(1)).alias("_readings"))
        .groupBy("event_date", "model", "sensor_name")
        .agg(F.sum("_readings").alias("breach_count"), F.count(F.lit(1)).alias("vehicle_count"))
    )
