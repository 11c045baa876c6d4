"""Fleet-wide analyses over the clean readings of every business date.

``fleet_readings`` merges all daily batches into one row per reading key;
the other operators here profile lateness, re-sends, odometer regressions,
trouble codes, sensors, unknown and silent vehicles, service recency and trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.cleaning import (
    TELEMETRY_KEY,
    check_vehicles,
    clean_vehicle_registry,
    first_telemetry,
    kept_telemetry,
    valid_readings,
)
from fleetlake.operators.ranking import top_k_per_group
from fleetlake.operators.sequence import DEFAULT_BUCKET_SECONDS, running_max
from fleetlake.session import checkpointed

FLEET_COLUMNS = [
    "source_file", "vin", "event_timestamp", "event_date", "odometer_km", "battery_voltage", "engine_temp_c",
    "oil_pressure_kpa", "tire_pressure_fl", "tire_pressure_fr", "tire_pressure_rl", "tire_pressure_rr",
    "dtc_code", "severity", "business_date", "country",
]


def kept_readings_all_dates(raw: DataFrame) -> DataFrame:
    """Each business date's clean readings (one kept copy per key and date), all dates."""
    return valid_readings(kept_telemetry(raw))


def fleet_readings(raw: DataFrame) -> DataFrame:
    """All valid readings of every batch, a reading re-sent later counted once."""
    return valid_readings(first_telemetry(raw)).select(*FLEET_COLUMNS)


def late_arrival_profile(kept: DataFrame) -> DataFrame:
    """Readings and vehicles per batch date and whole days between event and batch."""
    lag = F.datediff(F.to_date(F.col("business_date")), F.col("event_date")).cast("int")
    return kept.groupBy("business_date", lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("reading_count"), F.count_distinct("vin").alias("vehicle_count")
    )


def resent_readings(kept: DataFrame) -> DataFrame:
    """Reading keys kept in two or more distinct daily batches."""
    return (
        kept.groupBy(*TELEMETRY_KEY)
        .agg(
            F.count_distinct("business_date").alias("batch_count"),
            F.min("business_date").alias("first_business_date"),
            F.max("business_date").alias("last_business_date"),
        )
        .where(F.col("batch_count") >= 2)
    )


def odometer_regressions(fleet: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Readings whose odometer is below the vehicle's previous reading.

    The previous reading is the vin's latest earlier time with an odometer,
    taking the greatest odometer at that time.
    """
    with_odo = checkpointed(
        fleet.where(F.col("odometer_km").isNotNull()).select("vin", "event_timestamp", "dtc_code", "odometer_km")
    )
    per_time = with_odo.groupBy("vin", "event_timestamp").agg(F.max("odometer_km").alias("_max_odo"))
    prev = running_max(
        per_time,
        ["vin"],
        "event_timestamp",
        F.struct(F.col("event_timestamp").alias("t"), F.col("_max_odo").alias("odo")),
        "_prev",
        inclusive=False,
        bucket_seconds=bucket_seconds,
    ).select("vin", "event_timestamp", "_prev")
    return (
        with_odo.join(prev, ["vin", "event_timestamp"], "inner")
        .where(F.col("_prev").isNotNull() & (F.col("odometer_km") < F.col("_prev.odo")))
        .select(
            "vin",
            "event_timestamp",
            "dtc_code",
            "odometer_km",
            F.col("_prev.t").alias("prev_event_timestamp"),
            F.col("_prev.odo").alias("prev_odometer_km"),
            (F.col("_prev.odo") - F.col("odometer_km")).alias("drop_km"),
        )
    )


def vehicle_models(vehicles_asof: DataFrame) -> DataFrame:
    return vehicles_asof.select("vin", "model")


def top_dtc_codes_by_model(fleet: DataFrame, vehicles_asof: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent whole trouble-code strings of each model (NULL model included)."""
    counts = (
        fleet.where(F.col("dtc_code").isNotNull())
        .join(vehicle_models(vehicles_asof), "vin", "left")
        .groupBy("model", "dtc_code")
        .agg(F.count(F.lit(1)).alias("reading_count"), F.count_distinct("vin").alias("vehicle_count"))
    )
    ranked = top_k_per_group(
        counts, ["model"], [F.col("reading_count").desc(), F.col("dtc_code").asc()], ["dtc_code"], k
    )
    return ranked.select("model", "dtc_code", "reading_count", "vehicle_count", "rank")


def vehicle_daily_sensor_profile(fleet: DataFrame) -> DataFrame:
    """Per vehicle and day: sensor extremes and means."""
    return fleet.groupBy("vin", "event_date").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min("battery_voltage").alias("min_battery_voltage"),
        F.avg("battery_voltage").alias("avg_battery_voltage"),
        F.max("engine_temp_c").alias("max_engine_temp_c"),
        F.avg("engine_temp_c").alias("avg_engine_temp_c"),
        F.min("oil_pressure_kpa").alias("min_oil_pressure_kpa"),
        F.least(
            F.min("tire_pressure_fl"), F.min("tire_pressure_fr"), F.min("tire_pressure_rl"), F.min("tire_pressure_rr")
        ).alias("min_tire_pressure_kpa"),
        F.max("odometer_km").alias("max_odometer_km"),
    )


def first_valid_registration(raw_vehicles: DataFrame) -> DataFrame:
    """Per vin: the earliest business date with a valid registry record."""
    valid = check_vehicles(raw_vehicles).where(F.col("reject_reason").isNull())
    return valid.groupBy("vin").agg(F.min("business_date").alias("first_registered"))


def unknown_vehicle_readings(kept: DataFrame, raw_vehicles: DataFrame) -> DataFrame:
    """Clean readings whose vin had no valid registry record on or before their batch date."""
    counts = kept.groupBy("business_date", "vin").agg(F.count(F.lit(1)).alias("reading_count"))
    return (
        counts.join(first_valid_registration(raw_vehicles), "vin", "left")
        .where(F.col("first_registered").isNull() | (F.col("first_registered") > F.col("business_date")))
        .select("business_date", "vin", "reading_count")
    )


def silent_vehicles(fleet: DataFrame, raw_vehicles: DataFrame, business_date: str) -> DataFrame:
    """Registered vehicles (as of a date) that never sent a valid reading."""
    current = clean_vehicle_registry(raw_vehicles, business_date)
    first = first_valid_registration(raw_vehicles)
    reporting = fleet.select("vin").distinct()
    return (
        current.join(reporting, "vin", "left_anti")
        .join(first, "vin", "left")
        .select(
            "vin", "model", "powertrain", "customer_region", F.to_date("first_registered").alias("registered_date")
        )
    )


def time_since_last_service(
    fleet: DataFrame, visits: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """For each reading, the vehicle's latest visit closed at or before it, and the hours since.

    An as-of join: readings and closed visits are stacked on one time axis and
    each reading takes the running max of (close time, service_id) up to its
    own time, so no reading is paired with more than the one visit it needs.
    """
    r = fleet.select(
        "vin", "event_timestamp", "dtc_code", F.col("event_timestamp").alias("_t"), F.lit(True).alias("_is_reading")
    )
    v = visits.where(F.col("service_close_timestamp").isNotNull() & F.col("vin").isNotNull()).select(
        "vin",
        F.lit(None).cast("timestamp").alias("event_timestamp"),
        F.lit(None).cast("string").alias("dtc_code"),
        F.col("service_close_timestamp").alias("_t"),
        F.lit(False).alias("_is_reading"),
        F.struct(F.col("service_close_timestamp").alias("close"), F.col("service_id").alias("sid")).alias("_visit"),
    )
    stacked = r.withColumn("_visit", F.lit(None).cast(v.schema["_visit"].dataType)).unionByName(v)
    asof = running_max(stacked, ["vin"], "_t", F.col("_visit"), "_last", inclusive=True, bucket_seconds=bucket_seconds)
    return asof.where(F.col("_is_reading")).select(
        "vin",
        "event_timestamp",
        "dtc_code",
        F.col("_last.sid").alias("service_id"),
        F.col("_last.close").alias("service_close_timestamp"),
        ((F.unix_micros("event_timestamp") - F.unix_micros(F.col("_last.close"))) / F.lit(3_600_000_000.0)).alias(
            "hours_since_service"
        ),
    )


def trip_sessions(
    fleet: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Split each vehicle's readings into trips separated by reporting gaps above ``gap_seconds``.

    Readings at the same time share a trip. The start of each distinct time's
    trip is the running max of the times that open a trip, so trips are found
    without a per-vehicle window over all of its readings.
    """
    times = fleet.groupBy("vin", "event_timestamp").agg(
        F.count(F.lit(1)).alias("_n"), F.min("odometer_km").alias("_min_odo"), F.max("odometer_km").alias("_max_odo")
    )
    with_prev = running_max(
        times, ["vin"], "event_timestamp", F.col("event_timestamp"), "_prev_t", inclusive=False,
        bucket_seconds=bucket_seconds,
    )
    gap_us = gap_seconds * 1_000_000
    opens = F.col("_prev_t").isNull() | (
        (F.unix_micros("event_timestamp") - F.unix_micros("_prev_t")) > F.lit(gap_us)
    )
    flagged = with_prev.withColumn("_opens", opens)
    with_start = running_max(
        flagged, ["vin"], "event_timestamp", F.when(F.col("_opens"), F.col("event_timestamp")), "trip_start",
        inclusive=True, bucket_seconds=bucket_seconds,
    )
    return with_start.groupBy("vin", "trip_start").agg(
        F.max("event_timestamp").alias("trip_end"),
        F.sum("_n").cast("bigint").alias("reading_count"),
        (F.max("_max_odo") - F.min("_min_odo")).alias("distance_km"),
    )


def approx_distinct_vehicles_by_model_day(fleet: DataFrame, vehicles_asof: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact readings and an estimated distinct vehicle count per event date and model."""
    return (
        fleet.join(vehicle_models(vehicles_asof), "vin", "left")
        .groupBy("event_date", "model")
        .agg(
            F.count(F.lit(1)).alias("reading_count"),
            F.approx_count_distinct("vin", rsd).cast("bigint").alias("approx_vehicle_count"),
        )
    )


QUANTILE_SENSORS = ["battery_voltage", "engine_temp_c", "oil_pressure_kpa"]


def approx_sensor_quantiles_by_model(
    fleet: DataFrame, vehicles_asof: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 95th/99th percentiles of key sensors per model."""
    with_model = fleet.join(vehicle_models(vehicles_asof), "vin", "left")
    long = with_model.unpivot(["model"], QUANTILE_SENSORS, "sensor", "value").where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return long.groupBy("model", "sensor").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "model", "sensor", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )
