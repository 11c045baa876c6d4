"""Continuous ingestion of raw readings with Structured Streaming.

The stream is the raw telemetry feed (all-text rows). Each micro-batch is
cleaned exactly as the daily job cleans a business date, then readings whose
key (vin, event_timestamp, dtc_code; NULLs equal) was stored by an earlier
batch are dropped, and the rest are appended.

Exactly-once without a transactional sink: every output of batch ``n`` is
written to its own ``batch_id=n`` folder in overwrite mode, and "already
stored" means stored by batches ``< n``. A batch replayed after a failure
rewrites the same folder with the same rows, and Spark's checkpoint
guarantees batches are replayed rather than skipped.

Two derived outputs are kept per batch as additive partial aggregates, so a
restart never double counts:

* hourly counts per (UTC hour, country, severity, vin), merged into exact
  reading and distinct-vehicle counts per hour, country and severity;
* critical readings per (vin, event date), merged into one alert per vehicle
  and day; the alert table is re-materialized for the event dates a batch touches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlake.operators.cleaning import TELEMETRY_KEY
from fleetlake.operators.fleet import FLEET_COLUMNS, fleet_readings
from fleetlake.schemas import RAW_TELEMETRY_COLUMNS, all_text
from fleetlake.sources.partitioned import path_exists

LATE_AFTER_HOURS = 72
# Daily files per micro-batch when working through a backlog.
CATCH_UP_FILES_PER_TRIGGER = 7


@dataclass(frozen=True)
class StreamPaths:
    root: str

    @property
    def readings(self) -> str:
        return f"{self.root}/readings"

    @property
    def hourly_parts(self) -> str:
        return f"{self.root}/hourly_parts"

    @property
    def alert_parts(self) -> str:
        return f"{self.root}/alert_parts"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def raw_telemetry_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """The raw feed as a stream of Parquet files, oldest file first."""
    return (
        spark.readStream.schema(all_text(*RAW_TELEMETRY_COLUMNS))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )


READINGS_DDL = (
    "source_file string, vin string, event_timestamp timestamp, odometer_km double, battery_voltage double, "
    "engine_temp_c double, oil_pressure_kpa double, tire_pressure_fl double, tire_pressure_fr double, "
    "tire_pressure_rl double, tire_pressure_rr double, dtc_code string, severity string, business_date string, "
    "country string, batch_id int, event_date date"
)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """Stored readings (``batch_id=<n>/event_date=<d>/`` folders) under their declared schema."""
    return spark.read.schema(StructType.fromDDL(READINGS_DDL)).option("basePath", path).parquet(f"{path}/batch_id=*/event_date=*")


def _stored_by(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Readings stored by one batch, which may be none."""
    schema = StructType.fromDDL(READINGS_DDL)
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch_id={batch_id}")


def _earlier(spark: SparkSession, path: str, batch_id: int, first_day, last_day) -> DataFrame | None:
    """Readings stored by earlier batches whose event date lies in [first_day, last_day].

    Equal keys have equal event dates (the date is a function of the key's
    time), so only those date folders can hold a stored copy; the filters
    prune the scan to them.
    """
    if first_day is None or not path_exists(spark, path):
        return None
    try:
        stored = _stored(spark, path)
        stored.schema
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise
    return stored.where(
        (F.col("batch_id") < F.lit(batch_id)) & F.col("event_date").between(F.lit(first_day), F.lit(last_day))
    )


def _not_stored(new: DataFrame, stored: DataFrame | None) -> DataFrame:
    if stored is None:
        return new
    keys = stored.select(*[F.col(k).alias(f"_s_{k}") for k in TELEMETRY_KEY]).distinct()
    cond = [new[k].eqNullSafe(keys[f"_s_{k}"]) for k in TELEMETRY_KEY]
    return new.join(keys, cond, "left_anti")


def hourly_partials(readings: DataFrame) -> DataFrame:
    """Per UTC hour, country, severity and vin: readings that are not too late.

    Too late: more than 72 hours before 00:00 UTC of the reading's business date.
    """
    day_us = F.unix_date(F.to_date(F.col("business_date"))).cast("bigint") * F.lit(86_400_000_000)
    cutoff = F.timestamp_micros(day_us - F.lit(LATE_AFTER_HOURS * 3_600_000_000))
    on_time = readings.where(F.col("event_timestamp") >= cutoff)
    start = F.timestamp_micros(
        F.floor(F.unix_micros("event_timestamp") / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    )
    return on_time.groupBy(start.alias("window_start"), "country", "severity", "vin").agg(
        F.count(F.lit(1)).alias("n")
    )


def alert_partials(readings: DataFrame) -> DataFrame:
    """Per vehicle and event date: the batch's CRITICAL readings, reduced to mergeable facts."""
    crit = readings.where(F.col("severity") == "CRITICAL")
    first = F.min(F.struct(F.col("event_timestamp").alias("t"), F.col("business_date").alias("bd")))
    return crit.groupBy("vin", "event_date").agg(
        F.count(F.lit(1)).alias("n"),
        first.alias("_first"),
        F.min(F.struct(F.col("event_timestamp").alias("t"), F.col("dtc_code").isNull().alias("nul"), F.col("dtc_code").alias("dtc"))).alias("_code"),
    ).select(
        "vin",
        "event_date",
        "n",
        F.col("_first.t").alias("first_t"),
        F.col("_first.bd").alias("first_bd"),
        F.when(~F.col("_code.nul"), F.col("_code.dtc")).alias("first_dtc"),
    )


def merge_alerts(parts: DataFrame) -> DataFrame:
    """One alert per vehicle and day from any set of batch partials."""
    first_t = F.min("first_t").over(Window.partitionBy("vin", "event_date"))
    at_first = parts.withColumn("_min_t", first_t).where(F.col("first_t") == F.col("_min_t"))
    return (
        parts.groupBy("vin", "event_date")
        .agg(F.sum("n").cast("bigint").alias("critical_count"))
        .join(
            at_first.groupBy("vin", "event_date").agg(
                F.min("first_t").alias("first_event_timestamp"),
                F.min("first_dtc").alias("dtc_code"),
                F.min("first_bd").alias("business_date"),
            ),
            ["vin", "event_date"],
        )
        .select("vin", "event_date", "first_event_timestamp", "dtc_code", "critical_count", "business_date")
    )


class TelemetryIngest:
    """The micro-batch handler; see the module docstring."""

    def __init__(self, paths: StreamPaths):
        self.paths = paths

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Reused by the span and the anti-join within this batch; a lost block
        # is recomputed from the batch's own input files.
        cleaned = fleet_readings(batch).persist()
        try:
            span = cleaned.agg(F.min("event_date"), F.max("event_date")).first()
            new = _not_stored(cleaned, _earlier(spark, self.paths.readings, batch_id, span[0], span[1]))
            folder = f"batch_id={batch_id}"
            # Few files per event date, and no task that must sort all readings of a busy one.
            new.select(*FLEET_COLUMNS).hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(
                f"{self.paths.readings}/{folder}"
            )
            # The derived outputs need few columns, so they read the stored readings.
            new = _stored_by(spark, self.paths.readings, batch_id)
            hourly_partials(new).write.mode("overwrite").parquet(f"{self.paths.hourly_parts}/{folder}")
            alert_partials(new).write.mode("overwrite").parquet(f"{self.paths.alert_parts}/{folder}")
            mine = spark.read.parquet(f"{self.paths.alert_parts}/{folder}").select("event_date").distinct()
            parts = spark.read.parquet(self.paths.alert_parts).where(F.col("batch_id") <= F.lit(batch_id))
            touched = parts.join(mine, "event_date", "left_semi")
            (
                merge_alerts(touched).repartition("event_date").write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("event_date").parquet(self.paths.alerts)
            )
        finally:
            cleaned.unpersist()


def start_ingest(stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Start the ingest query; progress is saved under the paths' checkpoint folder."""
    writer = stream.writeStream.foreachBatch(TelemetryIngest(paths)).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_ingest_until_caught_up(
    spark: SparkSession, source: str, root: str, files_per_trigger: int = CATCH_UP_FILES_PER_TRIGGER
) -> StreamPaths:
    """Process everything available in ``source`` and stop (restartable from the checkpoint).

    Catching up takes several daily files per micro-batch; the result does not
    depend on how files are grouped into batches.
    """
    paths = StreamPaths(root.rstrip("/"))
    query = start_ingest(raw_telemetry_stream(spark, source, files_per_trigger), paths)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return paths


def ingested_readings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _stored(spark, paths.readings).select(*FLEET_COLUMNS)


def hourly_severity_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    parts = spark.read.parquet(paths.hourly_parts)
    return parts.groupBy("window_start", "country", "severity").agg(
        F.sum("n").cast("bigint").alias("reading_count"), F.count_distinct("vin").alias("vehicle_count")
    ).select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOURS")).alias("window_end"),
        "country",
        "severity",
        "reading_count",
        "vehicle_count",
    )


def critical_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    if not path_exists(spark, paths.alerts):
        return merge_alerts(spark.read.parquet(paths.alert_parts))
    return spark.read.parquet(paths.alerts).select(
        "vin", "event_date", "first_event_timestamp", "dtc_code", "critical_count", "business_date"
    )
