"""Per-date vehicle-health plans over the raw feed tables of a data folder.

Each function takes (spark, folder, ...) and returns a lazy DataFrame; the
business date is a string-equality filter that reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import cleaning, enrichment, quality, summaries
from fleetlake.session import RunContext, shared_dir, use_utc
from fleetlake.sources.tables import Feeds

DEFAULT_DATE = "2026-03-15"


def default_context(business_date: str) -> RunContext:
    """A deterministic run context for read-only queries of a date."""
    ts = dt.datetime.fromisoformat(business_date).replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    return RunContext.create(business_date, f"vehicle_health_{business_date}", ts)


def _feeds(spark: SparkSession, folder: str) -> Feeds:
    use_utc(spark)
    shared_dir(spark)
    return Feeds(spark, folder)


def clean_telemetry(spark: SparkSession, folder: str, d: str = DEFAULT_DATE, ctx: RunContext | None = None) -> DataFrame:
    f = _feeds(spark, folder)
    return cleaning.clean_telemetry(f.telemetry_readings, ctx or default_context(d))


def clean_service_events(
    spark: SparkSession, folder: str, d: str = DEFAULT_DATE, ctx: RunContext | None = None
) -> DataFrame:
    f = _feeds(spark, folder)
    return cleaning.clean_service_events(f.service_visits, ctx or default_context(d))


def clean_vehicle_registry(spark: SparkSession, folder: str, d: str = DEFAULT_DATE) -> DataFrame:
    f = _feeds(spark, folder)
    return cleaning.clean_vehicle_registry(f.vehicle_registry, d)


def clean_dealer_directory(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return cleaning.clean_dealer_directory(f.dealer_directory)


def tagged_batch(spark: SparkSession, folder: str, d: str) -> dict[str, DataFrame]:
    f = _feeds(spark, folder)
    return quality.tag_batch(f.telemetry_readings, f.service_visits, f.vehicle_registry, f.dealer_directory, d)


def quarantine_rejects(spark: SparkSession, folder: str, d: str = DEFAULT_DATE, ctx: RunContext | None = None) -> DataFrame:
    return quality.quarantine_rejects(tagged_batch(spark, folder, d), ctx or default_context(d))


def data_quality_report(
    spark: SparkSession, folder: str, d: str = DEFAULT_DATE, ctx: RunContext | None = None,
    max_rate: float = quality.DEFAULT_MAX_REJECT_RATE,
) -> DataFrame:
    return quality.data_quality_report(tagged_batch(spark, folder, d), ctx or default_context(d), max_rate)


def reject_rate_gate(
    spark: SparkSession, folder: str, d: str = DEFAULT_DATE, max_rate: float = quality.DEFAULT_MAX_REJECT_RATE
) -> DataFrame:
    return quality.reject_rate_gate(data_quality_report(spark, folder, d, max_rate=max_rate), max_rate)


def _clean_inputs(spark: SparkSession, folder: str, d: str, ctx: RunContext):
    f = _feeds(spark, folder)
    readings = cleaning.clean_telemetry(f.telemetry_readings, ctx)
    vehicles = cleaning.clean_vehicle_registry(f.vehicle_registry, d)
    visits = cleaning.clean_service_events(f.service_visits, ctx)
    dealers = cleaning.clean_dealer_directory(f.dealer_directory)
    return readings, vehicles, visits, dealers


def flag_severity(spark: SparkSession, folder: str, d: str = DEFAULT_DATE) -> DataFrame:
    readings = clean_telemetry(spark, folder, d)
    return enrichment.flag_severity(readings).select(
        "vin", "event_timestamp", "dtc_code", "severity", "is_critical_event", "is_warning_event"
    )


def enrich_with_vehicle(spark: SparkSession, folder: str, d: str = DEFAULT_DATE) -> DataFrame:
    readings = clean_telemetry(spark, folder, d).select("vin", "event_timestamp", "dtc_code", "country")
    vehicles = clean_vehicle_registry(spark, folder, d)
    return enrichment.enrich_with_vehicle(readings, vehicles).select(
        "vin", "event_timestamp", "dtc_code", "country", *cleaning.VEHICLE_ATTRIBUTES
    )


def enrich_with_service(spark: SparkSession, folder: str, d: str = DEFAULT_DATE) -> DataFrame:
    readings = clean_telemetry(spark, folder, d).select("vin", "event_timestamp", "dtc_code")
    visits = clean_service_events(spark, folder, d)
    return enrichment.enrich_with_service(readings, visits).select(
        "vin", "event_timestamp", "dtc_code", *enrichment.SERVICE_ATTRIBUTES
    )


def enrich_with_dealer(spark: SparkSession, folder: str, d: str = DEFAULT_DATE) -> DataFrame:
    with_visit = enrich_with_service(spark, folder, d).select("vin", "event_timestamp", "dtc_code", "dealer_id")
    dealers = clean_dealer_directory(spark, folder)
    return enrichment.enrich_with_dealer(with_visit, dealers).select(
        "vin", "event_timestamp", "dtc_code", "dealer_id", *enrichment.DEALER_ATTRIBUTES
    )


def vehicle_health_enriched(
    spark: SparkSession, folder: str, d: str = DEFAULT_DATE, ctx: RunContext | None = None
) -> DataFrame:
    ctx = ctx or default_context(d)
    readings, vehicles, visits, dealers = _clean_inputs(spark, folder, d, ctx)
    return enrichment.vehicle_health_enriched(readings, vehicles, visits, dealers)


def daily_vehicle_health_summary(spark: SparkSession, folder: str, d: str = DEFAULT_DATE) -> DataFrame:
    return summaries.daily_vehicle_health_summary(vehicle_health_enriched(spark, folder, d))


def repeated_warning_vehicles(spark: SparkSession, folder: str, d: str = DEFAULT_DATE) -> DataFrame:
    return summaries.repeated_warning_vehicles(vehicle_health_enriched(spark, folder, d))


def service_kpi_summary(spark: SparkSession, folder: str, d: str = DEFAULT_DATE) -> DataFrame:
    ctx = default_context(d)
    f = _feeds(spark, folder)
    visits = cleaning.clean_service_events(f.service_visits, ctx)
    vehicles = cleaning.clean_vehicle_registry(f.vehicle_registry, d)
    dealers = cleaning.clean_dealer_directory(f.dealer_directory)
    return summaries.service_kpi_summary(visits, vehicles, dealers)


def vehicle_health_risk_story(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return summaries.vehicle_health_risk_story(f.published_health_summary)


def risk_ranking(spark: SparkSession, folder: str, d: str = DEFAULT_DATE) -> DataFrame:
    return summaries.risk_ranking(vehicle_health_risk_story(spark, folder), d)


def fleet_attention_for_date(spark: SparkSession, folder: str, d: str = DEFAULT_DATE) -> DataFrame:
    """Which models, regions and countries need attention on a date, from raw feeds.

    Clean readings with their vehicle attributes and severity flags are summarised
    like the daily summary (visits and dealers do not change its groups), rolled up
    like the risk view and ranked.
    """
    f = _feeds(spark, folder)
    readings = cleaning.clean_telemetry(f.telemetry_readings, default_context(d))
    vehicles = cleaning.clean_vehicle_registry(f.vehicle_registry, d)
    enriched = enrichment.flag_severity(enrichment.enrich_with_vehicle(readings, vehicles))
    summary = summaries.daily_vehicle_health_summary(enriched)
    return summaries.risk_ranking(summaries.vehicle_health_risk_story(summary), d)


def risk_band_trend(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.risk_band_trend(vehicle_health_risk_story(spark, folder))


def published_summary_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return summaries.published_summary_duplicates(f.published_health_summary)
