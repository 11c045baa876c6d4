"""Fleet, service-history, sales and storage plans over the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import activity, cleaning, faults, fleet, partitions, quality, sales, service, vehicles, workshop
from fleetlake.plans import state
from fleetlake.session import new_work_dir, shared_dir, use_utc
from fleetlake.sources.tables import Feeds

# Registry snapshot date used to attach models to fleet-wide analyses.
MODEL_SNAPSHOT_DATE = "2026-03-29"
# Readings are complete up to this time (UTC).
READINGS_END = "2026-03-30 00:00:00"


def _feeds(spark: SparkSession, folder: str) -> Feeds:
    use_utc(spark)
    shared_dir(spark)
    return Feeds(spark, folder)


# --- telemetry across all batches -------------------------------------------


def fleet_readings(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.fleet_readings(_feeds(spark, folder).telemetry_readings)


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.kept_readings_all_dates(_feeds(spark, folder).telemetry_readings)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.late_arrival_profile(_kept(spark, folder))


def resent_readings(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.resent_readings(_kept(spark, folder))


def odometer_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.odometer_regressions(fleet_readings(spark, folder))


def _models(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_vehicle_registry(_feeds(spark, folder).vehicle_registry, MODEL_SNAPSHOT_DATE)


def top_dtc_codes_by_model(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return fleet.top_dtc_codes_by_model(fleet_readings(spark, folder), _models(spark, folder), k)


def vehicle_daily_sensor_profile(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.vehicle_daily_sensor_profile(fleet_readings(spark, folder))


def unknown_vehicle_readings(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.unknown_vehicle_readings(_kept(spark, folder), _feeds(spark, folder).vehicle_registry)


def silent_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.silent_vehicles(
        fleet_readings(spark, folder), _feeds(spark, folder).vehicle_registry, MODEL_SNAPSHOT_DATE
    )


def service_visit_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return service.service_visit_current_state(_feeds(spark, folder).service_visits)


def time_since_last_service(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.time_since_last_service(fleet_readings(spark, folder), service_visit_current_state(spark, folder))


def trip_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    return fleet.trip_sessions(fleet_readings(spark, folder), gap_seconds)


def approx_distinct_vehicles_by_model_day(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.approx_distinct_vehicles_by_model_day(fleet_readings(spark, folder), _models(spark, folder))


def approx_sensor_quantiles_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.approx_sensor_quantiles_by_model(fleet_readings(spark, folder), _models(spark, folder))


def stored_visit_state(spark: SparkSession, folder: str) -> DataFrame:
    """The latest state of every visit, from a state table that the feed's dates are merged into."""
    return state.merge_service_visits(spark, new_work_dir(spark, "visits"), _feeds(spark, folder).service_visits)


def stored_registry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of each vehicle's attributes, from a history that the feed's dates are merged into."""
    return state.merge_vehicle_registry(spark, new_work_dir(spark, "registry"), _feeds(spark, folder).vehicle_registry)


def vehicle_registry_history(spark: SparkSession, folder: str) -> DataFrame:
    return service.vehicle_registry_history(_feeds(spark, folder).vehicle_registry)


def _dealers(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_dealer_directory(_feeds(spark, folder).dealer_directory)


def dealer_visit_ranking(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return service.dealer_visit_ranking(service_visit_current_state(spark, folder), _dealers(spark, folder), k)


def approx_service_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return service.approx_service_duration_quantiles(service_visit_current_state(spark, folder), _dealers(spark, folder))


def dealer_repeat_visits(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    return service.dealer_repeat_visits(service_visit_current_state(spark, folder), days)


def warranty_claim_audit(spark: SparkSession, folder: str, warranty_months: int = 36) -> DataFrame:
    return service.warranty_claim_audit(
        service_visit_current_state(spark, folder), _models(spark, folder), warranty_months
    )


# --- faults and limits ----------------------------------------------------------


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings with their copies, for questions that copies don't change."""
    checked = cleaning.check_telemetry(_feeds(spark, folder).telemetry_readings)
    return checked.where(F.col("reject_reason").isNull())


def fault_concentration_by_build(spark: SparkSession, folder: str) -> DataFrame:
    return faults.fault_concentration_by_build(_valid(spark, folder), _models(spark, folder))


def fault_recurrence_after_service(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    return faults.fault_recurrence_after_service(
        _valid(spark, folder), service_visit_current_state(spark, folder), READINGS_END, days
    )


def sensor_threshold_breaches(spark: SparkSession, folder: str) -> DataFrame:
    ranges = _feeds(spark, folder).sensor_safe_ranges
    return faults.sensor_threshold_breaches(fleet_readings(spark, folder), _models(spark, folder), ranges)


def reject_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per business date, dataset and reason, over every telemetry batch date."""
    f = _feeds(spark, folder)
    return quality.reject_reason_breakdown(
        f.telemetry_readings, f.service_visits, f.vehicle_registry, f.dealer_directory
    )


# --- sales ------------------------------------------------------------------


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sales(_feeds(spark, folder).sales_order_lines)


def sales_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.sales_rejected_lines(_feeds(spark, folder).sales_order_lines)


def sales_revenue_by_order_date(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_revenue_by_order_date(clean_sales(spark, folder))


def sales_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_order_totals(clean_sales(spark, folder))


def sales_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_customer_summary(clean_sales(spark, folder))


def sales_top_products_by_month(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return sales.sales_top_products_by_month(clean_sales(spark, folder), k)


def sales_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_monthly_revenue(clean_sales(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return sales.products_bought_together(clean_sales(spark, folder))


def approx_sales_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales.approx_sales_distinct_customers_by_month(clean_sales(spark, folder))


# --- storage listing and catalog ---------------------------------------------


def discover_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return partitions.discover_partitions(spark, _feeds(spark, folder).storage_listing)


def find_new_partitions(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return partitions.find_new_partitions(spark, f.storage_listing, f.catalog_partitions)


def stale_registered_partitions(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return partitions.stale_registered_partitions(spark, f.storage_listing, f.catalog_partitions)


def storage_layout_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return partitions.storage_layout_anomalies(spark, _feeds(spark, folder).storage_listing)


# --- codes and models -----------------------------------------------------------


def dtc_cooccurrence_groups(spark: SparkSession, folder: str, min_support: int = 3) -> DataFrame:
    from fleetlake.operators.codes import dtc_cooccurrence_groups as groups

    return groups(fleet_readings(spark, folder), min_support)


def sensor_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    from fleetlake.operators.models import sensor_anomaly_scores as scores

    return scores(fleet_readings(spark, folder), _models(spark, folder))


def next_day_critical_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    from fleetlake.operators.models import next_day_critical_risk

    return next_day_critical_risk(fleet_readings(spark, folder), _models(spark, folder))


def fleet_usage_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    from fleetlake.operators.models import fleet_usage_clusters as clusters

    return clusters(fleet_readings(spark, folder), _models(spark, folder), k)


def open_visit_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return service.open_visit_backlog(service_visit_current_state(spark, folder), _dealers(spark, folder))


def invalid_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_value_profile(_feeds(spark, folder).telemetry_readings)


def invalid_text_patterns(spark: SparkSession, folder: str) -> DataFrame:
    from fleetlake.operators.invalid_text import invalid_text_patterns as patterns

    feeds = _feeds(spark, folder)
    return patterns(feeds.telemetry_readings, feeds.service_visits, feeds.vehicle_registry)


def dealer_workshop_occupancy(spark: SparkSession, folder: str, end: str = READINGS_END) -> DataFrame:
    return workshop.dealer_workshop_occupancy(service_visit_current_state(spark, folder), end)


def vehicle_current_status(spark: SparkSession, folder: str) -> DataFrame:
    visits = service_visit_current_state(spark, folder)
    return vehicles.vehicle_current_status(fleet_readings(spark, folder), visits, _models(spark, folder))


def sensor_wear_trends(spark: SparkSession, folder: str) -> DataFrame:
    return vehicles.sensor_wear_trends(fleet_readings(spark, folder))


def maintenance_due_forecast(spark: SparkSession, folder: str, interval_km: int = 15_000) -> DataFrame:
    return vehicles.maintenance_due_forecast(fleet_readings(spark, folder), service_visit_current_state(spark, folder), interval_km)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_cohort_retention(clean_sales(spark, folder))


def active_vehicles_by_period(
    spark: SparkSession, folder: str, first_date: str = "2026-03-02", last_date: str = "2026-03-29"
) -> DataFrame:
    """Vehicles active in the last 1, 7 and 28 days per region, answered from stored daily states."""
    path = f"{new_work_dir(spark, 'activity')}/states"
    registry = cleaning.clean_vehicle_registry(_feeds(spark, folder).vehicle_registry, last_date)
    activity.daily_states(fleet_readings(spark, folder), registry).write.parquet(path)
    return activity.active_vehicles(spark.read.parquet(path), first_date, last_date)
