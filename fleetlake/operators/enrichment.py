"""Attach vehicle, service-visit, dealer and severity context to clean readings.

All joins are left joins on keys that are unique on the dimension side, so the
reading count is kept. The enriched table first gathers what is known of each
vehicle, then joins the readings once: they are shuffled once at most, and
adaptive execution can split the partition of a vehicle that sends very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.cleaning import VEHICLE_ATTRIBUTES
from fleetlake.schemas import VEHICLE_HEALTH_ENRICHED

SERVICE_ATTRIBUTES = ["service_id", "dealer_id", "service_type", "service_status", "warranty_flag", "service_duration_hours"]
DEALER_ATTRIBUTES = ["dealer_name", "region", "dealer_tier"]


def flag_severity(readings: DataFrame) -> DataFrame:
    """Add ``is_critical_event`` (CRITICAL) and ``is_warning_event`` (HIGH); never NULL."""
    return readings.withColumns(
        {
            "is_critical_event": F.col("severity").eqNullSafe(F.lit("CRITICAL")),
            "is_warning_event": F.col("severity").eqNullSafe(F.lit("HIGH")),
        }
    )


def enrich_with_vehicle(readings: DataFrame, vehicles: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Left-join the registry's attributes on vin; unknown vehicles get NULLs.

    ``by`` adds join keys, e.g. ``("business_date",)`` when ``vehicles`` holds
    the registry as of each business date of a multi-date batch.
    """
    dim = vehicles.select("vin", *by, *VEHICLE_ATTRIBUTES)
    return readings.join(dim, on=["vin", *by], how="left")


def latest_visit_per_vehicle(services: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One visit per vin (and ``by`` keys): the latest open time, then the greatest service_id.

    A max over a struct is a plain aggregation with map-side partial results,
    so a vehicle with many visits does not concentrate in one task.
    """
    ranked = services.groupBy("vin", *by).agg(
        F.max(
            F.struct(
                F.col("service_open_timestamp").alias("_open"),
                F.col("service_id").alias("_sid"),
                *[F.col(c) for c in SERVICE_ATTRIBUTES if c != "service_id"],
            )
        ).alias("_v")
    )
    return ranked.select(
        "vin",
        *by,
        F.col("_v._sid").alias("service_id"),
        *[F.col(f"_v.{c}").alias(c) for c in SERVICE_ATTRIBUTES if c != "service_id"],
    )


def enrich_with_service(readings: DataFrame, services: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Attach the vehicle's latest visit of the same business date (may open after the reading)."""
    return readings.join(latest_visit_per_vehicle(services, by), on=["vin", *by], how="left")


def enrich_with_dealer(readings: DataFrame, dealers: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Attach dealer name, region and tier through ``dealer_id``; the dealer's country is not added."""
    dim = dealers.select("dealer_id", *by, *DEALER_ATTRIBUTES)
    return readings.join(dim, on=["dealer_id", *by], how="left")


def vehicle_context(
    vehicles: DataFrame, services: DataFrame, dealers: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """One row per vin (and ``by`` keys): registry attributes, latest visit and its dealer."""
    visits = enrich_with_dealer(latest_visit_per_vehicle(services, by), dealers, by)
    return vehicles.select("vin", *by, *VEHICLE_ATTRIBUTES).join(visits, on=["vin", *by], how="full")


def vehicle_health_enriched(
    clean_readings: DataFrame,
    vehicles: DataFrame,
    services: DataFrame,
    dealers: DataFrame,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """The 35-column enriched fact table: one row per clean reading.

    With ``by=("business_date",)`` the three dimensions are matched within each
    reading's business date, so one call enriches several dates at once.
    """
    context = vehicle_context(vehicles, services, dealers, by)
    out = flag_severity(clean_readings.join(context, on=["vin", *by], how="left"))
    return out.select(*VEHICLE_HEALTH_ENRICHED.columns)
