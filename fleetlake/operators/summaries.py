"""Daily health summary, service KPIs and the risk roll-up over them.

Group-bys use Spark's hash aggregation with partial (map-side) aggregation, so
a hot group such as a fleet test car's country costs one pre-aggregated row per
task before the shuffle. Grouping keys keep NULL as its own group, as SQL does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.schemas import DAILY_VEHICLE_HEALTH_SUMMARY, SERVICE_KPI_SUMMARY

SUMMARY_KEYS = [
    "business_date", "event_date", "country", "customer_region", "model", "model_year", "powertrain", "severity",
]
KPI_KEYS = [
    "business_date", "region", "dealer_id", "dealer_name", "country", "dealer_tier",
    "model", "model_year", "powertrain", "service_type",
]
RISK_KEYS = ["business_date", "model", "customer_region", "country"]

CRITICAL_ATTENTION = "CRITICAL_ATTENTION"
WATCHLIST = "WATCHLIST"
NORMAL = "NORMAL"


def _flagged() -> Column:
    return F.col("is_critical_event") | F.col("is_warning_event")


def daily_vehicle_health_summary(enriched: DataFrame) -> DataFrame:
    """One row per business date, event date, market, vehicle type and severity.

    Readings are first reduced to one row per (group, vehicle) with partial
    counts, sums and maxima; distinct vehicles, means and repeated-warning
    vehicles all follow from those partials. The per-vehicle flagged total
    across groups is a window over at most one row per group the vehicle
    appears in, so a hot vehicle never concentrates its readings in one task.
    """
    flagged = _flagged()
    per_vin = enriched.groupBy(*SUMMARY_KEYS, "vin").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("is_critical_event") & F.col("dtc_code").isNotNull()).alias("_crit_dtc"),
        F.count_if(flagged).alias("_flagged"),
        F.sum("odometer_km").alias("_odo_sum"),
        F.count("odometer_km").alias("_odo_n"),
        F.max("odometer_km").alias("_odo_max"),
        F.sum("battery_voltage").alias("_volt_sum"),
        F.count("battery_voltage").alias("_volt_n"),
        F.sum("engine_temp_c").alias("_temp_sum"),
        F.count("engine_temp_c").alias("_temp_n"),
    )
    per_vehicle_day = Window.partitionBy("business_date", "vin")
    per_vin = per_vin.withColumn("_flagged_day", F.sum("_flagged").over(per_vehicle_day))
    repeated = F.col("vin").isNotNull() & (F.col("_flagged") > 0) & (F.col("_flagged_day") >= 2)

    def mean(total: str, n: str) -> Column:
        return F.when(F.sum(n) > 0, F.sum(total) / F.sum(n))

    out = per_vin.groupBy(*SUMMARY_KEYS).agg(
        F.sum("_n").cast("bigint").alias("telemetry_event_count"),
        F.count("vin").alias("affected_vehicle_count"),
        F.sum("_crit_dtc").cast("bigint").alias("critical_dtc_count"),
        mean("_odo_sum", "_odo_n").alias("avg_odometer_km"),
        F.max("_odo_max").alias("max_odometer_km"),
        mean("_volt_sum", "_volt_n").alias("avg_battery_voltage"),
        mean("_temp_sum", "_temp_n").alias("avg_engine_temp_c"),
        F.count_if(repeated).alias("repeated_warning_vehicle_count"),
    )
    return out.select(*DAILY_VEHICLE_HEALTH_SUMMARY.columns)


def repeated_warning_vehicles(enriched: DataFrame) -> DataFrame:
    """Vehicles with two or more critical or warning readings in a business date."""
    return (
        enriched.where(_flagged() & F.col("vin").isNotNull())
        .groupBy("business_date", "vin")
        .agg(
            F.count(F.lit(1)).alias("flagged_event_count"),
            F.count_if(F.col("is_critical_event")).alias("critical_event_count"),
            F.count_if(F.col("is_warning_event")).alias("warning_event_count"),
        )
        .where(F.col("flagged_event_count") >= 2)
        .select("business_date", "vin", "flagged_event_count", "critical_event_count", "warning_event_count")
    )


def service_kpi_summary(
    visits: DataFrame, vehicles: DataFrame, dealers: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """Visit KPIs per dealer, vehicle type and service type.

    Visits take model attributes from the registry (on vin) and dealer name,
    country, region and tier from the dealer list; unknown keys give NULLs.
    ``by`` adds join keys (e.g. the business date of a multi-date batch).
    """
    veh = vehicles.select("vin", *by, "model", "model_year", "powertrain")
    dlr = dealers.select("dealer_id", *by, "dealer_name", "country", "region", "dealer_tier")
    joined = visits.join(veh, ["vin", *by], "left").join(dlr, ["dealer_id", *by], "left")
    out = joined.groupBy(*KPI_KEYS).agg(
        F.count(F.lit(1)).alias("service_event_count"),
        F.avg("service_duration_hours").alias("avg_service_duration_hours"),
        F.avg("labor_hours").alias("avg_labor_hours"),
        F.sum("parts_cost").cast("decimal(38,2)").alias("total_parts_cost"),
        (F.count_if(F.col("warranty_flag")) / F.count(F.lit(1))).cast("double").alias("warranty_service_rate"),
    )
    return out.select(*SERVICE_KPI_SUMMARY.columns)


#: What the risk view says of each group of the daily summary. Means are unweighted means of the rows' means, and
#: severity is compared exactly (case matters).
RISK_MEASURES = {
    "telemetry_events": "sum(telemetry_event_count)",
    "affected_vehicle_groups": "sum(affected_vehicle_count)",
    "critical_dtc_events": "sum(critical_dtc_count)",
    "warning_or_critical_events": "sum(CASE WHEN severity IN ('HIGH', 'CRITICAL') THEN telemetry_event_count ELSE 0 END)",
    "avg_battery_voltage": "avg(avg_battery_voltage)",
    "avg_engine_temp_c": "avg(avg_engine_temp_c)",
    "risk_band": f"""CASE WHEN sum(critical_dtc_count) > 0 THEN '{CRITICAL_ATTENTION}'
        WHEN sum(CASE WHEN severity = 'HIGH' THEN telemetry_event_count ELSE 0 END) > 0 THEN '{WATCHLIST}'
        ELSE '{NORMAL}' END""",
}


def vehicle_health_risk_story(summary: DataFrame) -> DataFrame:
    """Roll the daily summary up to date, model, region and country with a risk band."""
    return summary.groupBy(*RISK_KEYS).agg(*(F.expr(measure).alias(name) for name, measure in RISK_MEASURES.items()))


def risk_story_sql(summary: str) -> str:
    """``vehicle_health_risk_story`` as the text of a view over the table ``summary``."""
    measures = ", ".join(f"{measure} AS {name}" for name, measure in RISK_MEASURES.items())
    keys = ", ".join(RISK_KEYS)
    return f"SELECT {keys}, {measures} FROM {summary} GROUP BY {keys}"


RANKING_COLUMNS = [
    "business_date", "model", "customer_region", "country",
    "telemetry_events", "warning_or_critical_events", "critical_dtc_events", "risk_band",
]


def risk_ranking(story: DataFrame, business_date: str) -> DataFrame:
    """One date's groups, most critical first; ties broken on the group keys."""
    return (
        story.where(F.col("business_date") == F.lit(business_date))
        .select(*RANKING_COLUMNS)
        .orderBy(
            F.col("critical_dtc_events").desc_nulls_last(),
            F.col("warning_or_critical_events").desc_nulls_last(),
            F.col("telemetry_events").desc_nulls_last(),
            F.col("model").asc_nulls_last(),
            F.col("customer_region").asc_nulls_last(),
            F.col("country").asc_nulls_last(),
        )
    )


def risk_band_trend(story: DataFrame) -> DataFrame:
    """How often each model, region and country group lands in each band across dates."""
    band = F.col("risk_band")
    return story.groupBy("model", "customer_region", "country").agg(
        F.count_if(band == CRITICAL_ATTENTION).alias("dates_critical"),
        F.count_if(band == WATCHLIST).alias("dates_watchlist"),
        F.count_if(band == NORMAL).alias("dates_normal"),
        F.min(F.when(band == CRITICAL_ATTENTION, F.col("business_date"))).alias("first_critical_date"),
        F.max(F.when(band == CRITICAL_ATTENTION, F.col("business_date"))).alias("last_critical_date"),
        F.sum("telemetry_events").cast("bigint").alias("total_events"),
    )


def published_summary_duplicates(summary: DataFrame) -> DataFrame:
    """Summary groups stored more than once, and whether the copies are identical."""
    keys = ["business_date", "event_date", "country", "customer_region", "model", "model_year", "powertrain", "severity"]
    others = [c for c in summary.columns if c not in keys]
    grouped = summary.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*[F.col(c) for c in others])).alias("_distinct"),
    )
    return grouped.where(F.col("copies") > 1).select(
        *keys, F.col("copies"), (F.col("_distinct") == 1).alias("identical")
    )
