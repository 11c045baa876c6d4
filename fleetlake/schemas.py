"""Declared schemas of the raw feeds and the curated / published tables.

A ``TableSpec`` carries a table's data columns, its partition keys and the
folder name it is stored under. Schemas are applied on read, never inferred:
inference would turn a ``business_date`` folder into a DATE and ``007`` into 7.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str  # data columns, published order, partition columns included
    partition_keys: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def data_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.partition_keys]

    @property
    def file_schema(self) -> StructType:
        """Schema of the columns stored inside the files (keys live in folders)."""
        return StructType([f for f in self.schema.fields if f.name not in self.partition_keys])

    def with_keys(self, keys: tuple[str, ...]) -> "TableSpec":
        return TableSpec(self.name, self.ddl, keys)


def conform_to_schema(df, spec: TableSpec):
    """Select a table's columns by name in its declared order (extra columns are dropped)."""
    return df.select(*spec.columns)


def all_text(*names: str) -> StructType:
    """A schema of text columns, for raw feeds read as received."""
    return StructType([StructField(n, StringType()) for n in names])


# Raw feeds, as received: every field is text.
RAW_TELEMETRY_COLUMNS = (
    "business_date", "source_file", "vin", "event_timestamp", "odometer_km", "battery_voltage",
    "engine_temp_c", "oil_pressure_kpa", "tire_pressure_fl", "tire_pressure_fr", "tire_pressure_rl",
    "tire_pressure_rr", "dtc_code", "severity", "country",
)
RAW_SERVICE_COLUMNS = (
    "business_date", "source_file", "service_id", "vin", "dealer_id", "service_open_timestamp",
    "service_close_timestamp", "service_type", "warranty_flag", "labor_hours", "parts_cost",
    "service_status",
)
RAW_VEHICLE_COLUMNS = (
    "business_date", "source_file", "vin", "model", "model_year", "powertrain", "production_plant",
    "warranty_start_date", "customer_region",
)
RAW_DEALER_COLUMNS = ("dealer_id", "dealer_name", "country", "region", "dealer_tier")
RAW_SALES_COLUMNS = ("order_id", "customer_id", "product_name", "quantity", "unit_price", "order_date")

SENSOR_COLUMNS = (
    "odometer_km", "battery_voltage", "engine_temp_c", "oil_pressure_kpa",
    "tire_pressure_fl", "tire_pressure_fr", "tire_pressure_rl", "tire_pressure_rr",
)

VEHICLE_TELEMETRY_CLEAN = TableSpec(
    "vehicle_telemetry_clean",
    "source_file string, vin string, event_timestamp timestamp, event_date date, "
    "odometer_km double, battery_voltage double, engine_temp_c double, oil_pressure_kpa double, "
    "tire_pressure_fl double, tire_pressure_fr double, tire_pressure_rl double, tire_pressure_rr double, "
    "dtc_code string, severity string, source_zip string, pipeline_run_id string, ingested_at timestamp, "
    "business_date string, country string",
    ("business_date", "country"),
)

SERVICE_EVENTS_CLEAN = TableSpec(
    "service_events_clean",
    "source_file string, service_id string, vin string, dealer_id string, "
    "service_open_timestamp timestamp, service_close_timestamp timestamp, service_date date, "
    "service_type string, warranty_flag boolean, labor_hours double, parts_cost decimal(12,2), "
    "service_duration_hours double, service_status string, source_zip string, pipeline_run_id string, "
    "ingested_at timestamp, business_date string",
    ("business_date",),
)

VEHICLE_HEALTH_ENRICHED = TableSpec(
    "vehicle_health_enriched",
    "source_file string, vin string, event_timestamp timestamp, event_date date, odometer_km double, "
    "battery_voltage double, engine_temp_c double, oil_pressure_kpa double, tire_pressure_fl double, "
    "tire_pressure_fr double, tire_pressure_rl double, tire_pressure_rr double, dtc_code string, "
    "severity string, country string, business_date string, source_zip string, pipeline_run_id string, "
    "ingested_at timestamp, model_year int, powertrain string, production_plant string, "
    "warranty_start_date date, customer_region string, dealer_id string, service_type string, "
    "service_status string, warranty_flag boolean, service_duration_hours double, dealer_name string, "
    "region string, dealer_tier string, is_critical_event boolean, is_warning_event boolean, model string",
    ("business_date", "model"),
)

DAILY_VEHICLE_HEALTH_SUMMARY = TableSpec(
    "daily_vehicle_health_summary",
    "business_date string, event_date date, country string, customer_region string, model_year int, "
    "powertrain string, severity string, telemetry_event_count bigint, affected_vehicle_count bigint, "
    "critical_dtc_count bigint, avg_odometer_km double, max_odometer_km double, "
    "avg_battery_voltage double, avg_engine_temp_c double, repeated_warning_vehicle_count bigint, "
    "model string",
    ("business_date", "model"),
)

SERVICE_KPI_SUMMARY = TableSpec(
    "service_kpi_summary",
    "business_date string, dealer_id string, dealer_name string, country string, dealer_tier string, "
    "model string, model_year int, powertrain string, service_type string, service_event_count bigint, "
    "avg_service_duration_hours double, avg_labor_hours double, total_parts_cost decimal(38,2), "
    "warranty_service_rate double, region string",
    ("business_date", "region"),
)

REJECTS = TableSpec(
    "rejects",
    "pipeline_run_id string, reject_reason string, record_json string, rejected_at timestamp, "
    "business_date string, dataset_name string",
    ("business_date", "dataset_name"),
)

DATA_QUALITY_REPORT = TableSpec(
    "data_quality_report",
    "dataset_name string, metric_name string, metric_value bigint, status string, business_date string, "
    "pipeline_run_id string, reported_at timestamp",
    ("business_date",),
)

CLEAN_SALES = TableSpec(
    "clean_sales",
    "order_id string, customer_id string, product_name string, quantity int, unit_price double, "
    "total_amount double, order_date date",
    ("order_date",),
)

# The seven curated vehicle-health tables, in registration order.
CURATED_TABLES = (
    VEHICLE_TELEMETRY_CLEAN,
    SERVICE_EVENTS_CLEAN,
    VEHICLE_HEALTH_ENRICHED,
    DAILY_VEHICLE_HEALTH_SUMMARY,
    SERVICE_KPI_SUMMARY,
    REJECTS,
    DATA_QUALITY_REPORT,
)

# The four tables that are staged and published one business date at a time.
PUBLISHED_TABLES = (
    VEHICLE_HEALTH_ENRICHED,
    DAILY_VEHICLE_HEALTH_SUMMARY,
    SERVICE_KPI_SUMMARY,
    DATA_QUALITY_REPORT,
)

SPECS = {s.name: s for s in CURATED_TABLES + (CLEAN_SALES,)}
