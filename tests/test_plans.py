"""Physical-plan checks: filters reach the scan and the queries stay on the JVM."""

from __future__ import annotations

import pytest

from fleetlake.plans import fleet, vehicle_health

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_business_date_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(vehicle_health.clean_telemetry(spark, small_dir, "2026-03-15"))
    assert "EqualTo(business_date,2026-03-15)" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(vehicle_health.risk_ranking(spark, small_dir))
    scan = [line for line in text.splitlines() if "published_health_summary" in line and "ReadSchema" in line]
    assert scan and "avg_odometer_km" not in scan[0] and "max_odometer_km" not in scan[0]


@pytest.mark.parametrize("module,name", [
    (vehicle_health, "vehicle_health_enriched"),
    (vehicle_health, "daily_vehicle_health_summary"),
    (vehicle_health, "data_quality_report"),
    (fleet, "fleet_readings"),
    (fleet, "trip_sessions"),
    (fleet, "time_since_last_service"),
    (fleet, "sales_top_products_by_month"),
    (fleet, "discover_partitions"),
])
def test_no_python_evaluation(spark, small_dir, module, name):
    text = plan_text(getattr(module, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), name


def test_readings_are_parsed_once(spark, small_dir):
    """A filter on all rules would move below the shuffle and parse each sensor value there as well."""
    plan = fleet.fleet_readings(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("battery_voltage" in line for line in filters)


def test_readings_are_not_computed_again_for_each_use(spark, small_dir):
    for name in ("odometer_regressions", "trip_sessions"):
        assert "parquet" not in plan_text(getattr(fleet, name)(spark, small_dir)).lower(), name
