"""Hand-computed cases on small rows built here (including odd rows)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.functions import parse_finite_double, parse_flag, parse_iso_date, parse_utc_timestamp, parse_whole_number
from fleetlake.operators import cleaning, enrichment, quality, sales, summaries
from fleetlake.schemas import DAILY_VEHICLE_HEALTH_SUMMARY, RAW_TELEMETRY_COLUMNS
from fleetlake.session import RunContext

CTX = RunContext.create("2026-03-15", "run-1", dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc))


def test_parsers_accept_only_declared_forms(spark):
    rows = [
        ("2026-03-04 20:45:51", "1.5", "true", "2026-03-04", "2"),
        ("2026-03-04T20:45:51Z", "1.2e3", "Y", "2026-02-29", "2.0"),
        ("2026-03-04T20:45:51.429Z", "NaN", "no", "2026/03/04", "2.5"),
        ("2026-02-30 10:00:00", "Infinity", "unknown", "n/a", "two"),
        ("1771783164000", "12,5", "0", None, "-1"),
        ("not-a-time", "-0.25", None, "2024-02-29", "1e1"),
    ]
    df = spark.createDataFrame(rows, "ts string, num string, flag string, d string, q string")
    out = df.select(
        F.unix_micros(parse_utc_timestamp("ts")).alias("ts"),
        parse_finite_double("num").alias("num"),
        parse_flag("flag").alias("flag"),
        parse_iso_date("d").alias("d"),
        parse_whole_number("q").alias("q"),
    ).collect()
    base = 1772657151000000
    assert [r.ts for r in out] == [base, base, base + 429000, None, None, None]
    assert [r.num for r in out] == [1.5, 1200.0, None, None, None, -0.25]
    assert [r.flag for r in out] == [True, True, False, None, False, None]
    assert [r.d for r in out] == [dt.date(2026, 3, 4), None, None, None, None, dt.date(2024, 2, 29)]
    assert [r.q for r in out] == [2, 2, None, None, -1, 10]


def _reading(**kw):
    base = {c: None for c in RAW_TELEMETRY_COLUMNS}
    base.update(business_date="2026-03-15", source_file="f1", vin="VIN00000000000001", event_timestamp="2026-03-15 10:00:00")
    base.update(kw)
    return tuple(base[c] for c in RAW_TELEMETRY_COLUMNS)


def test_telemetry_reject_reasons_and_kept_copy(spark):
    # Made-up readings covering each rule in order and a duplicate key.
    rows = [
        _reading(vin="  ", odometer_km="-5"),                               # missing_key wins over out_of_range
        _reading(vin="vin00000000000002", event_timestamp="yesterday"),      # invalid_timestamp
        _reading(vin="VIN00000000000003", battery_voltage="NaN"),           # invalid_value
        _reading(vin="VIN00000000000004", country="USA"),                   # invalid_value
        _reading(vin="VIN00000000000005", severity="crit"),                 # invalid_value
        _reading(vin="VIN00000000000006", odometer_km="-1"),                # out_of_range
        _reading(vin="VIN00000000000007", odometer_km="20", severity=" high "),
        _reading(vin="vin00000000000007 ", odometer_km="10", event_timestamp="2026-03-15T10:00:00Z"),
        _reading(vin="VIN00000000000008", country=" de "),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_TELEMETRY_COLUMNS))
    tagged = {r.vin: r.reject_reason for r in cleaning.tag_telemetry(raw).select("vin", "reject_reason").collect() if r.reject_reason}
    reasons = sorted(r.reject_reason for r in cleaning.tag_telemetry(raw).where("reject_reason is not null").collect())
    assert reasons == ["duplicate", "invalid_timestamp", "invalid_value", "invalid_value", "invalid_value", "missing_key", "out_of_range"]
    assert tagged["VIN00000000000002"] == "invalid_timestamp"
    clean = cleaning.clean_telemetry(raw, CTX).collect()
    kept = {r.vin: r for r in clean}
    assert set(kept) == {"VIN00000000000007", "VIN00000000000008"}
    assert kept["VIN00000000000007"].odometer_km == 10.0  # smallest by the other columns
    assert kept["VIN00000000000007"].severity is None
    assert kept["VIN00000000000008"].country == "DE"
    assert kept["VIN00000000000008"].source_zip == "vehicle_health_2026_03_15.zip"


def test_reject_rate_gate_boundary(spark):
    def gate(n_rejected, n_total):
        rows = [("d", "x" if i < n_rejected else None) for i in range(n_total)]
        t = spark.createDataFrame(rows, "dealer_id string, reject_reason string") if rows else spark.createDataFrame(
            [], "dealer_id string, reject_reason string"
        )
        report = quality.data_quality_report({quality.DEALERS: t}, CTX, 0.10)
        return quality.reject_rate_gate(report, 0.10).collect()[0], {r.status for r in report.collect()}

    ok, status = gate(10, 100)
    assert ok.passed and status == {"WARN"} and abs(ok.reject_rate - 0.1) < 1e-12
    bad, status = gate(11, 100)
    assert not bad.passed and status == {"FAIL"}
    empty, status = gate(0, 0)
    assert empty.passed and empty.reject_rate is None and status == {"WARN"}
    clean, status = gate(0, 5)
    assert clean.passed and status == {"PASS"}


def test_risk_rollup_golden_case(spark):
    # One date, region and country; unweighted means; case-sensitive severity.
    rows = [
        ("A", "CRITICAL", 1, 1, 1, 10.0),
        ("A", "LOW", 9, 1, 0, 14.0),
        ("B", "HIGH", 3, 2, 0, 12.0),
        ("C", "CRITICAL", 2, 1, 0, None),
        ("D", "high", 4, 1, None, 13.0),
    ]
    df = spark.createDataFrame(
        rows, "model string, severity string, telemetry_event_count bigint, affected_vehicle_count bigint, "
        "critical_dtc_count bigint, avg_battery_voltage double"
    ).withColumns({"business_date": F.lit("2024-01-15"), "customer_region": F.lit("EMEA"), "country": F.lit("DE"),
                   "avg_engine_temp_c": F.lit(90.0)})
    story = summaries.vehicle_health_risk_story(df)
    ranked = summaries.risk_ranking(story, "2024-01-15").collect()
    assert [r.model for r in ranked] == ["A", "B", "C", "D"]
    by = {r.model: r for r in story.collect()}
    assert (by["A"].telemetry_events, by["A"].affected_vehicle_groups, by["A"].critical_dtc_events) == (10, 2, 1)
    assert by["A"].warning_or_critical_events == 1 and by["A"].avg_battery_voltage == 12.0
    assert [by[m].risk_band for m in "ABCD"] == ["CRITICAL_ATTENTION", "WATCHLIST", "NORMAL", "NORMAL"]
    assert by["C"].avg_battery_voltage is None and by["D"].critical_dtc_events is None
    assert by["D"].warning_or_critical_events == 0


def test_sales_rollup_golden_case(spark):
    rows = [("o1", 2, 20.25), ("o1", 1, 5.50), ("o2", 3, 9.00), (None, 1, 1.00)]
    df = spark.createDataFrame(rows, "order_id string, quantity int, total_amount double").withColumn(
        "order_date", F.lit(dt.date(2026, 3, 1))
    )
    r = sales.sales_revenue_by_order_date(df).collect()[0]
    assert (r.order_count, r.units_sold, r.total_revenue) == (2, 7, 35.75)


def test_sales_amount_rounds_half_up_exactly(spark):
    rows = [("f", "1", "C", "P", "3", "0.335", "2026-03-01"), ("f", "2", "C", "P", "1", "1.005", "2026-03-01"),
            ("f", "3", "C", "P", "2.0", "1.2e3", "2026-03-01"), ("f", "4", "C", "P", "0", "1", "2026-03-01"),
            ("f", "5", "C", "P", "1", "$1", "2026/03/01"), ("f", None, "C", "P", "two", "1", "2026-03-01")]
    raw = spark.createDataFrame(rows, "source_file string, order_id string, customer_id string, product_name string, "
                                "quantity string, unit_price string, order_date string")
    clean = {r.order_id: r.total_amount for r in cleaning.clean_sales(raw).collect()}
    assert clean == {"1": 1.01, "2": 1.01, "3": 2400.0}
    rejected = {r.order_id: r.reject_reason for r in cleaning.sales_rejected_lines(raw).collect()}
    assert rejected == {"4": "out_of_range", "5": "invalid_timestamp", None: "missing_key"}


def test_repeated_warning_counts_across_groups(spark):
    # Vehicle v1 has one flagged reading in each of two groups: repeated in both.
    rows = [("v1", "DE", "CRITICAL", "P1"), ("v1", "FR", "HIGH", None), ("v2", "DE", "HIGH", None), ("v3", "DE", "LOW", None)]
    df = spark.createDataFrame(rows, "vin string, country string, severity string, dtc_code string").withColumns({
        "business_date": F.lit("2026-03-15"), "event_date": F.lit(dt.date(2026, 3, 15)), "customer_region": F.lit("EMEA"),
        "model": F.lit("M"), "model_year": F.lit(2024), "powertrain": F.lit("BEV"), "odometer_km": F.lit(1.0),
        "battery_voltage": F.lit(None).cast("double"), "engine_temp_c": F.lit(80.0)})
    enriched = enrichment.flag_severity(df)
    summary = summaries.daily_vehicle_health_summary(enriched)
    assert summary.columns == DAILY_VEHICLE_HEALTH_SUMMARY.columns
    got = {(r.country, r.severity): (r.repeated_warning_vehicle_count, r.critical_dtc_count) for r in summary.collect()}
    assert got == {("DE", "CRITICAL"): (1, 1), ("FR", "HIGH"): (1, 0), ("DE", "HIGH"): (0, 0), ("DE", "LOW"): (0, 0)}
    listed = summaries.repeated_warning_vehicles(enriched).collect()
    assert [(r.vin, r.flagged_event_count, r.critical_event_count, r.warning_event_count) for r in listed] == [("v1", 2, 1, 1)]
