"""Forms of unreadable text, against hand-computed rows. All values are made up for the tests."""

from __future__ import annotations

from fleetlake.operators.invalid_text import invalid_text_patterns
from fleetlake.schemas import RAW_SERVICE_COLUMNS, RAW_TELEMETRY_COLUMNS, RAW_VEHICLE_COLUMNS


def records(spark, columns, rows):
    columns = list(dict.fromkeys(("business_date", "source_file", *columns)))
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


def test_one_row_per_form(spark):
    a = {"business_date": "2026-03-02", "source_file": "north/2/t.csv", "event_timestamp": "1772409600000"}
    b = {**a, "business_date": "2026-03-04", "event_timestamp": " 1772409500000 ", "source_file": "north/2/u.csv"}
    fine = {**a, "event_timestamp": "2026-03-02 10:00:00", "odometer_km": "-5", "severity": " low", "country": "de", "battery_voltage": " "}
    odd = {**fine, "source_file": "t.csv", "odometer_km": "1,5", "country": "D9", "severity": "Größe٣", "engine_temp_c": "12\n"}
    telemetry = records(spark, RAW_TELEMETRY_COLUMNS, [a, a, b, fine, odd])
    visit = {"business_date": "2026-03-05", "source_file": None, "service_open_timestamp": "soon", "parts_cost": "EUR 8.10", "warranty_flag": "N"}
    vehicle = {"business_date": "2026-03-05", "source_file": "v/", "model_year": "20x6", "warranty_start_date": "2026-02-30"}
    found = invalid_text_patterns(telemetry, records(spark, RAW_SERVICE_COLUMNS, [visit]), records(spark, RAW_VEHICLE_COLUMNS, [vehicle]))
    one = lambda day: (day, day)
    assert {tuple(r) for r in found.collect()} == {
        ("telemetry", "north/2", "event_timestamp", "9999999999999", 3, "1772409500000", "2026-03-02", "2026-03-04"),
        ("telemetry", "t.csv", "odometer_km", "9,9", 1, "1,5", *one("2026-03-02")),
        ("telemetry", "t.csv", "country", "a9", 1, "D9", *one("2026-03-02")),
        ("telemetry", "t.csv", "severity", "aaaaa٣", 1, "Größe٣", *one("2026-03-02")),
        ("telemetry", "t.csv", "engine_temp_c", "99\n", 1, "12\n", *one("2026-03-02")),
        ("service_events", None, "service_open_timestamp", "aaaa", 1, "soon", *one("2026-03-05")),
        ("service_events", None, "parts_cost", "aaa 9.99", 1, "EUR 8.10", *one("2026-03-05")),
        ("vehicles", "v", "model_year", "99a9", 1, "20x6", *one("2026-03-05")),
        ("vehicles", "v", "warranty_start_date", "9999-99-99", 1, "2026-02-30", *one("2026-03-05")),
    }
