"""Streamed readings. All rows are made up for the tests."""

from __future__ import annotations

from fleetlake.operators.fleet import fleet_readings
from fleetlake.schemas import RAW_TELEMETRY_COLUMNS, all_text
from fleetlake.streaming import telemetry
from fleetlake.streaming.telemetry import StreamPaths, TelemetryIngest, ingested_readings


def test_readings_of_a_busy_date_are_written_by_several_tasks(spark, tmp_path):
    sent = {"business_date": "2026-03-02", "source_file": "telemetry.csv", "severity": "LOW", "country": "DE"}
    rows = [
        tuple({**sent, "vin": f"V{i}", "event_timestamp": f"2026-03-02 08:{i % 60:02}:00"}.get(c) for c in RAW_TELEMETRY_COLUMNS)
        for i in range(4000)
    ]
    paths, size = StreamPaths(str(tmp_path)), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "8k")
    try:
        TelemetryIngest(paths)(spark.createDataFrame(rows, all_text(*RAW_TELEMETRY_COLUMNS)), 0)
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "readings" / "batch_id=0" / "event_date=2026-03-02").glob("*.parquet"))) > 1
    assert ingested_readings(spark, paths).count() == 4000


def reading(**fields):
    sent = {"source_file": "t.csv", "vin": "V1", "event_timestamp": "2026-03-02 08:00:00", "severity": "CRITICAL", "country": "DE"}
    return tuple({**sent, **fields}.get(c) for c in RAW_TELEMETRY_COLUMNS)


def test_first_copies_are_found_in_one_pass(spark):
    rows = [
        reading(business_date="2026-03-02", odometer_km="far"),
        reading(business_date="2026-03-04", odometer_km="1"),
        reading(business_date="2026-03-03", odometer_km="3"),
        reading(business_date="2026-03-03", odometer_km="2"),
    ]
    found = fleet_readings(spark.createDataFrame(rows, all_text(*RAW_TELEMETRY_COLUMNS)))
    assert [(r.business_date, r.odometer_km) for r in found.collect()] == [("2026-03-03", 2.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert sum(line.strip(" :+-").startswith("Window [") for line in plan.splitlines()) == 1


def test_alerts_are_derived_from_stored_readings(spark, tmp_path, monkeypatch):
    files, derive = [], telemetry.alert_partials
    monkeypatch.setattr(telemetry, "alert_partials", lambda readings: files.append(readings.inputFiles()) or derive(readings))
    ingest = TelemetryIngest(StreamPaths(str(tmp_path)))
    for batch in range(2):  # the second one holds nothing new
        ingest(spark.createDataFrame([reading(business_date=f"2026-03-0{batch + 2}")], all_text(*RAW_TELEMETRY_COLUMNS)), batch)
    assert len(files[0]) == 1 and "/readings/batch_id=0/" in files[0][0]
    assert [r.critical_count for r in telemetry.critical_alerts(spark, StreamPaths(str(tmp_path))).collect()] == [1]
