"""Archives with damaged or corrected members (all records are made up for the tests)."""

from __future__ import annotations

import json
import zipfile

from pyspark.sql import functions as F

from fleetlake.operators import cleaning
from fleetlake.plans import jobs
from fleetlake.schemas import CURATED_TABLES
from fleetlake.sources.partitioned import scan_partitioned_parquet

HEADER = "vin,event_timestamp,dtc_code,severity,country\n"
GOOD = "V1,2026-03-15 10:00:00,P0001,HIGH,DE\n"


def archive(folder, day: str, telemetry: str) -> str:
    path = folder / f"vehicle_health_2026_03_{day}.zip"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("telemetry.csv", HEADER + telemetry)
        zf.writestr("service_events.csv", "service_id,vin,dealer_id,service_open_timestamp\nS1,V1,D1,2026-03-15 09:00:00\n")
        zf.writestr("vehicles.csv", "vin,model\nV1,M\n")
        zf.writestr("dealers.csv", "dealer_id,dealer_name\nD1,Dealer\n")
    return str(path)


def test_records_that_do_not_fit_their_header_are_rejects_with_their_text(spark, tmp_path):
    path = archive(tmp_path, "15", GOOD + '"V2","a ""b""\nc",P1,LOW,DE,x\nV3,short\n\n')
    tagged = cleaning.tag_telemetry(jobs.archive_dataset(spark, path, "telemetry", "2026-03-15"))
    rows = tagged.select("vin", "reject_reason", cleaning.record_json(tagged).alias("json")).collect()
    assert [r.vin for r in rows if r.reject_reason is None] == ["V1"]
    rejects = [r for r in rows if r.reject_reason is not None]
    assert {r.reject_reason for r in rejects} == {"malformed_record"}
    assert {json.loads(r.json)["record_text"] for r in rejects} == {'"V2","a ""b""\nc",P1,LOW,DE,x', "V3,short"}


def curated(spark, root) -> dict[str, list]:
    out = {}
    for spec in CURATED_TABLES:
        if (root / spec.name).exists():
            of_run = {"pipeline_run_id", "ingested_at", "reported_at", "rejected_at"}
            rows = scan_partitioned_parquet(spark, str(root / spec.name), spec)
            out[spec.name] = sorted(map(repr, rows.select(*[c for c in spec.columns if c not in of_run]).collect()))
    return out


def test_records_of_one_member_are_cleaned_by_several_tasks(spark, tmp_path):
    path = archive(tmp_path, "15", "".join(f"V{i},2026-03-15 10:00:00,P0001,HIGH,DE\n" for i in range(200)) + "V,short\n")
    readings = jobs.archive_dataset(spark, path, "telemetry", "2026-03-15")
    assert readings.select(F.spark_partition_id()).distinct().count() > 1
    fits = readings.where("record_text is null").select("vin", "country", "odometer_km").collect()
    assert sorted(map(tuple, fits)) == sorted((f"V{i}", "DE", None) for i in range(200))
