"""State tables merged date by date, and sales files loaded once each."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlake.operators import cleaning, service
from fleetlake.plans import jobs, state
from fleetlake.schemas import RAW_VEHICLE_COLUMNS
from fleetlake.sources.tables import read_table


def same_rows(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_visits_merge_date_by_date(spark, any_small_dir, tmp_path):
    visits = read_table(spark, any_small_dir, "service_visits")
    halves = [visits.where(F.col("business_date") <= "2026-03-14"), visits.where(F.col("business_date") > "2026-03-14")]
    for rows in (*halves, halves[0]):  # the first half arrives again
        merged = state.merge_service_visits(spark, str(tmp_path), rows)
    assert same_rows(merged, service.service_visit_current_state(visits))


def test_registry_merges_date_by_date(spark, any_small_dir, tmp_path):
    registry = read_table(spark, any_small_dir, "vehicle_registry")
    cuts = [F.col("business_date") <= "2026-03-02", F.col("business_date").between("2026-03-03", "2026-03-16"),
            F.col("business_date") > "2026-03-16"]
    for cut in (*cuts, cuts[1]):  # the middle dates arrive again
        merged = state.merge_vehicle_registry(spark, str(tmp_path), registry.where(cut))
    assert same_rows(merged, service.vehicle_registry_history(registry))


def test_registry_version_returns_to_earlier_value(spark, tmp_path):
    def records(*dated):
        rows = [(d, "v.csv", "V1", model, "2020", None, None, None, None) for d, model in dated]
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_VEHICLE_COLUMNS))

    for day in (("2026-03-02", "A"), ("2026-03-03", "A"), ("2026-03-04", "B"), ("2026-03-05", "A"), ("2026-03-04", "B")):
        history = state.merge_vehicle_registry(spark, str(tmp_path), records(day))
    found = [(r.model, str(r.valid_from), str(r.valid_to), r.is_current) for r in history.orderBy("valid_from").collect()]
    assert found == [("A", "2026-03-02", "2026-03-04", False), ("B", "2026-03-04", "2026-03-05", False),
                     ("A", "2026-03-05", "None", True)]


HEADER = '"order_id","customer_id","product_name","quantity","unit_price","order_date"\n'


def test_sales_files_load_once(spark, tmp_path):
    raw, clean, ledger = tmp_path / "raw", str(tmp_path / "clean"), str(tmp_path / "ledger")
    (raw / "shop").mkdir(parents=True)
    line = '"1","C","P","2","1.50","2026-03-01"\n'
    (raw / "shop" / "a.csv").write_text(HEADER + line + line + '"2","C","P","1","1.00"\n')
    jobs.load_new_sales_files(spark, str(raw), clean, ledger)
    (raw / "b.csv").write_text(HEADER + line + '"3","C","P","0","1.00","2026-03-02"\n')
    (raw / "empty.csv").write_text(HEADER)
    jobs.load_new_sales_files(spark, str(raw), clean, ledger)
    loads = jobs.load_new_sales_files(spark, str(raw), clean, ledger)  # nothing new
    assert sorted((r.source_file, r.load_number, r.input_rows, r.clean_rows, r.rejected_rows) for r in loads.collect()) == [
        ("b.csv", 2, 2, 1, 1), ("empty.csv", 2, 0, 0, 0), ("shop/a.csv", 1, 3, 2, 1)]
    assert spark.read.parquet(clean).count() == 3


def test_stopped_sales_load_is_repeated_without_copies(spark, tmp_path):
    raw, clean = tmp_path / "raw", str(tmp_path / "clean")
    raw.mkdir()
    (raw / "a.csv").write_text(HEADER + '"1","C","P","2","1.50","2026-03-01"\n')
    jobs.load_new_sales_files(spark, str(raw), clean, str(tmp_path / "lost"))
    jobs.load_new_sales_files(spark, str(raw), clean, str(tmp_path / "ledger"))  # as if the ledger was not written
    assert spark.read.parquet(clean).count() == 1


def test_sales_run_keeps_dropped_lines(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.csv").write_text(
        HEADER + '"1","C","P","2","1.50","2026-03-01"\n"2","C","P","1"\n"3","C","P","two","1.00","2026-03-01"\n')
    revenue = jobs.run_sales(spark, str(tmp_path / "raw"), str(tmp_path / "clean"), "sales_rejects_test").collect()
    assert [(str(r.order_date), r.total_revenue) for r in revenue] == [("2026-03-01", 3.0)]
    rejects = {r.reject_reason: r.record_json for r in spark.read.parquet(str(tmp_path / "clean_rejects")).collect()}
    assert sorted(rejects) == ["invalid_value", "malformed_record"]
    assert r'\"2\",\"C\",\"P\",\"1\"' in rejects["malformed_record"]


def test_millisecond_times_are_accepted_on_request(spark, small_dir):
    rows = read_table(spark, small_dir, "telemetry_readings").limit(1)
    rows = rows.withColumns({"vin": F.lit("V1"), "event_timestamp": F.lit(" 1774310400123 ")})
    assert cleaning.check_telemetry(rows).first().reject_reason == "invalid_timestamp"
    repaired = cleaning.check_telemetry(rows, epoch_millis=True).first()
    assert str(repaired.event_timestamp) == "2026-03-24 00:00:00.123000" and repaired.reject_reason != "invalid_timestamp"
    assert repaired._raw.event_timestamp == " 1774310400123 "
