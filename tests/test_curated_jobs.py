"""Jobs over curated tables: catching up published tables, date-first tables by name, erasing vehicles."""

from __future__ import annotations

import json
import uuid
import zipfile

import pytest
from fleetlake.plans import catalog, jobs
from fleetlake.schemas import CURATED_TABLES
from fleetlake.sources.partitioned import DATE_FIRST, scan_partitioned_parquet, write_curated_parquet
from fleetlake.sources.sales_csv import read_large_sales_csv, read_sales_csv
from fleetlake.sources.split_csv import UnclosedQuote, csv_records

DATES = ("2026-03-02", "2026-03-03")
READINGS = "vin,event_timestamp,odometer_km,dtc_code,severity,country\n"


def tables(spark, root):
    return {s.name: scan_partitioned_parquet(spark, f"{root}/{s.name}", s) for s in CURATED_TABLES}


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_sales_export_is_read_by_many_tasks(spark, tmp_path):
    # Made-up order lines: line breaks, doubled quotes, a blank line and a record with a field too many.
    names = ["Mat", 'Mat "XL"', "Floor\nMat", '"\n\n"', "", "Öl\r\nFilter", ","]
    quoted = lambda values: ",".join('"' + v.replace('"', '""') + '"' for v in values)
    lines = [quoted([str(i), "C", names[i % 7], "2", "1.50", f"2026-03-{1 + i % 9:02}"]) for i in range(900)]
    lines[5:5] = ["", quoted("1234567")]
    header = "order_id,customer_id,product_name,quantity,unit_price,order_date"
    path = str(tmp_path / "export.csv")
    with open(path, "w", newline="") as out:
        out.write("\n".join([header, *lines]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1777")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 20
        got = read_large_sales_csv(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(str, got)) == sorted(map(str, read_sales_csv(spark, path).collect())) and len(got) == 901

    clean, db = str(tmp_path / "clean"), f"export_{uuid.uuid4().hex[:8]}"
    first = jobs.sync_sales_export(spark, path, clean, db).collect()
    assert {(r.lines_before, r.lines_after, r.revenue_after) for r in first} == {(0, 100, 300.0)} and len(first) == 9
    assert jobs.sync_sales_export(spark, path, clean, db).isEmpty()
    gone = str(tmp_path / "gone.csv")  # the same export without one day's lines
    with open(gone, "w", newline="") as out:
        out.write("\n".join([header, *(line for line in lines if "2026-03-04" not in line)]) + "\n")
    (row,) = jobs.sync_sales_export(spark, gone, clean, db).collect()
    assert (str(row.order_date), row.lines_before, row.lines_after, row.revenue_after) == ("2026-03-04", 100, 0, 0.0)
    assert jobs.sync_sales_export(spark, gone, clean, db).isEmpty()


def test_records_of_an_export_are_split_once(spark, tmp_path, monkeypatch):
    (tmp_path / "export.csv").write_text('order_id,customer_id,product_name,quantity,unit_price,order_date\n1,C,P,2,1.50,2026-03-01\n')
    plans, store = [], jobs.checkpointed
    monkeypatch.setattr(jobs, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or store(df))
    assert jobs.sync_sales_export(spark, str(tmp_path / "export.csv"), str(tmp_path / "clean"), f"once_{uuid.uuid4().hex[:8]}").count() == 1
    assert plans[0].count("from_csv") == 1


def test_an_open_quote_is_an_error(spark, tmp_path):
    (tmp_path / "torn.csv").write_text('a,b\n"1,2\n3,4\n')  # deliberately corrupted for the test
    with pytest.raises(UnclosedQuote):
        csv_records(spark, str(tmp_path / "torn.csv"))
