"""Single values that cleaning, code groups and partition names must get right."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlake.functions.parsing import parse_finite_double, parse_whole_number, percent_decode
from fleetlake.operators.cleaning import check_telemetry
from fleetlake.operators.components import connected_components
from fleetlake.plans import catalog
from fleetlake.schemas import RAW_TELEMETRY_COLUMNS
from fleetlake.sources.sales_csv import read_sales_csv


def test_quantities_must_be_whole(spark):
    texts = ["2", "2.0", "2e0", "2.0000001", "0.9999999", "two", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_whole_number("t").alias("n")).collect()
    assert [r.n for r in rows] == [2, 2, 2, None, None, None, None]


def test_a_bare_percent_sign_stays(spark):
    rows = spark.createDataFrame([("5% off",), ("a%2Fb",), ("a+b",)], "t string").select(percent_decode("t").alias("v"))
    assert [r.v for r in rows.collect()] == ["5% off", "a/b", "a+b"]


def test_a_long_chain_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    rows = connected_components(links).collect()
    assert len(rows) == 201 and {r.component for r in rows} == {0}


def test_append_creates_a_missing_table(spark):
    table = "appended_for_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    stage = spark.createDataFrame([(1, "2026-03-15"), (2, "2026-03-16")], "n int, business_date string")
    for date in ("2026-03-15", "2026-03-16"):
        catalog.append_date_slice(spark, stage, table, date)
    assert sorted(r.n for r in spark.table(table).collect()) == [1, 2]
    spark.sql(f"DROP TABLE {table}")


def test_a_quoted_line_break_stays_in_its_value(spark, tmp_path):
    # Made-up order lines; the second has a field too few.
    header = "order_id,customer_id,product_name,quantity,unit_price,order_date\n"
    (tmp_path / "a.csv").write_text(header + '1,C,"Floor\nMat",2,1.5,2026-03-15\n2,C,Mat,2,1.5\n')
    rows = {r.order_id: r for r in read_sales_csv(spark, str(tmp_path)).collect()}
    assert len(rows) == 2 and rows["1"].product_name == "Floor\nMat" and rows["1"].corrupt_record is None
    assert rows["2"].corrupt_record.strip() == "2,C,Mat,2,1.5"


def test_a_last_line_break_is_part_of_a_value(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "t string").select(parse_finite_double("t").alias("n")).collect()
    assert [r.n for r in rows] == [12.0, None]
    reading = {"vin": "V1", "event_timestamp": "2026-03-15 10:00:00", "severity": "LOW"}
    rows = [{**reading, "country": "DE"}, {**reading, "country": "DE\n", "vin": "V2"}]
    raw = spark.createDataFrame([tuple(r.get(c) for c in RAW_TELEMETRY_COLUMNS) for r in rows],
                                ", ".join(f"{c} string" for c in RAW_TELEMETRY_COLUMNS))
    raw = raw.withColumns({"business_date": F.lit("2026-03-15"), "source_file": F.lit("a.csv")})
    checked = {r.vin: r.reject_reason for r in check_telemetry(raw).collect()}
    assert checked == {"V1": None, "V2": "invalid_value"}
