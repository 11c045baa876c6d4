"""Merging the small files of a partitioned table. All rows are made up for the tests."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest

from fleetlake.plans import catalog, compaction
from fleetlake.schemas import TableSpec

KEYS = ("day", "country")
SPEC = TableSpec("readings", "vin string, km double, day string, country string", KEYS)


@pytest.fixture()
def table(spark, tmp_path):
    """Three appends: one partition gets a file from each, one without a country two, one a single file."""
    db = f"compaction_{uuid.uuid4().hex[:8]}"
    catalog.ensure_database(spark, db)
    name = catalog.create_table(spark, db, SPEC, str(tmp_path / "readings"))
    for n in range(3):
        rows = [(f"V{i % 5}", float(i), "2026-03-01", "D/E") for i in range(200)]
        rows += [(None, 1.0, "2026-03-01", None)] * 2 if n else [("V9", None, "2026-03-02", "FR")]
        spark.createDataFrame(rows, SPEC.schema).coalesce(1).write.insertInto(name)
    return name


def contents(spark, table) -> Counter:
    spark.catalog.refreshTable(table)
    return Counter(map(tuple, spark.table(table).collect()))


def files(report) -> dict:
    return {(r.day, r.country): (r.row_count, r.files_before, r.files_after) for r in report.collect()}


def test_each_partition_gets_one_file_and_keeps_its_rows(spark, table):
    before = contents(spark, table)
    single = spark.table(table).where("country = 'FR'").select("_metadata.file_path").first()[0]
    merged = files(compaction.compact_partitions(spark, table, KEYS))
    assert merged == {("2026-03-01", "D/E"): (600, 3, 1), ("2026-03-01", None): (4, 2, 1), ("2026-03-02", "FR"): (1, 1, 1)}
    assert contents(spark, table) == before
    assert spark.table(table).where("country = 'FR'").select("_metadata.file_path").first()[0] == single
    paths = lambda: {r[0] for r in spark.table(table).select("_metadata.file_path").collect()}
    first = paths()
    assert {k: v[1:] for k, v in files(compaction.compact_partitions(spark, table, KEYS)).items()} == dict.fromkeys(merged, (1, 1))
    assert paths() == first


def test_large_partitions_get_files_of_about_the_target(spark, table):
    sizes = {(r.day, r.country): r.bytes for r in compaction.partition_files(spark, table, KEYS).collect()}
    target = int(sizes["2026-03-01", "D/E"] / 1.6)
    before = contents(spark, table)
    merged = files(compaction.compact_partitions(spark, table, KEYS, target))
    assert merged["2026-03-01", "D/E"][1:] in {(3, 3), (3, 2)}
    assert contents(spark, table) == before


def test_a_stopped_run_leaves_every_row_once(spark, table, monkeypatch):
    before, shown = contents(spark, table), []

    def stops(*args):
        if shown:
            raise InterruptedError
        shown.append(catalog.show_partition(*args))

    monkeypatch.setattr(compaction, "show_partition", stops)
    with pytest.raises(InterruptedError):
        compaction.compact_partitions(spark, table, KEYS)
    assert contents(spark, table) == before
    monkeypatch.undo()
    assert {v[2] for v in files(compaction.compact_partitions(spark, table, KEYS)).values()} == {1}
    assert contents(spark, table) == before
