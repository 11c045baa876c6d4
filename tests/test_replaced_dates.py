"""Several business dates of a stored table replaced at once (all rows are made up for the tests)."""

from __future__ import annotations

from fleetlake.schemas import TableSpec
from fleetlake.sources.partitioned import replace_dates, scan_partitioned_parquet

SPEC = TableSpec("visits", "n int, business_date string, model string", ("business_date", "model"))


def test_dates_are_replaced_as_wholes_and_others_stay(spark, tmp_path):
    root = str(tmp_path / "visits")

    def rows(*values):
        return spark.createDataFrame(values, "n int, business_date string, model string")

    days = ["2026-03-01", "2026-03-02", "2026-03-03"]
    replace_dates(rows((1, days[0], "a b/c"), (2, days[0], None), (3, days[1], "x"), (4, days[2], "x")), root, SPEC, days)
    replace_dates(rows((5, days[0], None), (6, days[2], "y")), root, SPEC, days[:2])
    assert sorted(tuple(r) for r in scan_partitioned_parquet(spark, root, SPEC).collect()) == [
        (4, days[2], "x"), (5, days[0], None),
    ]
