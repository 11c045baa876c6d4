"""Spark plans against independent SQL statements of the same queries (DuckDB)."""

from __future__ import annotations

import pytest

from fleetlake.plans import fleet, published, statements, vehicle_health
from tests.frames import duckdb_rows, rows_of_spark

PLAN_MODULES = (vehicle_health, fleet, published)


def plan(name):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(statements.STATEMENTS))
def test_statement(spark, medium_dir, name):
    cols, expected = duckdb_rows(statements.STATEMENTS[name], medium_dir)
    df = plan(name)(spark, medium_dir)
    assert df.columns == cols
    got = rows_of_spark(df)
    assert len(got) == len(expected)
    assert got == expected
