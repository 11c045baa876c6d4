"""Drift of feeds and activity from stored states, against brute force. All readings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetlake.operators.activity import active_vehicles, daily_states
from fleetlake.operators.drift import feed_drift


def test_drift_equals_brute_force(spark):
    rng = random.Random(4)
    days = [f"2026-03-{d:02}" for d in (1, 2, 4, 5, 6, 7, 8, 9, 10, 12)]
    value = lambda n: None if rng.random() < 0.2 + 0.3 * (n == 6) else round(rng.gauss(-3 + 4 * (n == 8), 2), 1)
    rows = [(day, value(n), None if day < "2026-03-04" else 1.0) for n, day in enumerate(days) for _ in range(80)]
    found = {(r.business_date, r.sensor_name): r for r in feed_drift(spark.createDataFrame(rows, "business_date string, a double, b double"), ("a", "b")).collect()}
    assert sorted(found) == [(day, s) for day in days[1:] for s in "ab"]
    for n, day in enumerate(days[1:], 1):
        own, before = [[a for d, a, _ in rows if d in some] for some in ([day], days[max(0, n - 7) : n])]
        nulls = [values.count(None) / len(values) for values in (own, before)]
        own, before = [[v for v in values if v is not None] for values in (own, before)]
        below = lambda values, v: sum(x <= v for x in values) / len(values)
        shift = max(abs(below(own, v) - below(before, v)) for v in {*own, *before})
        row = found[day, "a"]
        assert (row.null_share, row.earlier_null_share, row["shift"]) == pytest.approx((*nulls, shift))
        assert row.passed == (nulls[0] <= nulls[1] + 0.1 and shift <= 0.2)
    assert not found["2026-03-08", "a"].passed and not found["2026-03-10", "a"].passed
    assert found["2026-03-04", "b"]["shift"] is None and found["2026-03-04", "b"].passed


def test_active_vehicles_close_to_exact(spark):
    rng = random.Random(5)
    start = dt.date(2026, 3, 1)
    seen = {(f"V{rng.randrange(3000)}", start + dt.timedelta(days=rng.choice([0, 3, 9, 30]))) for _ in range(6000)}
    region = {f"V{n}": "EMEA" if n % 3 else "NA" for n in range(2900)}
    states = daily_states(
        spark.createDataFrame(list(seen), "vin string, event_date date"),
        spark.createDataFrame(list(region.items()), "vin string, customer_region string"),
    )
    rows = active_vehicles(states, "2026-03-01", "2026-04-05").collect()
    for r in rows:
        for days, estimate in ((1, r.active_1d), (7, r.active_7d), (28, r.active_28d)):
            exact = len({v for v, d in seen if region.get(v) == r.customer_region and 0 <= (r.as_of_date - d).days < days})
            assert abs(estimate - exact) <= 0.05 * exact
    assert len(rows) == 3 * 36
