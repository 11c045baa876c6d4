"""Current state, trends and forecasts of vehicles, and workshop occupancy. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from fleetlake.operators.service import dealer_repeat_visits
from fleetlake.operators.vehicles import maintenance_due_forecast, sensor_wear_trends, vehicle_current_status
from fleetlake.operators.workshop import dealer_workshop_occupancy
from fleetlake.schemas import SENSOR_COLUMNS


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-03-{text}+00:00")


def readings(spark, rows):
    """(vin, time, values by column) as clean readings."""
    columns = [*SENSOR_COLUMNS, "dtc_code"]
    schema = "vin string, event_timestamp timestamp, " + ", ".join(f"{c} double" for c in SENSOR_COLUMNS) + ", dtc_code string"
    return spark.createDataFrame([(vin, at(time), *[values.get(c) for c in columns]) for vin, time, values in rows], schema)


def visits(spark, rows):
    schema = "service_id string, vin string, dealer_id string, service_open_timestamp timestamp, service_close_timestamp timestamp, service_status string"
    return spark.createDataFrame([(i, v, d, at(o), c and at(c), s) for i, v, d, o, c, s in rows], schema)


def test_latest_known_values(spark):
    feed = readings(spark, [
        ("A", "05T10:00:00", {"battery_voltage": 12.5, "dtc_code": "P1"}),
        ("A", "05T10:00:00", {"battery_voltage": 12.1, "dtc_code": "P2"}),
        ("A", "04T10:00:00", {"battery_voltage": 99.0, "odometer_km": 7.0}),
        ("A", "06T10:00:00", {"engine_temp_c": -3.0}),
    ])
    seen = visits(spark, [
        ("1", "A", "D", "01T00:00:00", "02T00:00:00", "IN_PROGRESS"), ("2", "B", "D", "01T00:00:00", None, "OPEN"),
        ("3", "A", "D", "01T00:00:00", None, "CLOSED"), ("4", "A", "D", "01T00:00:00", None, None),
    ])
    registry = spark.createDataFrame([("A", "M", "NA"), ("C", None, "EMEA")], "vin string, model string, customer_region string")
    found = {r.vin: r for r in vehicle_current_status(feed, seen, registry).collect()}
    a = found.pop("A")
    assert (a.battery_voltage, a.odometer_km, a.engine_temp_c, a.oil_pressure_kpa) == (12.5, 7.0, -3.0, None)
    assert (a.last_dtc_code, a.last_dtc_timestamp.day, a.last_event_timestamp.day, a.in_workshop) == ("P2", 5, 6, False)
    assert {vin: (r.in_workshop, r.customer_region, r.last_event_timestamp) for vin, r in found.items()} == {
        "B": (True, None, None), "C": (False, "EMEA", None)
    }


def test_trends_equal_least_squares(spark):
    rng = random.Random(1)
    hours = [rng.randrange(600) for _ in range(60)]
    falling = [13 - h / 240 + rng.gauss(0, 0.1) for h in hours]
    time = lambda h: f"{1 + h // 24:02}T{h % 24:02}:00:00"
    rows = [("A", time(h), {"battery_voltage": v, "oil_pressure_kpa": 3.7, "odometer_km": h + 0.5}) for h, v in zip(hours, falling)]
    rows += [("B", "01T00:00:00", {"engine_temp_c": float(n)}) for n in range(3)]
    found = {(r.vin, r.sensor_name): r for r in sensor_wear_trends(readings(spark, rows)).collect()}
    assert set(found) == {("A", "battery_voltage"), ("A", "oil_pressure_kpa")}
    days, battery, oil = np.array(hours) / 24, found["A", "battery_voltage"], found["A", "oil_pressure_kpa"]
    assert (battery.slope_per_day, battery.correlation) == pytest.approx((np.polyfit(days, falling, 1)[0], np.corrcoef(days, falling)[0, 1]), abs=2e-6)
    assert (oil.value_count, oil.slope_per_day, oil.correlation) == (60, 0.0, None)


def test_next_maintenance(spark):
    km = lambda value: {"odometer_km": value}
    feed = readings(spark, [
        ("A", "01T00:00:00", km(100.0)), ("A", "01T00:00:00", km(14000.0)), ("A", "03T12:00:00", km(15000.0)), ("A", "05T00:00:00", {}),
        ("B", "01T00:00:00", km(5.0)), ("B", "01T23:59:59", km(50.0)), ("C", "01T00:00:00", km(9.0)), ("C", "04T00:00:00", km(9.0)),
    ])
    seen = visits(spark, [
        ("1", "A", "D1", "02T00:00:00", None, "OPEN"), ("2", "A", "D2", "02T00:00:00", None, "OPEN"), ("3", "A", None, "09T00:00:00", None, "OPEN"),
    ])
    found = {r.vin: (r.odometer_km, r.due_km, r.km_per_day, r.days_until_due, r.dealer_id) for r in maintenance_due_forecast(feed, seen).collect()}
    assert found == {
        "A": (15000.0, 30000, 14900 / 2.5, pytest.approx(15000 / (14900 / 2.5)), "D2"),
        "B": (50.0, 15000, None, None, None), "C": (9.0, 15000, None, None, None),
    }


def test_workshop_occupancy_equals_minute_by_minute_count(spark):
    rng = random.Random(2)
    rows = [
        ("a", "V", "D0", "02T08:00:00", "02T09:00:00", "CLOSED"), ("b", "V", "D0", "02T09:00:00", "03T00:00:00", "CLOSED"),
        ("c", "V", "D0", "02T09:00:00", "02T09:00:00", "CLOSED"), ("d", "V", "D0", "02T08:00:00", None, "CANCELLED"),
        ("e", "V", None, "04T22:00:00", None, "OPEN"), ("f", "V", "D9", "06T00:00:00", None, "OPEN"),
    ]
    for n in range(60):
        start = rng.randrange(60)
        stop = start + rng.randrange(40)
        time = lambda h: f"{1 + h // 24:02}T{h % 24:02}:00:00"
        rows.append((str(n), "V", f"D{1 + n % 2}", time(start), time(stop) if n % 9 else None, rng.choice(["CLOSED", "OPEN", None])))
    end, wanted = at("06T00:00:00"), {}
    for _, _, dealer, opened, closed, status in rows:
        opened, closed = at(opened), at(closed) if closed else end
        while status != "CANCELLED" and opened < closed:
            wanted.setdefault((dealer, opened.date()), []).append(opened.hour)
            opened += dt.timedelta(hours=1)
    found = {(r.dealer_id, r.workshop_date): (r.peak_count, r.occupied_hours) for r in dealer_workshop_occupancy(visits(spark, rows), "2026-03-06 00:00:00").collect()}
    assert found == {k: (max(map(hours.count, hours)), len(hours)) for k, hours in wanted.items()}
    (day,) = dealer_workshop_occupancy(visits(spark, rows[:4]), "2026-03-06 00:00:00").collect()
    assert (day.visit_count, day.peak_count, day.occupied_hours) == (2, 1, 16.0)


def test_repeat_visits_equal_all_pairs_of_visits(spark):
    chance, start = random.Random(5), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        opened = start + dt.timedelta(hours=12 * chance.randrange(200))
        closed = chance.choice([None, opened, opened + dt.timedelta(hours=12 * chance.randrange(9))])
        rows.append((str(i), f"V{i % 9}", chance.choice(["D", "E", None]), opened, closed, chance.choice("AB"), chance.choice(["CLOSED", "OPEN"])))
    schema = "service_id string, vin string, dealer_id string, service_open_timestamp timestamp, service_close_timestamp timestamp, service_type string, service_status string"
    for days in (1, 3):
        found = dealer_repeat_visits(spark.createDataFrame(rows, schema), days)
        assert "sequence(" not in found._jdf.queryExecution().optimizedPlan().toString()  # no row for each day of a window
        want = {}
        for i, vin, dealer, _, closed, kind, status in rows:
            if dealer and closed and status == "CLOSED":
                later = any(r[0] != i and r[1:3] == (vin, dealer) and closed <= r[3] <= closed + dt.timedelta(days=days) for r in rows)
                want.setdefault((dealer, kind), []).append((later, vin))
        assert {tuple(r) for r in found.collect()} == {
            (*k, len(v), sum(x for x, _ in v), len({vin for x, vin in v if x})) for k, v in want.items()
        }
