"""Customers who come back. All order lines are made up for the test."""

from __future__ import annotations

import datetime as dt

from fleetlake.operators.sales import customer_cohort_retention


def test_each_month_after_the_first_order_has_a_row(spark):
    lines = [("A", "2025-11-30", 1.1), ("A", "2025-11-02", 2.2), ("A", "2026-01-31", 5.0), ("B", "2025-11-30", 0.1), ("C", "2026-02-01", 9.99), (None, "2026-05-01", 7.0)]
    clean = spark.createDataFrame([(c, dt.date.fromisoformat(d), a) for c, d, a in lines], "customer_id string, order_date date, total_amount double")
    found = {(str(r.cohort_month), r.months_later): (r.cohort_size, r.active_customers, r.retention, r.revenue) for r in customer_cohort_retention(clean).collect()}
    assert found == {
        ("2025-11-01", 0): (2, 2, 1.0, 3.4), ("2025-11-01", 1): (2, 0, 0.0, 0.0), ("2025-11-01", 2): (2, 1, 0.5, 5.0),
        ("2025-11-01", 3): (2, 0, 0.0, 0.0), ("2026-02-01", 0): (1, 1, 1.0, 9.99),
    }
