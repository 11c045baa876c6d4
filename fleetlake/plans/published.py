"""Plans over the published daily summary table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans import catalog
from fleetlake.schemas import DAILY_VEHICLE_HEALTH_SUMMARY
from fleetlake.session import use_utc
from fleetlake.sources.tables import read_table

COUNT_DATE = "2026-03-11"


def count_date_rows(spark: SparkSession, folder: str, d: str = COUNT_DATE) -> DataFrame:
    """Rows of one business date in the published daily summary (0 for an empty date)."""
    use_utc(spark)
    rows = read_table(spark, folder, "published_health_summary")
    return catalog.count_date_rows(rows, DAILY_VEHICLE_HEALTH_SUMMARY.name, d)
