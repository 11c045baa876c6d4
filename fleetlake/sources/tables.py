"""Read the raw feed tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "telemetry_readings",
    "service_visits",
    "vehicle_registry",
    "dealer_directory",
    "sales_order_lines",
    "published_health_summary",
    "storage_listing",
    "catalog_partitions",
    "sensor_safe_ranges",
)


# Raw feeds whose rows are parsed one by one (worth spreading over all cores).
SPREAD_TABLES = ("telemetry_readings", "service_visits", "vehicle_registry", "sales_order_lines")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


#: Session setting: number of partitions that the raw feeds are dealt over after the scan.
INPUT_PARTITIONS = "fleetlake.input.partitions"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``; filters and projections applied later reach the scan.

    A file written as one row group is one task, and parsing its rows is CPU
    heavy. For such inputs set ``fleetlake.input.partitions``; unset, the scan's
    own splits are used and nothing is shuffled.
    """
    df = spark.read.parquet(table_path(folder, name))
    partitions = spark.conf.get(INPUT_PARTITIONS, None)
    if partitions and name in SPREAD_TABLES:
        return df.repartition(int(partitions))
    return df


class Feeds:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
