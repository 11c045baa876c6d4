"""Stored state tables that each business date is merged into.

A merge writes the new state as a whole to ``version=<n>`` and leaves earlier
versions alone, so readers never see half a merge and a merge that stops midway
is simply repeated. Old versions can go by the storage's own expiry rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import service
from fleetlake.session import shared_dir, use_utc
from fleetlake.sources.partitioned import path_exists, subfolders


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the completely written versions."""
    return sorted(
        int(name.removeprefix("version=")) for name, path in subfolders(spark, root)
        if name.startswith("version=") and path_exists(spark, f"{path}/_SUCCESS")
    )


def current_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version, or None before the first merge."""
    versions = _versions(spark, root)
    return spark.read.parquet(f"{root}/version={versions[-1]}") if versions else None


def _merge(spark: SparkSession, root: str, merged: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    use_utc(spark)
    shared_dir(spark)
    number = max(_versions(spark, root), default=0) + 1
    merged(current_state(spark, root)).write.mode("overwrite").parquet(f"{root}/version={number}")
    return current_state(spark, root)


def merge_service_visits(spark: SparkSession, root: str, raw_visits: DataFrame) -> DataFrame:
    """Merge the visits of one or more business dates into the latest state of every visit."""
    return _merge(spark, root, lambda state: service.merged_visit_state(state, raw_visits))


def merge_vehicle_registry(spark: SparkSession, root: str, raw_vehicles: DataFrame) -> DataFrame:
    """Merge the registry records of one or more business dates, in date order, into the version history."""
    return _merge(spark, root, lambda history: service.merged_registry_history(history, raw_vehicles))
