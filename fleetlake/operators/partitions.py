"""Partition discovery and catalog reconciliation from an object-store listing.

The listing is one row per object key. Keys are split with built-in string
functions and matched against each table's declared partition keys; the small
table of declared keys is joined by broadcast (seven rows). Catalog
comparisons are anti-joins with NULL-safe equality on the decoded values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import percent_decode
from fleetlake.schemas import CURATED_TABLES

CURATED_PREFIX = "curated/vehicle-health/"
# Folder value Hive-style writers use for a NULL partition value.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def declared_keys(spark: SparkSession) -> DataFrame:
    """(table_name, keys) of the seven curated tables."""
    rows = [(s.name, list(s.partition_keys)) for s in CURATED_TABLES]
    return spark.createDataFrame(rows, "table_name string, keys array<string>")


def _decode(value: Column) -> Column:
    return F.when(value != F.lit(NULL_PARTITION_VALUE), percent_decode(value))


def split_listing(listing: DataFrame, prefix: str = CURATED_PREFIX) -> DataFrame:
    """Objects under ``prefix`` with their table, folder segments and file name."""
    under = listing.where(F.col("object_key").startswith(prefix))
    rest = F.substring(F.col("object_key"), len(prefix) + 1, 1 << 30)
    parts = F.split(rest, "/")
    return under.select(
        "object_key",
        "size_bytes",
        F.element_at(parts, 1).alias("table_name"),
        F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0))).alias("folders"),
        F.when(F.size(parts) >= 2, F.element_at(parts, -1)).alias("file_name"),
    )


def classify_objects(spark: SparkSession, listing: DataFrame, prefix: str = CURATED_PREFIX) -> DataFrame:
    """Every object under a declared table, with whether it is a data file and its partition."""
    split = split_listing(listing, prefix).join(F.broadcast(declared_keys(spark)), "table_name", "inner")
    names = F.transform(F.col("folders"), lambda s: F.substring_index(s, "=", 1))
    raw_values = F.transform(
        F.col("folders"),
        lambda s: F.when(F.instr(s, "=") > 0, F.substring(s, F.instr(s, "=") + 1, 1 << 30)),
    )
    is_data = (
        (F.size("folders") == F.size("keys"))
        & F.forall(F.col("folders"), lambda s: F.instr(s, "=") > 0)
        & (names == F.col("keys"))
        & F.col("file_name").isNotNull()
        & (F.col("file_name") != "")
        & ~F.col("file_name").startswith("_")
        & ~F.col("file_name").startswith(".")
    )
    location = F.concat_ws("/", F.lit(prefix.rstrip("/")), F.col("table_name"), F.array_join(F.col("folders"), "/"))
    return split.select(
        "object_key",
        "size_bytes",
        "table_name",
        "keys",
        "folders",
        "file_name",
        names.alias("folder_names"),
        is_data.alias("is_data_file"),
        F.transform(raw_values, _decode).alias("partition_values"),
        location.alias("location"),
    )


def discover_partitions(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """Partitions of each curated table holding at least one data file."""
    data = classify_objects(spark, listing).where("is_data_file")
    return data.groupBy("table_name", "partition_values").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("size_bytes").cast("bigint").alias("total_bytes")
    )


def _discovered_with_location(spark: SparkSession, listing: DataFrame) -> DataFrame:
    data = classify_objects(spark, listing).where("is_data_file")
    return data.groupBy("table_name", "partition_values").agg(F.min("location").alias("location"))


def catalog_values(spark: SparkSession, catalog: DataFrame) -> DataFrame:
    """Catalog rows with their partition values as an array in key order."""
    nkeys = declared_keys(spark).select("table_name", F.size("keys").alias("_nkeys"))
    values = F.when(
        F.col("_nkeys") >= 2, F.array(F.col("partition_value_1"), F.col("partition_value_2"))
    ).otherwise(F.array(F.col("partition_value_1")))
    return catalog.join(F.broadcast(nkeys), "table_name", "left").withColumn("partition_values", values).drop("_nkeys")


def _match(left: DataFrame, right: DataFrame) -> list[Column]:
    return [
        left["table_name"] == right["_r_table"],
        F.element_at(left["partition_values"], 1).eqNullSafe(F.element_at(right["_r_values"], 1)),
        F.when(F.size(left["partition_values"]) >= 2, F.element_at(left["partition_values"], 2)).eqNullSafe(
            F.when(F.size(right["_r_values"]) >= 2, F.element_at(right["_r_values"], 2))
        ),
        F.size(left["partition_values"]) == F.size(right["_r_values"]),
    ]


def find_new_partitions(spark: SparkSession, listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Partitions present in storage but missing from the catalog."""
    found = _discovered_with_location(spark, listing)
    registered = catalog_values(spark, catalog).select(
        F.col("table_name").alias("_r_table"), F.col("partition_values").alias("_r_values")
    )
    return found.join(registered, _match(found, registered), "left_anti").select(
        "table_name", "partition_values", "location"
    )


def stale_registered_partitions(spark: SparkSession, listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog partitions that no longer have any data file in storage."""
    registered = catalog_values(spark, catalog)
    found = _discovered_with_location(spark, listing).select(
        F.col("table_name").alias("_r_table"), F.col("partition_values").alias("_r_values")
    )
    return registered.join(found, _match(registered, found), "left_anti").select(
        "table_name", "partition_values", "location", "registered_at"
    )


def storage_layout_anomalies(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """Classify each non-data object in a curated table's folder for clean-up."""
    objs = classify_objects(spark, listing).where(~F.col("is_data_file"))
    names = F.col("folder_names")
    n = F.size("folders")
    all_keyed = F.forall(F.col("folders"), lambda s: F.instr(s, "=") > 0)
    same_set = (F.array_sort(names) == F.array_sort(F.col("keys"))) & (n == F.size("keys"))
    is_prefix = (n < F.size("keys")) & (names == F.slice(F.col("keys"), 1, F.greatest(n, F.lit(1)))) & (n > 0)
    file_name = F.coalesce(F.col("file_name"), F.lit(""))
    kind = (
        F.when(F.array_contains(F.col("folders"), "_temporary"), F.lit("temporary"))
        .when(file_name.startswith("_"), F.lit("commit_marker"))
        .when(file_name.startswith("."), F.lit("checksum"))
        .when(all_keyed & same_set & (names != F.col("keys")), F.lit("wrong_key_order"))
        .when(all_keyed & (is_prefix | (n == 0)), F.lit("missing_level"))
        .otherwise(F.lit("stray_folder"))
    )
    return objs.select("object_key", "table_name", kind.alias("kind"), "size_bytes")
